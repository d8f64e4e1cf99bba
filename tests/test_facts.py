import pytest

from sparkdw.plans import facts as fa
from tests.conftest import assert_same_rows

MSG = ("MessageDateAndTime",)


@pytest.mark.parametrize("job,sql,ignore", [
    (fa.current_positions, fa.CURRENT_POSITIONS_SQL, ()),
    (fa.account_market_value, fa.ACCOUNT_MARKET_VALUE_SQL, ()),
    (fa.watch_intervals, fa.WATCH_INTERVALS_SQL, ()),
    (fa.audit_watch_counters, fa.AUDIT_WATCH_COUNTERS_SQL, ()),
    (fa.load_fact_cash_balances, fa.LOAD_FACT_CASH_BALANCES_SQL, ()),
    (fa.load_fact_watches, fa.LOAD_FACT_WATCHES_SQL, ()),
    (fa.load_fact_holdings, fa.LOAD_FACT_HOLDINGS_SQL, ()),
])
def test_fact_jobs_match_sql(spark, sf, job, sql, ignore):
    assert_same_rows(job(spark, sf), sql, sf, ignore=ignore)


def test_holdings_resolve_opening_trade(spark, sf):
    h = fa.load_fact_holdings(spark, sf)
    assert h.count() > 0
    assert h.filter("SK_AccountID IS NULL OR CurrentPrice IS NULL").count() == 0
