import pytest

from sparkdw.plans import trades as tr
from tests.conftest import assert_same_rows

MSG = ("MessageDateAndTime",)


@pytest.mark.parametrize("job,sql,ignore", [
    (tr.trade_milestones, tr.TRADE_MILESTONES_SQL, ()),
    (tr.alert_trade_commission, tr.ALERT_TRADE_COMMISSION_SQL, MSG),
    (tr.alert_trade_fee, tr.ALERT_TRADE_FEE_SQL, MSG),
    (tr.conform_trades, tr.CONFORM_TRADES_SQL, ()),
    (tr.trade_customer_asof, tr.TRADE_CUSTOMER_ASOF_SQL, ()),
    (tr.load_dim_trade, tr.LOAD_DIM_TRADE_SQL, ()),
])
def test_trade_jobs_match_sql(spark, sf, job, sql, ignore):
    assert_same_rows(job(spark, sf), sql, sf, ignore=ignore)


def test_dim_trade_keys_resolve(spark, sf):
    dt = tr.load_dim_trade(spark, sf)
    n = dt.count()
    assert n > 0
    assert dt.select("TradeID").distinct().count() == n
    assert dt.filter("SK_SecurityID IS NULL OR SK_AccountID IS NULL OR CashFlag IS NULL").count() == 0


def test_broker_monthly_activity_matches_brute_force(spark, sf):
    from decimal import Decimal

    from sparkdw.plans.accounts import load_dim_account
    got = {(r.SK_BrokerID, r.close_month): (r.n_trades, r.n_accounts, r.commission)
           for r in tr.broker_monthly_activity(spark, sf).collect()}
    account = {r.SK_AccountID: r.AccountID for r in load_dim_account(spark, sf).collect()}
    want = {}
    for r in tr.load_dim_trade(spark, sf).collect():
        if r.SK_CloseDateID is None or r.TradePrice is None:
            continue
        k = (r.SK_BrokerID, r.SK_CloseDateID // 100)
        n, accts, comm = want.get(k, (0, set(), Decimal(0)))
        accts.add(account[r.SK_AccountID])
        want[k] = (n + 1, accts, comm + (r.Commission or 0))
    assert got == {k: (n, len(a), c if n else None) for k, (n, a, c) in want.items()}
