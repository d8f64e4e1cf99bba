import pytest

from sparkdw.plans import accounts as ac
from sparkdw.plans import code_tables as rf
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (rf.load_status_type, rf.LOAD_STATUS_TYPE_SQL),
    (rf.load_trade_type, rf.LOAD_TRADE_TYPE_SQL),
    (rf.load_industry, rf.LOAD_INDUSTRY_SQL),
    (rf.load_tax_rate, rf.LOAD_TAX_RATE_SQL),
    (rf.load_dim_broker, rf.LOAD_DIM_BROKER_SQL),
    (rf.audit_broker_counters, rf.AUDIT_BROKER_COUNTERS_SQL),
    (ac.load_dim_account, ac.LOAD_DIM_ACCOUNT_SQL),
])
def test_reference_and_account_jobs_match_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), sql, sf)
