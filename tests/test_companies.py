import pytest

from sparkdw.plans import companies as co
from sparkdw.sources import finwire as fw
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql,ignore", [
    (fw.parse_finwire_cmp, fw.PARSE_FINWIRE_CMP_SQL, ()),
    (fw.parse_finwire_sec, fw.PARSE_FINWIRE_SEC_SQL, ()),
    (fw.parse_finwire_fin, fw.PARSE_FINWIRE_FIN_SQL, ()),
    (co.load_dim_company, co.LOAD_DIM_COMPANY_SQL, ()),
    (co.security_company_link, co.SECURITY_COMPANY_LINK_SQL, ()),
    (co.load_dim_security, co.LOAD_DIM_SECURITY_SQL, ()),
    (co.load_financial, co.LOAD_FINANCIAL_SQL, ()),
    (co.quarterly_trailing_eps, co.QUARTERLY_TRAILING_EPS_SQL, ()),
    (co.alert_invalid_rating, co.ALERT_INVALID_RATING_SQL, ("MessageDateAndTime",)),
    (co.audit_finwire_counters, co.AUDIT_FINWIRE_COUNTERS_SQL, ()),
])
def test_finwire_jobs_match_sql(spark, sf, job, sql, ignore):
    assert_same_rows(job(spark, sf), sql, sf, ignore=ignore)
