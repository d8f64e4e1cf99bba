import pytest

from sparkdw.plans import customers as cu
from sparkdw.sources import actions as ac
from tests.conftest import assert_same_rows

MSG = ("MessageDateAndTime",)


@pytest.mark.parametrize("job,sql,ignore", [
    (ac.land_customer_actions, ac.LAND_CUSTOMER_ACTIONS_SQL, ()),
    (cu.customer_versions, cu.CUSTOMER_VERSIONS_SQL, ()),
    (cu.customer_phones, cu.CUSTOMER_PHONES_SQL, ()),
    (cu.customer_tax_rates, cu.CUSTOMER_TAX_RATES_SQL, ()),
    (cu.customer_prospect_enrichment, cu.CUSTOMER_PROSPECT_ENRICHMENT_SQL, ()),
    (cu.conform_customer_versions, cu.CONFORM_CUSTOMER_VERSIONS_SQL, ()),
    (cu.alert_invalid_tier, cu.ALERT_INVALID_TIER_SQL, MSG),
    (cu.alert_dob_range, cu.ALERT_DOB_RANGE_SQL, MSG),
    (cu.audit_customer_counters, cu.AUDIT_CUSTOMER_COUNTERS_SQL, ()),
    (cu.audit_account_counters, cu.AUDIT_ACCOUNT_COUNTERS_SQL, ()),
    (cu.update_dim_customer, cu.UPDATE_DIM_CUSTOMER_SQL, ()),
])
def test_customer_jobs_match_sql(spark, sf, job, sql, ignore):
    assert_same_rows(job(spark, sf), sql, sf, ignore=ignore)
