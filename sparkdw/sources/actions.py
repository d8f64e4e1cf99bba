"""The customer-management action log.

The log is nested: an action carries a customer struct (name, address,
contact info with three phone structs, tax info) and a list of accounts.
``land_actions`` flattens it to one typed row per action and account,
keeping absent (NULL) and empty ("" = clear) values distinct.  Historical
loads land it once as Parquet and reuse it for customers and accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import landed
from .tables import read_feed

# Output column -> path inside an action row.
CUSTOMER_LEAVES = (
    ("c_id", "customer.c_id"),
    ("c_tax_id", "customer.c_tax_id"),
    ("c_gndr", "customer.c_gndr"),
    ("c_tier", "customer.c_tier"),
    ("c_dob", "customer.c_dob"),
    ("c_l_name", "customer.name.c_l_name"),
    ("c_f_name", "customer.name.c_f_name"),
    ("c_m_name", "customer.name.c_m_name"),
    ("c_adline1", "customer.address.c_adline1"),
    ("c_adline2", "customer.address.c_adline2"),
    ("c_zipcode", "customer.address.c_zipcode"),
    ("c_city", "customer.address.c_city"),
    ("c_state_prov", "customer.address.c_state_prov"),
    ("c_ctry", "customer.address.c_ctry"),
    ("c_prim_email", "customer.contact_info.c_prim_email"),
    ("c_alt_email", "customer.contact_info.c_alt_email"),
    ("c_phone_1", "customer.contact_info.c_phone_1"),
    ("c_phone_2", "customer.contact_info.c_phone_2"),
    ("c_phone_3", "customer.contact_info.c_phone_3"),
    ("c_lcl_tx_id", "customer.tax_info.c_lcl_tx_id"),
    ("c_nat_tx_id", "customer.tax_info.c_nat_tx_id"),
)

ACCOUNT_LEAVES = ("ca_id", "ca_tax_st", "ca_b_id", "ca_name")

ACTION_COLUMNS = ("action_seq", "batch_id", "action_type", "action_ts")

CUSTOMER_EVENTS = ("NEW", "UPDCUST", "INACT")
ACCOUNT_EVENTS = ("NEW", "ADDACCT", "UPDACCT", "CLOSEACCT")


def flatten_actions(actions: DataFrame) -> DataFrame:
    """One row per action and account element.

    An action with a NULL or empty account list gives one row with NULL
    account columns (``explode_outer``).
    """
    base = actions.select(
        *ACTION_COLUMNS,
        *[F.col(path).alias(name) for name, path in CUSTOMER_LEAVES],
        F.explode_outer("customer.accounts").alias("_acct"),
    )
    return base.select(
        *ACTION_COLUMNS, *[n for n, _ in CUSTOMER_LEAVES],
        *[F.col(f"_acct.{a}").alias(a) for a in ACCOUNT_LEAVES],
    )


def land_customer_actions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The flattened action log, one typed row per action and account, written
    once for all loads that start from it."""
    return landed(flatten_actions(read_feed(spark, feed_dir, "customer_actions")), "customer-actions")


def customer_rows(actions: DataFrame) -> DataFrame:
    """One row per customer event (NEW, UPDCUST, INACT) with flat leaves."""
    return actions.filter(F.col("action_type").isin(*CUSTOMER_EVENTS)).select(
        *ACTION_COLUMNS, *[F.col(path).alias(name) for name, path in CUSTOMER_LEAVES]
    )


LAND_CUSTOMER_ACTIONS_SQL = """
SELECT a.action_seq, a.batch_id, a.action_type, a.action_ts,
  a.customer.c_id AS c_id, a.customer.c_tax_id AS c_tax_id, a.customer.c_gndr AS c_gndr,
  a.customer.c_tier AS c_tier, a.customer.c_dob AS c_dob,
  a.customer.name.c_l_name AS c_l_name, a.customer.name.c_f_name AS c_f_name,
  a.customer.name.c_m_name AS c_m_name,
  a.customer.address.c_adline1 AS c_adline1, a.customer.address.c_adline2 AS c_adline2,
  a.customer.address.c_zipcode AS c_zipcode, a.customer.address.c_city AS c_city,
  a.customer.address.c_state_prov AS c_state_prov, a.customer.address.c_ctry AS c_ctry,
  a.customer.contact_info.c_prim_email AS c_prim_email,
  a.customer.contact_info.c_alt_email AS c_alt_email,
  a.customer.contact_info.c_phone_1 AS c_phone_1, a.customer.contact_info.c_phone_2 AS c_phone_2,
  a.customer.contact_info.c_phone_3 AS c_phone_3,
  a.customer.tax_info.c_lcl_tx_id AS c_lcl_tx_id, a.customer.tax_info.c_nat_tx_id AS c_nat_tx_id,
  acct.ca_id AS ca_id, acct.ca_tax_st AS ca_tax_st, acct.ca_b_id AS ca_b_id, acct.ca_name AS ca_name
FROM customer_actions a
LEFT JOIN LATERAL (SELECT unnest(a.customer.accounts) AS acct) t ON true
"""
