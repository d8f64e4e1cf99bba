"""Code tables and the broker dimension.

Code tables are typed copies of fixed code lists; rows breaking NOT NULL or
width are quarantined with the rules they break.  DimBroker keeps employees
whose job code marks a broker, one open version each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import conform, counters, max_width, not_null
from ..operators.scd import assign_surrogate_keys
from ..sources.tables import END_OF_TIME, FIRST_CALENDAR_DAY, read_feed
from .common import Loaded
from .store import published

BROKER_JOB_CODE = 314


def _code_table(df: DataFrame, mapping, required, widths) -> Loaded:
    table = df.select(*[F.col(src).alias(dst) for dst, src in mapping])
    rules = [not_null(c) for c in required] + [max_width(c, w) for c, w in widths]
    valid, rejects = conform(table, rules)
    return Loaded(valid, rejects)


def status_type(spark: SparkSession, feed_dir: str) -> Loaded:
    codes = read_feed(spark, feed_dir, "ref_codes").filter(F.col("code_set") == "STATUS")
    return _code_table(codes, [("ST_ID", "code"), ("ST_NAME", "name")],
                       ["ST_ID", "ST_NAME"], [("ST_ID", 4), ("ST_NAME", 10)])


def trade_type(spark: SparkSession, feed_dir: str) -> Loaded:
    codes = read_feed(spark, feed_dir, "ref_codes").filter(F.col("code_set") == "TRADE_TYPE")
    return _code_table(
        codes,
        [("TT_ID", "code"), ("TT_NAME", "name"), ("TT_IS_SELL", "is_sell"),
         ("TT_IS_MRKT", "is_market")],
        ["TT_ID", "TT_NAME", "TT_IS_SELL", "TT_IS_MRKT"], [("TT_ID", 3), ("TT_NAME", 12)])


def industry(spark: SparkSession, feed_dir: str) -> Loaded:
    codes = read_feed(spark, feed_dir, "ref_codes").filter(F.col("code_set") == "INDUSTRY")
    return _code_table(
        codes, [("IN_ID", "code"), ("IN_NAME", "name"), ("IN_SC_ID", "sector_id")],
        ["IN_ID", "IN_NAME", "IN_SC_ID"], [("IN_ID", 2), ("IN_NAME", 50), ("IN_SC_ID", 4)])


def tax_rate(spark: SparkSession, feed_dir: str) -> Loaded:
    rates = read_feed(spark, feed_dir, "tax_rates")
    return _code_table(
        rates, [("TX_ID", "tx_id"), ("TX_NAME", "tx_name"), ("TX_RATE", "tx_rate")],
        ["TX_ID", "TX_NAME", "TX_RATE"], [("TX_ID", 4), ("TX_NAME", 50)])


def load_status_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """StatusType from the STATUS code list."""
    return published("StatusType", status_type(spark, feed_dir))


def load_trade_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """TradeType from the TRADE_TYPE code list."""
    return published("TradeType", trade_type(spark, feed_dir))


def load_industry(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Industry from the INDUSTRY code list."""
    return published("Industry", industry(spark, feed_dir))


def load_tax_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """TaxRate, typed and checked."""
    return published("TaxRate", tax_rate(spark, feed_dir))


LOAD_STATUS_TYPE_SQL = """
SELECT code AS ST_ID, name AS ST_NAME FROM ref_codes
WHERE code_set = 'STATUS' AND code IS NOT NULL AND name IS NOT NULL
  AND length(code) <= 4 AND length(name) <= 10"""

LOAD_TRADE_TYPE_SQL = """
SELECT code AS TT_ID, name AS TT_NAME, is_sell AS TT_IS_SELL, is_market AS TT_IS_MRKT
FROM ref_codes
WHERE code_set = 'TRADE_TYPE' AND code IS NOT NULL AND name IS NOT NULL AND is_sell IS NOT NULL
  AND is_market IS NOT NULL AND length(code) <= 3 AND length(name) <= 12"""

LOAD_INDUSTRY_SQL = """
SELECT code AS IN_ID, name AS IN_NAME, sector_id AS IN_SC_ID FROM ref_codes
WHERE code_set = 'INDUSTRY' AND code IS NOT NULL AND name IS NOT NULL AND sector_id IS NOT NULL
  AND length(code) <= 2 AND length(name) <= 50 AND length(sector_id) <= 4"""

LOAD_TAX_RATE_SQL = """
SELECT tx_id AS TX_ID, tx_name AS TX_NAME, tx_rate AS TX_RATE FROM tax_rates
WHERE tx_id IS NOT NULL AND tx_name IS NOT NULL AND tx_rate IS NOT NULL
  AND length(tx_id) <= 4 AND length(tx_name) <= 50"""


# ------------------------------------------------------------------ brokers

DIM_BROKER_COLUMNS = (
    "SK_BrokerID", "BrokerID", "ManagerID", "FirstName", "LastName", "MiddleInitial", "Branch",
    "Office", "Phone", "IsCurrent", "BatchID", "EffectiveDate", "EndDate",
)


def build_dim_broker(hr: DataFrame, batch_id: int = 1,
                     effective: Column | None = None) -> Loaded:
    """DimBroker: brokers (job code 314), blank text as NULL, one open version each.

    ``effective`` (default: the first calendar day) is every broker's
    EffectiveDate.
    """
    def blank(c: str):
        return F.nullif(F.col(c), F.lit(""))

    brokers = hr.filter(F.col("job_code") == BROKER_JOB_CODE).select(
        F.col("employee_id").alias("BrokerID"), F.col("manager_id").alias("ManagerID"),
        blank("first_name").alias("FirstName"), blank("last_name").alias("LastName"),
        blank("middle_initial").alias("MiddleInitial"), blank("branch").alias("Branch"),
        blank("office").alias("Office"), blank("phone").alias("Phone"),
        F.lit(True).alias("IsCurrent"), F.lit(batch_id).alias("BatchID"),
        (effective if effective is not None else F.lit(FIRST_CALENDAR_DAY)).alias("EffectiveDate"),
        F.lit(END_OF_TIME).alias("EndDate"),
    )
    rules = [not_null("FirstName"), not_null("LastName"), max_width("FirstName", 50),
             max_width("LastName", 50), max_width("MiddleInitial", 1), max_width("Branch", 50),
             max_width("Office", 50), max_width("Phone", 14)]
    valid, rejects = conform(brokers, rules)
    table = assign_surrogate_keys(valid, ["BrokerID"], "SK_BrokerID").select(*DIM_BROKER_COLUMNS)
    return Loaded(table, rejects)


def dim_broker(spark: SparkSession, feed_dir: str, effective: Column | None = None) -> Loaded:
    return build_dim_broker(read_feed(spark, feed_dir, "hr_employees"), effective=effective)


def load_dim_broker(spark: SparkSession, feed_dir: str) -> DataFrame:
    """DimBroker from the HR file."""
    return published("DimBroker", dim_broker(spark, feed_dir))


LOAD_DIM_BROKER_SQL = """
WITH b AS (
  SELECT employee_id AS BrokerID, manager_id AS ManagerID, NULLIF(first_name, '') AS FirstName,
    NULLIF(last_name, '') AS LastName, NULLIF(middle_initial, '') AS MiddleInitial,
    NULLIF(branch, '') AS Branch, NULLIF(office, '') AS Office, NULLIF(phone, '') AS Phone
  FROM hr_employees WHERE job_code = 314),
v AS (
  SELECT * FROM b WHERE FirstName IS NOT NULL AND LastName IS NOT NULL
    AND length(FirstName) <= 50 AND length(LastName) <= 50
    AND COALESCE(length(MiddleInitial) <= 1, true) AND COALESCE(length(Branch) <= 50, true)
    AND COALESCE(length(Office) <= 50, true) AND COALESCE(length(Phone) <= 14, true))
SELECT CAST(row_number() OVER (ORDER BY BrokerID) - 1 AS BIGINT) AS SK_BrokerID, BrokerID,
  ManagerID, FirstName, LastName, MiddleInitial, Branch, Office, Phone, true AS IsCurrent,
  1 AS BatchID, DATE '1950-01-01' AS EffectiveDate, DATE '9999-12-31' AS EndDate
FROM v"""


def audit_broker_counters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """HR_BROKERS: number of HR rows whose job code marks a broker."""
    hr = read_feed(spark, feed_dir, "hr_employees")
    per = hr.agg(F.count_if(F.col("job_code") == BROKER_JOB_CODE).alias("HR_BROKERS")) \
            .withColumn("batch_id", F.lit(1))
    return counters(per, "DimBroker", ["HR_BROKERS"])


AUDIT_BROKER_COUNTERS_SQL = """
SELECT 'DimBroker' AS DataSet, 1 AS BatchID, DATE '2016-12-29' AS Date, 'HR_BROKERS' AS Attribute,
  CAST(count_if(job_code = 314) AS BIGINT) AS Value, CAST(NULL AS DECIMAL(15,5)) AS DValue
FROM hr_employees"""
