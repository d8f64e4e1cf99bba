"""Company, security and financial loads from the FINWIRE records.

* DimCompany: one type-2 version per CMP record, per CIK in posting order.
* DimSecurity: one version per SEC record, per symbol, tied to the company
  version in force on its posting date by CIK or by name.
* Financial: FIN filings tied the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import all_digits, classify_rating, rating_is_valid

from ..operators.quality import checked, conform, counters, max_width, messages, not_null
from ..operators.scd import assign_surrogate_keys, close_versions
from ..sources.finwire import (
    PARSE_FINWIRE_CMP_SQL, PARSE_FINWIRE_FIN_SQL, PARSE_FINWIRE_SEC_SQL, clean_line,
    finwire_records, record_type,
)
from ..sources.tables import read_feed
from .common import Loaded, codes, decode
from .store import logged, published

DIM_COMPANY_COLUMNS = (
    "SK_CompanyID", "CompanyID", "Status", "Name", "Industry", "SPrating", "isLowGrade",
    "CEO", "AddressLine1", "AddressLine2", "PostalCode", "City", "StateProv", "Country",
    "Description", "FoundingDate", "IsCurrent", "BatchID", "EffectiveDate", "EndDate",
)

# (column, required, max width) of DimCompany text columns.
DIM_COMPANY_CHECKS = (
    ("Status", True, 10), ("Name", True, 60), ("Industry", True, 50), ("SPrating", False, 4),
    ("CEO", True, 100), ("AddressLine1", False, 80), ("AddressLine2", False, 80),
    ("PostalCode", True, 12), ("City", True, 25), ("StateProv", True, 20),
    ("Country", False, 24), ("Description", True, 150),
)


def _column_rules(spec) -> list:
    rules = []
    for col, required, width in spec:
        if required:
            rules.append(not_null(col))
        if width:
            rules.append(max_width(col, width))
    return rules


def build_dim_company(cmp: DataFrame, status_codes: DataFrame, industry_codes: DataFrame,
                      batch_id: int = 1) -> Loaded:
    """DimCompany versions from parsed CMP records."""
    df = decode(cmp, status_codes, "Status", "_status_name")
    df = decode(df, industry_codes, "IndustryID", "_industry_name")
    rating, low = classify_rating(F.col("SPrating"))
    df = df.select(
        "rec_id", "PTS",
        F.col("CIK").alias("CompanyID"),
        F.col("_status_name").alias("Status"),
        F.col("CompanyName").alias("Name"),
        F.col("_industry_name").alias("Industry"),
        rating.alias("SPrating"), low.alias("isLowGrade"),
        F.col("CEOname").alias("CEO"),
        F.col("AddrLine1").alias("AddressLine1"), F.col("AddrLine2").alias("AddressLine2"),
        "PostalCode", "City", F.col("StateProvince").alias("StateProv"), "Country",
        "Description", "FoundingDate",
        F.lit(batch_id).alias("BatchID"),
        F.to_date("PTS").alias("EffectiveDate"),
    )
    df = close_versions(df, ["CompanyID"], ["PTS", "rec_id"])
    df = assign_surrogate_keys(df, ["CompanyID", "PTS", "rec_id"], "SK_CompanyID")
    rules = [not_null("CompanyID"), *_column_rules(DIM_COMPANY_CHECKS)]
    table = checked(df.select(*DIM_COMPANY_COLUMNS), rules)
    alerts = invalid_rating_alerts(cmp, batch_id)
    return Loaded(table.drop("rules"), table.filter(F.size("rules") > 0), [alerts])


def invalid_rating_alerts(cmp: DataFrame, batch_id: int = 1) -> DataFrame:
    """'Invalid SPRating' per CMP record whose rating is not valid (blank included)."""
    bad = cmp.filter(~rating_is_valid(F.col("SPrating")))
    data = F.concat(F.lit("CO_ID = "), F.col("CIK").cast("string"),
                    F.lit(", CO_SP_RATE = "), F.coalesce(F.col("SPrating"), F.lit("")))
    return messages(bad, batch_id, "DimCompany", "Invalid SPRating", data)


def dim_company(spark: SparkSession, feed_dir: str) -> Loaded:
    return build_dim_company(
        finwire_records(spark, feed_dir, "CMP"),
        codes(spark, feed_dir, "STATUS"), codes(spark, feed_dir, "INDUSTRY"),
    )


def load_dim_company(spark: SparkSession, feed_dir: str) -> DataFrame:
    """DimCompany: type-2 versions per CIK with decoded codes and rating class."""
    return published("DimCompany", dim_company(spark, feed_dir))


def alert_invalid_rating(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One alert per company record with an invalid or blank S&P rating."""
    return logged("alert_invalid_rating", invalid_rating_alerts(finwire_records(spark, feed_dir, "CMP")))


# ------------------------------------------------------------ company links

def resolve_company(
    recs: DataFrame,
    companies: DataFrame,
    row_key: str = "rec_id",
    ref: str = "CoNameOrCIK",
    day: Column | None = None,
) -> DataFrame:
    """Company version in force on ``day`` for each record's id-or-name reference.

    An all-digit reference matches CompanyID as a number, anything else
    matches Name ignoring case.  Both kinds go through one equi-join on a
    tagged probe key, with validity as the residual; ties between companies
    sharing a name go to the smallest surrogate key.  Adds ``matched_by``,
    ``_co_sk``, ``_co_id`` and ``_co_eff``; one output row per record.
    """
    day = day if day is not None else F.to_date("PTS")
    is_id = all_digits(F.col(ref))
    probe = F.when(is_id, F.concat(F.lit("I:"), F.col(ref).try_cast("bigint").cast("string"))) \
             .otherwise(F.concat(F.lit("N:"), F.upper(F.col(ref))))
    side = companies.select(
        F.explode(F.array(
            F.concat(F.lit("I:"), F.col("CompanyID").cast("string")),
            F.concat(F.lit("N:"), F.upper(F.col("Name"))),
        )).alias("_k"),
        F.col("SK_CompanyID").alias("_sk"), F.col("CompanyID").alias("_cid"),
        F.col("EffectiveDate").alias("_eff"), F.col("EndDate").alias("_end"),
    ).filter(F.col("_k").isNotNull())
    probed = recs.withColumn("_probe", probe).withColumn("_day", day)
    joined = probed.join(
        side,
        (F.col("_probe") == F.col("_k")) & (F.col("_eff") <= F.col("_day"))
        & (F.col("_day") < F.col("_end")),
        "left",
    )
    rec_cols = list(recs.columns)
    best = joined.groupBy(row_key).agg(
        F.any_value(F.struct(*[F.col(c) for c in rec_cols if c != row_key])).alias("_r"),
        F.min(F.when(F.col("_sk").isNotNull(), F.struct("_sk", "_cid", "_eff"))).alias("_c"),
        F.any_value(is_id).alias("_is_id"),
    )
    return best.select(
        row_key, "_r.*",
        F.when(F.col("_is_id"), F.lit("CIK")).otherwise(F.lit("NAME")).alias("matched_by"),
        F.col("_c._sk").alias("_co_sk"), F.col("_c._cid").alias("_co_id"),
        F.col("_c._eff").alias("_co_eff"),
    )


def security_company_link(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each security record's company version, resolved by id or by name."""
    sec = finwire_records(spark, feed_dir, "SEC")
    comp = dim_company(spark, feed_dir).table
    res = resolve_company(sec.select("rec_id", "Symbol", "PTS", "CoNameOrCIK"), comp)
    return res.select(
        "rec_id", "Symbol", F.to_date("PTS").alias("post_date"), "matched_by",
        F.col("_co_id").alias("CompanyID"), F.col("_co_eff").alias("company_version_start"),
    )


DIM_SECURITY_COLUMNS = (
    "SK_SecurityID", "Symbol", "Issue", "Status", "Name", "ExchangeID", "SK_CompanyID",
    "SharesOutstanding", "FirstTrade", "FirstTradeOnExchange", "Dividend", "IsCurrent",
    "BatchID", "EffectiveDate", "EndDate",
)

DIM_SECURITY_CHECKS = (
    ("Symbol", True, 15), ("Issue", True, 6), ("Status", True, 10), ("Name", True, 70),
    ("ExchangeID", True, 6),
)


def build_dim_security(sec: DataFrame, status_codes: DataFrame, companies: DataFrame,
                       batch_id: int = 1) -> Loaded:
    """DimSecurity versions; versions without a company are rejects."""
    res = resolve_company(sec, companies)
    df = decode(res, status_codes, "Status", "_status_name")
    df = df.select(
        "rec_id", "PTS", "Symbol",
        F.col("IssueType").alias("Issue"),
        F.col("_status_name").alias("Status"),
        "Name", F.col("ExID").alias("ExchangeID"),
        F.col("_co_sk").alias("SK_CompanyID"),
        F.col("ShOut").alias("SharesOutstanding"),
        F.col("FirstTradeDate").alias("FirstTrade"),
        F.col("FirstTradeExchg").alias("FirstTradeOnExchange"),
        "Dividend",
        F.lit(batch_id).alias("BatchID"),
        F.to_date("PTS").alias("EffectiveDate"),
    )
    df = close_versions(df, ["Symbol"], ["PTS", "rec_id"])
    df = assign_surrogate_keys(df, ["Symbol", "PTS", "rec_id"], "SK_SecurityID")
    rules = [not_null("SK_CompanyID", "company_missing"), *_column_rules(DIM_SECURITY_CHECKS),
             not_null("SharesOutstanding"), not_null("FirstTrade"),
             not_null("FirstTradeOnExchange"), not_null("Dividend")]
    full = checked(df.select(*DIM_SECURITY_COLUMNS), rules)
    table = full.filter(F.col("SK_CompanyID").isNotNull()).drop("rules")
    return Loaded(table, full.filter(F.size("rules") > 0))


def dim_security(spark: SparkSession, feed_dir: str, companies: DataFrame | None = None) -> Loaded:
    companies = companies if companies is not None else dim_company(spark, feed_dir).table
    return build_dim_security(finwire_records(spark, feed_dir, "SEC"),
                              codes(spark, feed_dir, "STATUS"), companies)


def load_dim_security(spark: SparkSession, feed_dir: str) -> DataFrame:
    """DimSecurity: type-2 versions per symbol tied to the company version in force."""
    return published("DimSecurity", dim_security(spark, feed_dir))


FINANCIAL_COLUMNS = (
    "SK_CompanyID", "FI_YEAR", "FI_QTR", "FI_QTR_START_DATE", "FI_REVENUE", "FI_NET_EARN",
    "FI_BASIC_EPS", "FI_DILUT_EPS", "FI_MARGIN", "FI_INVENTORY", "FI_ASSETS", "FI_LIABILITY",
    "FI_OUT_BASIC", "FI_OUT_DILUT",
)


def build_financial(fin: DataFrame, companies: DataFrame) -> Loaded:
    """Financial rows; records without a company or with unparsable fields are rejects."""
    res = resolve_company(fin, companies)
    df = res.select(
        "rec_id",
        F.col("_co_sk").alias("SK_CompanyID"),
        F.col("_co_id").alias("CompanyID"),
        F.col("Year").alias("FI_YEAR"), F.col("Quarter").alias("FI_QTR"),
        F.col("QtrStartDate").alias("FI_QTR_START_DATE"),
        F.col("Revenue").alias("FI_REVENUE"), F.col("Earnings").alias("FI_NET_EARN"),
        F.col("EPS").alias("FI_BASIC_EPS"), F.col("DilutedEPS").alias("FI_DILUT_EPS"),
        F.col("Margin").alias("FI_MARGIN"), F.col("Inventory").alias("FI_INVENTORY"),
        F.col("Assets").alias("FI_ASSETS"), F.col("Liabilities").alias("FI_LIABILITY"),
        F.col("ShOut").alias("FI_OUT_BASIC"), F.col("DilutedShOut").alias("FI_OUT_DILUT"),
        "PostingDate",
    )
    rules = [not_null("SK_CompanyID", "company_missing")] + [
        not_null(c, f"{c}_unparsable") for c in FINANCIAL_COLUMNS[1:]]
    valid, rejects = conform(df, rules)
    return Loaded(valid, rejects, [])


def financial(spark: SparkSession, feed_dir: str, companies: DataFrame | None = None) -> Loaded:
    companies = companies if companies is not None else dim_company(spark, feed_dir).table
    return build_financial(finwire_records(spark, feed_dir, "FIN"), companies)


def load_financial(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Financial: quarterly filings tied to the company version in force at posting."""
    return published("Financial", financial(spark, feed_dir), columns=FINANCIAL_COLUMNS)


def trailing_eps_by_company(fin_rows: DataFrame, key: str = "CompanyID") -> DataFrame:
    """Sum of basic EPS over the four quarters before each filed quarter.

    Filings are reduced to one row per key and quarter; the window then
    ranges over at most a handful of quarter rows per company.
    """
    q = F.col("FI_YEAR") * 4 + F.col("FI_QTR") - 1
    per_q = fin_rows.groupBy(key, "FI_YEAR", "FI_QTR").agg(F.sum("FI_BASIC_EPS").alias("_eps"))
    w = Window.partitionBy(key).orderBy(q).rangeBetween(-4, -1)
    return per_q.select(
        key, "FI_YEAR", "FI_QTR",
        F.sum("_eps").over(w).cast("decimal(20,2)").alias("eps_4q"),
        F.count("_eps").over(w).cast("int").alias("n_quarters"),
    )


def quarterly_trailing_eps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per company and filed quarter, basic EPS summed over the four quarters before."""
    return trailing_eps_by_company(financial(spark, feed_dir).table)


def audit_finwire_counters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """FW_CMP, FW_SEC and FW_FIN: record counts per type in the quarterly files."""
    lines = read_feed(spark, feed_dir, "finwire")
    rt = record_type(clean_line(F.col("line")))
    per = lines.agg(
        F.count_if(rt == "CMP").alias("FW_CMP"),
        F.count_if(rt == "SEC").alias("FW_SEC"),
        F.count_if(rt == "FIN").alias("FW_FIN"),
    ).withColumn("batch_id", F.lit(1))
    parts = [counters(per, ds, [attr]) for ds, attr in
             (("DimCompany", "FW_CMP"), ("DimSecurity", "FW_SEC"), ("Financial", "FW_FIN"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------- SQL statements for DuckDB


_COMPANY_VERSIONS_CTE = f"""
cmp AS ({PARSE_FINWIRE_CMP_SQL}),
v AS (
  SELECT c.*, st.name AS status_name, ind.name AS industry_name,
         CAST(c.PTS AS DATE) AS eff,
         regexp_full_match(c.SPrating, '(AAA|CC|C|D|(AA|A|BBB|BB|B|CCC)[+-]?)') AS ok
  FROM cmp c
  LEFT JOIN (SELECT code, name FROM ref_codes WHERE code_set = 'STATUS') st ON c.Status = st.code
  LEFT JOIN (SELECT code, name FROM ref_codes WHERE code_set = 'INDUSTRY') ind
         ON c.IndustryID = ind.code),
comp AS (
  SELECT CAST(row_number() OVER (ORDER BY CIK NULLS FIRST, PTS NULLS FIRST, rec_id) - 1 AS BIGINT)
           AS SK_CompanyID,
         CIK AS CompanyID, status_name AS Status, CompanyName AS Name, industry_name AS Industry,
         CASE WHEN ok THEN SPrating END AS SPrating,
         CASE WHEN ok THEN NOT (SPrating LIKE 'A%' OR SPrating LIKE 'BBB%') END AS isLowGrade,
         CEOname AS CEO, AddrLine1 AS AddressLine1, AddrLine2 AS AddressLine2, PostalCode, City,
         StateProvince AS StateProv, Country, Description, FoundingDate,
         (lead(eff) OVER w) IS NULL AS IsCurrent, 1 AS BatchID, eff AS EffectiveDate,
         COALESCE(lead(eff) OVER w, DATE '9999-12-31') AS EndDate
  FROM v WINDOW w AS (PARTITION BY CIK ORDER BY PTS NULLS FIRST, rec_id))"""

LOAD_DIM_COMPANY_SQL = f"WITH {_COMPANY_VERSIONS_CTE}\nSELECT * FROM comp"


def _link_cte(src: str, parse_sql: str) -> str:
    return f"""
{src} AS ({parse_sql}),
{src}_cand AS (
  SELECT s.rec_id, c.SK_CompanyID, c.CompanyID, c.EffectiveDate
  FROM {src} s JOIN comp c
    ON (CASE WHEN s.CompanyIsCIK THEN c.CompanyID = TRY_CAST(s.CoNameOrCIK AS BIGINT)
             ELSE upper(c.Name) = upper(s.CoNameOrCIK) END)
   AND c.EffectiveDate <= CAST(s.PTS AS DATE) AND CAST(s.PTS AS DATE) < c.EndDate),
{src}_best AS (
  SELECT rec_id, min(SK_CompanyID) AS sk, arg_min(CompanyID, SK_CompanyID) AS cid,
         arg_min(EffectiveDate, SK_CompanyID) AS ceff
  FROM {src}_cand GROUP BY rec_id)"""


SECURITY_COMPANY_LINK_SQL = f"""WITH {_COMPANY_VERSIONS_CTE},{_link_cte('sec', PARSE_FINWIRE_SEC_SQL)}
SELECT s.rec_id, s.Symbol, CAST(s.PTS AS DATE) AS post_date,
       CASE WHEN s.CompanyIsCIK THEN 'CIK' ELSE 'NAME' END AS matched_by,
       b.cid AS CompanyID, b.ceff AS company_version_start
FROM sec s LEFT JOIN sec_best b ON s.rec_id = b.rec_id"""

LOAD_DIM_SECURITY_SQL = f"""WITH {_COMPANY_VERSIONS_CTE},{_link_cte('sec', PARSE_FINWIRE_SEC_SQL)},
sv AS (
  SELECT s.*, b.sk, st.name AS status_name, CAST(s.PTS AS DATE) AS eff
  FROM sec s LEFT JOIN sec_best b ON s.rec_id = b.rec_id
  LEFT JOIN (SELECT code, name FROM ref_codes WHERE code_set = 'STATUS') st ON s.Status = st.code),
allv AS (
  SELECT CAST(row_number() OVER (ORDER BY Symbol NULLS FIRST, PTS NULLS FIRST, rec_id) - 1 AS BIGINT)
           AS SK_SecurityID,
         Symbol, IssueType AS Issue, status_name AS Status, Name, ExID AS ExchangeID,
         sk AS SK_CompanyID, ShOut AS SharesOutstanding, FirstTradeDate AS FirstTrade,
         FirstTradeExchg AS FirstTradeOnExchange, Dividend,
         (lead(eff) OVER w) IS NULL AS IsCurrent, 1 AS BatchID, eff AS EffectiveDate,
         COALESCE(lead(eff) OVER w, DATE '9999-12-31') AS EndDate
  FROM sv WINDOW w AS (PARTITION BY Symbol ORDER BY PTS NULLS FIRST, rec_id))
SELECT * FROM allv WHERE SK_CompanyID IS NOT NULL"""

_FINANCIAL_CTE = f"""{_link_cte('fin', PARSE_FINWIRE_FIN_SQL)},
finv AS (
  SELECT b.sk AS SK_CompanyID, b.cid AS CompanyID, Year AS FI_YEAR, Quarter AS FI_QTR,
         QtrStartDate AS FI_QTR_START_DATE, Revenue AS FI_REVENUE, Earnings AS FI_NET_EARN,
         EPS AS FI_BASIC_EPS, DilutedEPS AS FI_DILUT_EPS, Margin AS FI_MARGIN,
         Inventory AS FI_INVENTORY, Assets AS FI_ASSETS, Liabilities AS FI_LIABILITY,
         ShOut AS FI_OUT_BASIC, DilutedShOut AS FI_OUT_DILUT
  FROM fin f JOIN fin_best b ON f.rec_id = b.rec_id
  WHERE Year IS NOT NULL AND Quarter IS NOT NULL AND QtrStartDate IS NOT NULL
    AND PostingDate IS NOT NULL AND Revenue IS NOT NULL AND Earnings IS NOT NULL
    AND EPS IS NOT NULL AND DilutedEPS IS NOT NULL AND Margin IS NOT NULL
    AND Inventory IS NOT NULL AND Assets IS NOT NULL AND Liabilities IS NOT NULL
    AND ShOut IS NOT NULL AND DilutedShOut IS NOT NULL)"""

LOAD_FINANCIAL_SQL = f"""WITH {_COMPANY_VERSIONS_CTE},{_FINANCIAL_CTE}
SELECT * EXCLUDE (CompanyID) FROM finv"""

QUARTERLY_TRAILING_EPS_SQL = f"""WITH {_COMPANY_VERSIONS_CTE},{_FINANCIAL_CTE},
q AS (SELECT DISTINCT CompanyID, FI_YEAR, FI_QTR FROM finv)
SELECT q.CompanyID, q.FI_YEAR, q.FI_QTR,
       CAST(SUM(f.FI_BASIC_EPS) AS DECIMAL(20,2)) AS eps_4q,
       CAST(COUNT(DISTINCT f.FI_YEAR * 4 + f.FI_QTR) AS INTEGER) AS n_quarters
FROM q LEFT JOIN finv f ON f.CompanyID = q.CompanyID
  AND (f.FI_YEAR * 4 + f.FI_QTR - 1) BETWEEN (q.FI_YEAR * 4 + q.FI_QTR - 1) - 4
                                         AND (q.FI_YEAR * 4 + q.FI_QTR - 1) - 1
GROUP BY 1, 2, 3"""

ALERT_INVALID_RATING_SQL = f"""WITH cmp AS ({PARSE_FINWIRE_CMP_SQL})
SELECT CAST(NULL AS TIMESTAMP) AS MessageDateAndTime, 1 AS BatchID,
       'DimCompany' AS MessageSource, 'Invalid SPRating' AS MessageText, 'Alert' AS MessageType,
       'CO_ID = ' || CAST(CIK AS VARCHAR) || ', CO_SP_RATE = ' || COALESCE(SPrating, '')
         AS MessageData
FROM cmp
WHERE NOT COALESCE(regexp_full_match(SPrating, '(AAA|CC|C|D|(AA|A|BBB|BB|B|CCC)[+-]?)'), false)"""

AUDIT_FINWIRE_COUNTERS_SQL = """
SELECT ds AS DataSet, 1 AS BatchID, DATE '2016-12-29' AS Date, attr AS Attribute,
       CAST(n AS BIGINT) AS Value, CAST(NULL AS DECIMAL(15,5)) AS DValue
FROM (
  SELECT 'DimCompany' AS ds, 'FW_CMP' AS attr,
         count_if(substring(regexp_replace(line, '\\r$', ''), 16, 3) = 'CMP') AS n FROM finwire
  UNION ALL
  SELECT 'DimSecurity', 'FW_SEC',
         count_if(substring(regexp_replace(line, '\\r$', ''), 16, 3) = 'SEC') FROM finwire
  UNION ALL
  SELECT 'Financial', 'FW_FIN',
         count_if(substring(regexp_replace(line, '\\r$', ''), 16, 3) = 'FIN') FROM finwire)"""
