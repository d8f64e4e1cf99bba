"""Customer dimension: replay of the action log into type-2 versions.

Each NEW, UPDCUST or INACT action is one version of its customer.  A
version's attributes are the latest non-NULL value among its own and
earlier actions (absent keeps, empty clears); INACT makes the customer
INACTIVE from then on.  The replay is one window sort per customer; the
incremental path seeds it with each touched customer's current version so
only that customer's new actions are replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..functions.scalars import format_phone, marketing_nameplate, match_key

from ..operators.quality import checked, conform, counters, max_width, messages
from ..operators.scd import assign_surrogate_keys, replay_versions
from ..sources.actions import customer_rows
from ..sources.tables import batch_date, last_batch, read_feed
from .common import Loaded
from .store import logged, published, quarantined

ORDER = ("batch_id", "action_ts", "action_seq")
KEYS = ("CustomerID",)

# Version attribute -> leaf of the flattened action (text until replayed).
TEXT_ATTRS = (
    ("TaxID", "c_tax_id"), ("LastName", "c_l_name"), ("FirstName", "c_f_name"),
    ("MiddleInitial", "c_m_name"), ("Gender", "c_gndr"), ("Tier", "c_tier"), ("DOB", "c_dob"),
    ("AddressLine1", "c_adline1"), ("AddressLine2", "c_adline2"), ("PostalCode", "c_zipcode"),
    ("City", "c_city"), ("StateProv", "c_state_prov"), ("Country", "c_ctry"),
    ("Email1", "c_prim_email"), ("Email2", "c_alt_email"),
)
# Kept as given: phones keep the latest non-NULL struct; tax ids ignore empty text.
KEEP_ATTRS = ("c_phone_1", "c_phone_2", "c_phone_3", "_nat_tx", "_lcl_tx", "_dob_text")

VERSION_COLUMNS = (
    "CustomerID", "Seq", "TaxID", "Status", "LastName", "FirstName", "MiddleInitial", "Gender",
    "Tier", "DOB", "AddressLine1", "AddressLine2", "PostalCode", "City", "StateProv", "Country",
    "Email1", "Email2", "IsCurrent", "EffectiveDate", "EndDate",
)

# Replay state kept with each version beyond its columns: latest phones and tax ids.
STATE_EXTRAS = ("c_phone_1", "c_phone_2", "c_phone_3", "_nat_tx", "_lcl_tx")

DIM_CUSTOMER_CORE = (
    "SK_CustomerID", "CustomerID", "Status", "TaxID", "LastName", "FirstName", "MiddleInitial",
    "Gender", "Tier", "DOB", "AddressLine1", "AddressLine2", "PostalCode", "City", "StateProv",
    "Country", "Email1", "Email2", "IsCurrent", "BatchID", "EffectiveDate", "EndDate",
)


def customer_patches(actions: DataFrame) -> DataFrame:
    """Flat patch rows, one per customer event, attributes still as text."""
    rows = customer_rows(actions)
    return rows.select(
        F.col("c_id").alias("CustomerID"), *ORDER, "action_type",
        *[F.col(src).alias(name) for name, src in TEXT_ATTRS],
        "c_phone_1", "c_phone_2", "c_phone_3",
        F.nullif(F.col("c_nat_tx_id"), F.lit("")).alias("_nat_tx"),
        F.nullif(F.col("c_lcl_tx_id"), F.lit("")).alias("_lcl_tx"),
        F.col("c_dob").alias("_dob_text"),
        F.lit(False).alias("_seed"),
        F.lit(0).alias("_seed_seq"),
    )


def _typed(df: DataFrame) -> DataFrame:
    g = F.upper(F.col("Gender"))
    return df.withColumns({
        "Gender": F.when(F.col("Gender").isNull(), F.lit(None))
                   .when(g.isin("F", "M"), g).otherwise(F.lit("U")),
        "Tier": F.col("Tier").try_cast("int"),
        "DOB": F.try_to_date(F.col("DOB"), "yyyy-MM-dd"),
    })


def replay(patches: DataFrame) -> DataFrame:
    """Patch replay per customer; returns every patch row as a version."""
    inactive = (F.col("action_type") == "INACT") | (
        F.col("_seed") & (F.col("action_type") == "INACTIVE"))
    df = patches.withColumn("EffectiveDate", F.to_date("action_ts"))
    df = replay_versions(df, KEYS, ORDER, "EffectiveDate",
                         clear_attrs=[name for name, _ in TEXT_ATTRS], keep_attrs=KEEP_ATTRS,
                         flag=inactive)
    df = df.withColumn("Status", F.when(F.col("_flag"), F.lit("INACTIVE"))
                       .otherwise(F.lit("ACTIVE")))
    # a seeded customer continues from its current version's Seq
    base = patches.groupBy(*KEYS).agg(F.max("_seed_seq").alias("_base"))
    df = df.join(base, list(KEYS), "left") \
        .withColumn("Seq", (F.col("_pos") + F.col("_base")).cast("int")) \
        .drop("_base", "_pos", "_flag")
    return _typed(df)


def versions_from_actions(actions: DataFrame, batch_id: int = 1) -> DataFrame:
    """Customer versions of one batch of the action log (plus helper columns)."""
    patches = customer_patches(actions.filter(F.col("batch_id") == batch_id))
    return replay(patches).withColumn("BatchID", F.col("batch_id"))


def customer_versions_full(spark: SparkSession, feed_dir: str) -> DataFrame:
    return versions_from_actions(read_feed(spark, feed_dir, "customer_actions"))


def customer_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type-2 customer versions replayed from the batch-1 action log."""
    return customer_versions_full(spark, feed_dir).select(*VERSION_COLUMNS)


def with_customer_keys(versions: DataFrame) -> DataFrame:
    """SK_CustomerID dense from 0 in (CustomerID, Seq)."""
    return assign_surrogate_keys(versions, ["CustomerID", "Seq"], "SK_CustomerID")


# ----------------------------------------------------------- enrichments

def phones(versions: DataFrame) -> DataFrame:
    out = versions
    for k in (1, 2, 3):
        p = F.col(f"c_phone_{k}")
        out = out.withColumn(f"Phone{k}", format_phone(
            p.getField("c_ctry_code"), p.getField("c_area_code"),
            p.getField("c_local"), p.getField("c_ext")))
    return out


def customer_phones(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The three formatted phone numbers of each customer version."""
    return phones(customer_versions_full(spark, feed_dir)).select(
        "CustomerID", "Seq", "Phone1", "Phone2", "Phone3")


def tax_rates_of(versions: DataFrame, rates: DataFrame) -> DataFrame:
    """National and local tax rate names and rates; the rate table is fixed
    and small, so it is broadcast."""
    r = F.broadcast(rates.select("tx_id", "tx_name", "tx_rate"))
    nat = r.select(F.col("tx_id").alias("_nid"), F.col("tx_name").alias("NationalTaxRateDesc"),
                   F.col("tx_rate").alias("NationalTaxRate"))
    lcl = r.select(F.col("tx_id").alias("_lid"), F.col("tx_name").alias("LocalTaxRateDesc"),
                   F.col("tx_rate").alias("LocalTaxRate"))
    out = versions.join(nat, F.col("_nat_tx") == F.col("_nid"), "left")
    out = out.join(lcl, F.col("_lcl_tx") == F.col("_lid"), "left")
    return out.drop("_nid", "_lid")


def customer_tax_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """National and local tax rate names and rates of each customer version."""
    v = customer_versions_full(spark, feed_dir)
    return tax_rates_of(v, read_feed(spark, feed_dir, "tax_rates")).select(
        "CustomerID", "Seq", "NationalTaxRateDesc", "NationalTaxRate",
        "LocalTaxRateDesc", "LocalTaxRate")


def customer_match_key() -> Column:
    return match_key(F.col("LastName"), F.col("FirstName"), F.col("AddressLine1"),
                     F.col("AddressLine2"), F.col("PostalCode"))


def prospect_match_key() -> Column:
    return match_key(F.col("last_name"), F.col("first_name"), F.col("address_line1"),
                     F.col("address_line2"), F.col("postal_code"))


def prospect_marketing(prospects: DataFrame) -> DataFrame:
    """Per match key, the lowest agency id's marketing data (nameplate '' as NULL)."""
    p = prospects.select(
        prospect_match_key().alias("_mk"), "agency_id",
        F.col("credit_rating").alias("CreditRating"), F.col("net_worth").alias("NetWorth"),
        F.nullif(marketing_nameplate(
            F.col("net_worth"), F.col("income"), F.col("number_children"),
            F.col("number_credit_cards"), F.col("age"), F.col("credit_rating"),
            F.col("number_cars")), F.lit("")).alias("MarketingNameplate"),
    )
    return p.groupBy("_mk").agg(F.min_by(F.struct(
        F.col("agency_id").alias("AgencyID"), "CreditRating", "NetWorth", "MarketingNameplate"),
        F.col("agency_id")).alias("_m")).select("_mk", "_m.*")


def enrich_current(versions: DataFrame, prospects: DataFrame) -> DataFrame:
    """Marketing data from a matching prospect onto current versions only."""
    best = (prospect_marketing(prospects))
    cur = versions.withColumn("_mk", F.when(F.col("IsCurrent"), customer_match_key()))
    return cur.join(best, "_mk", "left").drop("_mk")


def customer_prospect_enrichment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Agency id, credit rating, net worth and nameplate of each current customer."""
    v = customer_versions_full(spark, feed_dir).filter("IsCurrent")
    p = read_feed(spark, feed_dir, "prospects").filter(F.col("batch_id") == 1)
    return enrich_current(v, p).select(
        "CustomerID", "AgencyID", "CreditRating", "NetWorth", "MarketingNameplate")


# ----------------------------------------------------------- quality

CUSTOMER_WIDTHS = (
    ("TaxID", 20), ("LastName", 30), ("FirstName", 30), ("MiddleInitial", 1), ("Gender", 1),
    ("AddressLine1", 80), ("AddressLine2", 80), ("PostalCode", 12), ("City", 25),
    ("StateProv", 20), ("Country", 24), ("Email1", 50), ("Email2", 50),
)
CUSTOMER_REQUIRED = ("TaxID", "LastName", "FirstName", "DOB", "AddressLine1", "PostalCode",
                     "City", "StateProv")


def customer_rules() -> list[tuple[str, Column]]:
    missing = F.lit(False)
    for c in CUSTOMER_REQUIRED:
        missing = missing | F.col(c).isNull()
    wide = F.lit(False)
    for c, w in CUSTOMER_WIDTHS:
        wide = wide | max_width(c, w)[1]
    bad_dob = F.col("DOB").isNull() & F.coalesce(F.col("_dob_text") != F.lit(""), F.lit(False))
    return [("required_missing", missing), ("too_wide", wide), ("bad_dob", bad_dob)]


def conform_customer_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer versions breaking the dimension's constraints, with the rules broken."""
    _valid, rejects = conform(customer_versions_full(spark, feed_dir), customer_rules())
    return quarantined("conform_customer_versions", rejects.select("CustomerID", "Seq", "rules"))


# ----------------------------------------------------------- alerts, counters

def _tier_invalid(tier: Column) -> Column:
    return ~tier.isin("1", "2", "3")


def tier_alerts(actions: DataFrame) -> DataFrame:
    """'Invalid customer tier' per NEW or UPDCUST setting a tier outside 1-3."""
    t = F.col("customer.c_tier")
    bad = actions.filter(F.col("action_type").isin("NEW", "UPDCUST") & t.isNotNull()
                         & (t != F.lit("")) & _tier_invalid(t))
    data = F.concat(F.lit("C_ID = "), F.col("customer.c_id").cast("string"),
                    F.lit(", C_TIER = "), t)
    return messages(bad, F.col("batch_id"), "DimCustomer", "Invalid customer tier", data)


def _dob_flags(actions: DataFrame, dates: dict | None = None):
    dob = F.try_to_date(F.col("customer.c_dob"), "yyyy-MM-dd")
    bdate = batch_date(F.col("batch_id"), dates)
    too_old = dob < F.add_months(bdate, -1200)
    too_young = dob > bdate
    return dob, too_old, too_young


def dob_alerts(actions: DataFrame, dates: dict | None = None) -> DataFrame:
    """'DOB out of range' per NEW or UPDCUST with a birth date in the future
    or more than 100 years before the batch date."""
    dob, too_old, too_young = _dob_flags(actions, dates)
    bad = actions.filter(F.col("action_type").isin("NEW", "UPDCUST") & dob.isNotNull()
                         & (too_old | too_young))
    data = F.concat(F.lit("C_ID = "), F.col("customer.c_id").cast("string"),
                    F.lit(", C_DOB = "), F.col("customer.c_dob"))
    return messages(bad, F.col("batch_id"), "DimCustomer", "DOB out of range", data)


def alert_invalid_tier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Alerts for customer actions that set a tier other than 1, 2 or 3."""
    return logged("alert_invalid_tier", tier_alerts(read_feed(spark, feed_dir, "customer_actions")))


def alert_dob_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Alerts for customer actions with a birth date out of range."""
    return logged("alert_dob_range", dob_alerts(read_feed(spark, feed_dir, "customer_actions")))


def customer_counters(actions: DataFrame) -> DataFrame:
    """C_NEW, C_UPDCUST, C_INACT, C_DOB_TO, C_DOB_TY, C_TIER_INV per batch."""
    at = F.col("action_type")
    t = F.col("customer.c_tier")
    _dob, too_old, too_young = _dob_flags(actions)
    cust = at.isin("NEW", "UPDCUST")
    tier_inv = ((at == "NEW") & (t.isNull() | _tier_invalid(t))) | (
        (at == "UPDCUST") & t.isNotNull() & _tier_invalid(t))
    per = actions.groupBy("batch_id").agg(
        F.count_if(at == "NEW").alias("C_NEW"),
        F.count_if(at == "UPDCUST").alias("C_UPDCUST"),
        F.count_if(at == "INACT").alias("C_INACT"),
        F.count_if(cust & F.coalesce(too_old, F.lit(False))).alias("C_DOB_TO"),
        F.count_if(cust & F.coalesce(too_young, F.lit(False))).alias("C_DOB_TY"),
        F.count_if(F.coalesce(tier_inv, F.lit(False))).alias("C_TIER_INV"),
    )
    return counters(per, "DimCustomer",
                    ["C_NEW", "C_UPDCUST", "C_INACT", "C_DOB_TO", "C_DOB_TY", "C_TIER_INV"])


def audit_customer_counters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer control totals per batch, computed from the action log."""
    return customer_counters(read_feed(spark, feed_dir, "customer_actions"))


def account_counters(actions: DataFrame) -> DataFrame:
    at = F.col("action_type")
    per = actions.groupBy("batch_id").agg(
        F.count_if(at == "ADDACCT").alias("CA_ADDACCT"),
        F.count_if(at == "UPDACCT").alias("CA_UPDACCT"),
        F.count_if(at == "CLOSEACCT").alias("CA_CLOSEACCT"),
    )
    return counters(per, "DimAccount", ["CA_ADDACCT", "CA_UPDACCT", "CA_CLOSEACCT"])


def audit_account_counters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Account control totals per batch, computed from the action log."""
    return account_counters(read_feed(spark, feed_dir, "customer_actions"))


# ----------------------------------------------------------- the dimension

DIM_CUSTOMER_COLUMNS = (
    "SK_CustomerID", "CustomerID", "TaxID", "Status", "LastName", "FirstName", "MiddleInitial",
    "Gender", "Tier", "DOB", "AddressLine1", "AddressLine2", "PostalCode", "City", "StateProv",
    "Country", "Phone1", "Phone2", "Phone3", "Email1", "Email2", "NationalTaxRateDesc",
    "NationalTaxRate", "LocalTaxRateDesc", "LocalTaxRate", "AgencyID", "CreditRating",
    "NetWorth", "MarketingNameplate", "IsCurrent", "BatchID", "EffectiveDate", "EndDate",
)


def build_dim_customer(actions: DataFrame, rates: DataFrame, prospects: DataFrame,
                       batch_id: int = 1):
    """DimCustomer of one batch with phones, tax rates and prospect data."""
    v = versions_from_actions(actions, batch_id)
    v = with_customer_keys(v)
    v = tax_rates_of(phones(v), rates)
    v = enrich_current(v, prospects.filter(F.col("batch_id") == batch_id))
    table = checked(v.select(*DIM_CUSTOMER_COLUMNS, "Seq", "_dob_text", *STATE_EXTRAS), customer_rules())
    rejects = table.filter(F.size("rules") > 0)
    batch_actions = actions.filter(F.col("batch_id") == batch_id)
    return Loaded(table.drop("_dob_text", "rules"), rejects.drop("_dob_text", *STATE_EXTRAS),
                  [tier_alerts(batch_actions), dob_alerts(batch_actions)])


def dim_customer_from_state(state: DataFrame, rates: DataFrame, prospects: DataFrame) -> DataFrame:
    """All DimCustomer columns from the replay state of some batch: phones and
    tax rates for every version, marketing data for current versions from
    the given prospect snapshot."""
    v = tax_rates_of(phones(state), rates)
    return enrich_current(v, prospects).select(*DIM_CUSTOMER_COLUMNS)


def load_dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """DimCustomer of the historical batch with all enrichments."""
    loaded = build_dim_customer(
        read_feed(spark, feed_dir, "customer_actions"), read_feed(spark, feed_dir, "tax_rates"),
        read_feed(spark, feed_dir, "prospects"),
    )
    return published("DimCustomer", loaded, columns=DIM_CUSTOMER_COLUMNS)


# ----------------------------------------------------------- incremental

def _seeds(current: DataFrame) -> DataFrame:
    """Current versions as replay seeds: attributes as text, ordered first."""
    return current.select(
        "CustomerID",
        F.col("BatchID").alias("batch_id"),
        F.lit(None).cast("timestamp_ntz").alias("action_ts"),
        F.lit(-1).cast("long").alias("action_seq"),
        F.col("Status").alias("action_type"),
        *[F.col(name).cast("string").alias(name) for name, _ in TEXT_ATTRS],
        *STATE_EXTRAS,
        F.col("DOB").cast("string").alias("_dob_text"),
        F.lit(True).alias("_seed"),
        F.col("Seq").alias("_seed_seq"),
    )


def apply_customer_batch(dim: DataFrame, actions: DataFrame, batch_id: int) -> DataFrame:
    """The customer dimension (core columns, with Seq) after one more batch.

    Only customers touched by the batch are replayed, seeded with their
    current version; their previous current version is closed on the new
    effective date, and new versions get keys from ``max + 1``.
    """
    patches = customer_patches(actions.filter(F.col("batch_id") == batch_id))
    touched = patches.select("CustomerID").distinct()
    touched_b = touched
    current = dim.filter(F.col("IsCurrent")).join(touched_b, "CustomerID", "left_semi")
    seeded = _seeds(current).unionByName(patches)
    replayed = replay(seeded)
    new = replayed.filter(~F.col("_seed")).withColumn("BatchID", F.lit(batch_id))
    first_new = new.groupBy("CustomerID").agg(F.min("EffectiveDate").alias("_close"))
    max_sk = dim.agg(F.max("SK_CustomerID")).first()[0]
    start = -1 if max_sk is None else int(max_sk)
    new = assign_surrogate_keys(new, ["CustomerID", "Seq"], "SK_CustomerID", start=start + 1)
    old = dim.join(first_new, "CustomerID", "left").withColumns({
        "EndDate": F.when(F.col("IsCurrent") & F.col("_close").isNotNull(), F.col("_close"))
                    .otherwise(F.col("EndDate")),
        "IsCurrent": F.col("IsCurrent") & F.col("_close").isNull(),
    }).drop("_close")
    cols = [*DIM_CUSTOMER_CORE, "Seq", *STATE_EXTRAS]
    return old.select(*cols).unionByName(new.select(*cols))


def customer_dimensions(spark: SparkSession, feed_dir: str, batch_id: int) -> dict[int, DataFrame]:
    """Core customer dimension (with Seq) after each batch 1..``batch_id``.

    Each state is checkpointed to the shared work folder, so later batches
    start from a short lineage.
    """
    actions = read_feed(spark, feed_dir, "customer_actions")
    dim = with_customer_keys(versions_from_actions(actions, 1)).select(
        *DIM_CUSTOMER_CORE, "Seq", *STATE_EXTRAS)
    states = {1: checkpointed(dim)}
    for b in range(2, batch_id + 1):
        states[b] = checkpointed(apply_customer_batch(states[b - 1], actions, b))
    return states


def customer_dimension_after(spark: SparkSession, feed_dir: str, batch_id: int) -> DataFrame:
    """Core customer dimension (with Seq) after ``batch_id``."""
    return customer_dimensions(spark, feed_dir, batch_id)[batch_id]


def update_dim_customer(spark: SparkSession, feed_dir: str, batch_id: int | None = None) -> DataFrame:
    """The whole customer dimension after an incremental batch (default: the last)."""
    n = batch_id or last_batch(spark, feed_dir)
    actions = read_feed(spark, feed_dir, "customer_actions").filter(F.col("batch_id") == n)
    loaded = Loaded(customer_dimension_after(spark, feed_dir, n), messages=[tier_alerts(actions), dob_alerts(actions)])
    return published("DimCustomer", loaded, n, DIM_CUSTOMER_CORE)


# ------------------------------------------------------- SQL statements for DuckDB

_TEXT_SQL = ",\n    ".join(
    f"NULLIF(last_value({n} IGNORE NULLS) OVER w, '') AS {n}" for n, _ in TEXT_ATTRS)
_PATH = {
    "c_tax_id": "customer.c_tax_id", "c_l_name": "customer.name.c_l_name",
    "c_f_name": "customer.name.c_f_name", "c_m_name": "customer.name.c_m_name",
    "c_gndr": "customer.c_gndr", "c_tier": "customer.c_tier", "c_dob": "customer.c_dob",
    "c_adline1": "customer.address.c_adline1", "c_adline2": "customer.address.c_adline2",
    "c_zipcode": "customer.address.c_zipcode", "c_city": "customer.address.c_city",
    "c_state_prov": "customer.address.c_state_prov", "c_ctry": "customer.address.c_ctry",
    "c_prim_email": "customer.contact_info.c_prim_email",
    "c_alt_email": "customer.contact_info.c_alt_email",
}
_SRC_SQL = ",\n    ".join(f"{_PATH[src]} AS {n}" for n, src in TEXT_ATTRS)

def _customer_versions_cte(batches: str, order: str) -> str:
    return f"""
cp AS (
  SELECT customer.c_id AS CustomerID, batch_id, action_ts, action_seq, action_type,
    {_SRC_SQL},
    customer.contact_info.c_phone_1 AS ph1, customer.contact_info.c_phone_2 AS ph2,
    customer.contact_info.c_phone_3 AS ph3,
    NULLIF(customer.tax_info.c_nat_tx_id, '') AS nat, NULLIF(customer.tax_info.c_lcl_tx_id, '') AS lcl
  FROM customer_actions WHERE {batches} AND action_type IN ('NEW', 'UPDCUST', 'INACT')),
cf AS (
  SELECT CustomerID, batch_id, action_ts, action_seq,
    {_TEXT_SQL},
    last_value(DOB IGNORE NULLS) OVER w AS dob_text,
    last_value(ph1 IGNORE NULLS) OVER w AS ph1, last_value(ph2 IGNORE NULLS) OVER w AS ph2,
    last_value(ph3 IGNORE NULLS) OVER w AS ph3,
    last_value(nat IGNORE NULLS) OVER w AS nat, last_value(lcl IGNORE NULLS) OVER w AS lcl,
    max(CASE WHEN action_type = 'INACT' THEN 1 ELSE 0 END) OVER w AS inact,
    CAST(row_number() OVER w2 - 1 AS INTEGER) AS Seq,
    CAST(action_ts AS DATE) AS eff, lead(CAST(action_ts AS DATE)) OVER w2 AS nxt
  FROM cp
  WINDOW w AS (PARTITION BY CustomerID ORDER BY {order}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY CustomerID ORDER BY {order})),
cv AS (
  SELECT CustomerID, Seq, TaxID, CASE WHEN inact = 1 THEN 'INACTIVE' ELSE 'ACTIVE' END AS Status,
    LastName, FirstName, MiddleInitial,
    CASE WHEN Gender IS NULL THEN NULL WHEN upper(Gender) IN ('F', 'M') THEN upper(Gender)
         ELSE 'U' END AS Gender,
    TRY_CAST(Tier AS INTEGER) AS Tier, CAST(try_strptime(DOB, '%Y-%m-%d') AS DATE) AS DOB,
    AddressLine1, AddressLine2, PostalCode, City, StateProv, Country, Email1, Email2,
    nxt IS NULL AS IsCurrent, eff AS EffectiveDate, COALESCE(nxt, DATE '9999-12-31') AS EndDate,
    ph1, ph2, ph3, nat, lcl, dob_text, batch_id
  FROM cf)"""


CUSTOMER_VERSIONS_CTE = _customer_versions_cte("batch_id = 1", "action_ts, action_seq")

# The customer dimension after every batch, as one replay over all batches in
# (batch, time, position) order; keys numbered by (batch, customer, Seq).
UPDATE_DIM_CUSTOMER_SQL = f"""WITH {_customer_versions_cte("true", "batch_id, action_ts, action_seq")}
SELECT CAST(row_number() OVER (ORDER BY batch_id, CustomerID, Seq) - 1 AS BIGINT) AS SK_CustomerID,
  CustomerID, Status, TaxID, LastName, FirstName, MiddleInitial, Gender, Tier, DOB, AddressLine1,
  AddressLine2, PostalCode, City, StateProv, Country, Email1, Email2, IsCurrent,
  batch_id AS BatchID, EffectiveDate, EndDate
FROM cv"""

CUSTOMER_VERSIONS_SQL = f"""WITH {CUSTOMER_VERSIONS_CTE}
SELECT {', '.join(VERSION_COLUMNS)} FROM cv"""


def _phone_sql(p: str) -> str:
    c, a, l, e = (f"NULLIF({p}.{f}, '')" for f in ("c_ctry_code", "c_area_code", "c_local", "c_ext"))
    return (f"CASE WHEN {l} IS NULL THEN NULL ELSE (CASE WHEN {c} IS NOT NULL AND {a} IS NOT NULL "
            f"THEN '+' || {c} || ' (' || {a} || ') ' || {l} WHEN {a} IS NOT NULL "
            f"THEN '(' || {a} || ') ' || {l} ELSE {l} END) || COALESCE({e}, '') END")


CUSTOMER_PHONES_SQL = f"""WITH {CUSTOMER_VERSIONS_CTE}
SELECT CustomerID, Seq, {_phone_sql('ph1')} AS Phone1, {_phone_sql('ph2')} AS Phone2,
       {_phone_sql('ph3')} AS Phone3
FROM cv"""

CUSTOMER_TAX_RATES_SQL = f"""WITH {CUSTOMER_VERSIONS_CTE}
SELECT CustomerID, Seq, n.tx_name AS NationalTaxRateDesc, n.tx_rate AS NationalTaxRate,
       l.tx_name AS LocalTaxRateDesc, l.tx_rate AS LocalTaxRate
FROM cv LEFT JOIN tax_rates n ON cv.nat = n.tx_id LEFT JOIN tax_rates l ON cv.lcl = l.tx_id"""

NAMEPLATE_SQL = """concat_ws('+',
  CASE WHEN NULLIF(net_worth, 0) > 1000000 OR NULLIF(income, 0) > 200000 THEN 'HighValue' END,
  CASE WHEN NULLIF(number_children, 0) > 3 OR NULLIF(number_credit_cards, 0) > 5 THEN 'Expenses' END,
  CASE WHEN NULLIF(age, 0) > 45 THEN 'Boomer' END,
  CASE WHEN NULLIF(income, 0) < 50000 OR NULLIF(credit_rating, 0) < 600
         OR NULLIF(net_worth, 0) < 100000 THEN 'MoneyAlert' END,
  CASE WHEN NULLIF(number_cars, 0) > 3 OR NULLIF(number_credit_cards, 0) > 7 THEN 'Spender' END,
  CASE WHEN NULLIF(age, 0) < 25 AND NULLIF(net_worth, 0) > 1000000 THEN 'Inherited' END)"""

CUSTOMER_PROSPECT_ENRICHMENT_SQL = f"""WITH {CUSTOMER_VERSIONS_CTE},
pr AS (
  SELECT upper(COALESCE(last_name, '')) AS k1, upper(COALESCE(first_name, '')) AS k2,
         upper(COALESCE(address_line1, '')) AS k3, upper(COALESCE(address_line2, '')) AS k4,
         upper(COALESCE(postal_code, '')) AS k5, agency_id AS AgencyID,
         credit_rating AS CreditRating, net_worth AS NetWorth,
         NULLIF({NAMEPLATE_SQL}, '') AS MarketingNameplate,
         row_number() OVER (PARTITION BY upper(COALESCE(last_name, '')),
           upper(COALESCE(first_name, '')), upper(COALESCE(address_line1, '')),
           upper(COALESCE(address_line2, '')), upper(COALESCE(postal_code, ''))
           ORDER BY agency_id) AS rn
  FROM prospects WHERE batch_id = 1),
pk AS (SELECT * FROM pr WHERE rn = 1)
SELECT cv.CustomerID, pk.AgencyID, pk.CreditRating, pk.NetWorth, pk.MarketingNameplate
FROM cv LEFT JOIN pk
  ON upper(COALESCE(cv.LastName, '')) = pk.k1 AND upper(COALESCE(cv.FirstName, '')) = pk.k2
 AND upper(COALESCE(cv.AddressLine1, '')) = pk.k3 AND upper(COALESCE(cv.AddressLine2, '')) = pk.k4
 AND upper(COALESCE(cv.PostalCode, '')) = pk.k5
WHERE cv.IsCurrent"""

_REQ = " OR ".join(f"{c} IS NULL" for c in CUSTOMER_REQUIRED)
_WIDE = " OR ".join(f"COALESCE(length({c}) > {w}, false)" for c, w in CUSTOMER_WIDTHS)

CONFORM_CUSTOMER_VERSIONS_SQL = f"""WITH {CUSTOMER_VERSIONS_CTE},
r AS (
  SELECT CustomerID, Seq, list_sort(list_filter([
    CASE WHEN {_REQ} THEN 'required_missing' END,
    CASE WHEN {_WIDE} THEN 'too_wide' END,
    CASE WHEN DOB IS NULL AND COALESCE(dob_text <> '', false) THEN 'bad_dob' END], lambda x: x IS NOT NULL))
    AS rules
  FROM cv)
SELECT * FROM r WHERE len(rules) > 0"""

_BATCH_DATE_SQL = ("CASE batch_id WHEN 1 THEN DATE '2016-12-29' WHEN 2 THEN DATE '2016-12-30' "
                   "WHEN 3 THEN DATE '2017-01-02' END")

ALERT_INVALID_TIER_SQL = """
SELECT CAST(NULL AS TIMESTAMP) AS MessageDateAndTime, batch_id AS BatchID,
  'DimCustomer' AS MessageSource, 'Invalid customer tier' AS MessageText, 'Alert' AS MessageType,
  'C_ID = ' || CAST(customer.c_id AS VARCHAR) || ', C_TIER = ' || customer.c_tier AS MessageData
FROM customer_actions
WHERE action_type IN ('NEW', 'UPDCUST') AND customer.c_tier IS NOT NULL
  AND customer.c_tier <> '' AND customer.c_tier NOT IN ('1', '2', '3')"""

ALERT_DOB_RANGE_SQL = f"""
WITH a AS (SELECT *, CAST(try_strptime(customer.c_dob, '%Y-%m-%d') AS DATE) AS dob,
                  {_BATCH_DATE_SQL} AS bd FROM customer_actions)
SELECT CAST(NULL AS TIMESTAMP) AS MessageDateAndTime, batch_id AS BatchID,
  'DimCustomer' AS MessageSource, 'DOB out of range' AS MessageText, 'Alert' AS MessageType,
  'C_ID = ' || CAST(customer.c_id AS VARCHAR) || ', C_DOB = ' || customer.c_dob AS MessageData
FROM a
WHERE action_type IN ('NEW', 'UPDCUST') AND dob IS NOT NULL
  AND (dob > bd OR dob < CAST(bd - INTERVAL 100 YEAR AS DATE))"""


def _audit_sql(dataset: str, body: str, attrs) -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT batch_id, '{a}' AS Attribute, {a} AS Value FROM per" for a in attrs)
    return f"""WITH per AS ({body}),
long AS ({unions})
SELECT '{dataset}' AS DataSet, CAST(batch_id AS INTEGER) AS BatchID,
  CASE batch_id WHEN 1 THEN DATE '2016-12-29' WHEN 2 THEN DATE '2016-12-30'
                WHEN 3 THEN DATE '2017-01-02' END AS Date,
  Attribute, CAST(COALESCE(Value, 0) AS BIGINT) AS Value, CAST(NULL AS DECIMAL(15,5)) AS DValue
FROM long"""


AUDIT_CUSTOMER_COUNTERS_SQL = _audit_sql("DimCustomer", f"""
  SELECT batch_id,
    count_if(action_type = 'NEW') AS C_NEW, count_if(action_type = 'UPDCUST') AS C_UPDCUST,
    count_if(action_type = 'INACT') AS C_INACT,
    count_if(action_type IN ('NEW', 'UPDCUST') AND
             CAST(try_strptime(customer.c_dob, '%Y-%m-%d') AS DATE)
               < CAST({_BATCH_DATE_SQL} - INTERVAL 100 YEAR AS DATE)) AS C_DOB_TO,
    count_if(action_type IN ('NEW', 'UPDCUST') AND
             CAST(try_strptime(customer.c_dob, '%Y-%m-%d') AS DATE) > {_BATCH_DATE_SQL}) AS C_DOB_TY,
    count_if((action_type = 'NEW' AND (customer.c_tier IS NULL
                OR customer.c_tier NOT IN ('1', '2', '3')))
          OR (action_type = 'UPDCUST' AND customer.c_tier IS NOT NULL
                AND customer.c_tier NOT IN ('1', '2', '3'))) AS C_TIER_INV
  FROM customer_actions GROUP BY batch_id""",
    ["C_NEW", "C_UPDCUST", "C_INACT", "C_DOB_TO", "C_DOB_TY", "C_TIER_INV"])

AUDIT_ACCOUNT_COUNTERS_SQL = _audit_sql("DimAccount", """
  SELECT batch_id, count_if(action_type = 'ADDACCT') AS CA_ADDACCT,
    count_if(action_type = 'UPDACCT') AS CA_UPDACCT,
    count_if(action_type = 'CLOSEACCT') AS CA_CLOSEACCT
  FROM customer_actions GROUP BY batch_id""", ["CA_ADDACCT", "CA_UPDACCT", "CA_CLOSEACCT"])
