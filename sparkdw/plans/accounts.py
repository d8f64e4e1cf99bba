"""Account dimension: type-2 versions from account events in the action log.

An account's events, in action order: its entry in NEW or ADDACCT opens it
ACTIVE, UPDACCT patches name, tax status or broker, CLOSEACCT makes it
INACTIVE, and its owner's INACT makes it INACTIVE when it was opened
before.  Each event is one version.  The owner never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..operators.joins import forward_asof_join
from ..operators.quality import conform, not_null
from ..operators.scd import assign_surrogate_keys, cascade_to_children, replay_versions
from ..sources.actions import ACCOUNT_EVENTS, flatten_actions
from ..sources.tables import last_batch, read_feed
from .common import Loaded
from .customers import customer_dimensions, customer_versions_full, with_customer_keys
from .code_tables import dim_broker
from .store import published

ORDER = ("batch_id", "action_ts", "action_seq")
KEYS = ("AccountID",)

DIM_ACCOUNT_COLUMNS = (
    "SK_AccountID", "AccountID", "SK_BrokerID", "SK_CustomerID", "Status", "AccountDesc",
    "TaxStatus", "IsCurrent", "BatchID", "EffectiveDate", "EndDate",
)


def account_owners(actions: DataFrame) -> DataFrame:
    """(AccountID, OwnerID, open order): the customer whose NEW or ADDACCT lists it."""
    flat = flatten_actions(actions).filter(
        F.col("action_type").isin("NEW", "ADDACCT") & F.col("ca_id").isNotNull())
    return flat.groupBy(F.col("ca_id").alias("AccountID")).agg(
        F.min_by(F.col("c_id"), F.struct(*ORDER)).alias("OwnerID"),
        F.min(F.struct(*ORDER)).alias("_open"),
    ).select("AccountID", "OwnerID", *[F.col(f"_open.{c}").alias(f"open_{c}") for c in ORDER])


def account_events(actions: DataFrame, batch_id: int, owners: DataFrame) -> DataFrame:
    """One patch row per account event of one batch, cascade included."""
    batch = actions.filter(F.col("batch_id") == batch_id)
    flat = flatten_actions(batch).filter(
        F.col("action_type").isin(*ACCOUNT_EVENTS) & F.col("ca_id").isNotNull())
    at = F.col("action_type")
    direct = flat.select(
        F.col("ca_id").alias("AccountID"), *ORDER,
        F.when(at.isin("NEW", "ADDACCT"), F.lit("ACTIVE"))
         .when(at == "CLOSEACCT", F.lit("INACTIVE")).alias("_status"),
        F.col("ca_name").alias("AccountDesc"), F.col("ca_tax_st").alias("TaxStatus"),
        F.col("ca_b_id").alias("BrokerID"),
    )
    inact = batch.filter(at == "INACT").select(
        F.col("customer.c_id").alias("OwnerID"), *ORDER)
    opened = owners.select("OwnerID", "AccountID", *[f"open_{c}" for c in ORDER])
    cascade = cascade_to_children(
        inact, opened, "OwnerID", "AccountID", list(ORDER), [f"open_{c}" for c in ORDER]
    ).select(
        "AccountID", *ORDER, F.lit("INACTIVE").alias("_status"),
        F.lit(None).cast("string").alias("AccountDesc"),
        F.lit(None).cast("string").alias("TaxStatus"),
        F.lit(None).cast("long").alias("BrokerID"),
    )
    return direct.unionByName(cascade).withColumn("_seed", F.lit(False))


def replay_accounts(events: DataFrame) -> DataFrame:
    """Patch replay per account: every event row becomes a version."""
    df = events.withColumn("EffectiveDate", F.to_date("action_ts"))
    df = replay_versions(df, KEYS, ORDER, "EffectiveDate",
                         clear_attrs=["AccountDesc", "TaxStatus"],
                         keep_attrs=["_status", "BrokerID"])
    return df.withColumn("Status", F.col("_status")) \
        .withColumn("TaxStatus", F.col("TaxStatus").try_cast("int")).drop("_pos", "_flag")


def _broker_keys(df: DataFrame, brokers: DataFrame) -> DataFrame:
    b = (brokers.select(F.col("BrokerID").alias("_bid"), "SK_BrokerID"))
    return df.join(b, F.col("BrokerID") == F.col("_bid"), "left").drop("_bid")


def account_rules():
    return [not_null("SK_BrokerID", "broker_missing"),
            not_null("SK_CustomerID", "customer_missing"),
            ("tax_status_invalid", ~F.coalesce(F.col("TaxStatus").isin(0, 1, 2), F.lit(False)))]


def build_dim_account(actions: DataFrame, customers: DataFrame, brokers: DataFrame,
                      batch_id: int = 1) -> Loaded:
    """DimAccount of the historical batch.

    ``customers`` are keyed customer versions (CustomerID, EndDate,
    SK_CustomerID).  A version's customer is the owner's version with the
    smallest EndDate on or after the account version's EndDate.
    """
    owners = account_owners(actions.filter(F.col("batch_id") <= batch_id))
    versions = replay_accounts(account_events(actions, batch_id, owners))
    versions = versions.join(owners.select("AccountID", "OwnerID"), "AccountID", "left")
    versions = assign_surrogate_keys(versions, ["AccountID", *ORDER], "SK_AccountID")
    versions = _broker_keys(versions, brokers)
    versions = forward_asof_join(
        versions, customers.select("CustomerID", "EndDate", "SK_CustomerID"),
        "OwnerID", "CustomerID", "EndDate", "EndDate", "SK_CustomerID", "SK_CustomerID",
        ["SK_AccountID"],
    )
    full = versions.withColumn("BatchID", F.lit(batch_id))
    valid, rejects = conform(full.select(*DIM_ACCOUNT_COLUMNS, "OwnerID", "BrokerID",
                                         "action_ts", "action_seq"), account_rules())
    return Loaded(valid, rejects)


def dim_account(spark: SparkSession, feed_dir: str) -> Loaded:
    actions = read_feed(spark, feed_dir, "customer_actions")
    customers = with_customer_keys(customer_versions_full(spark, feed_dir))
    return build_dim_account(actions, customers, dim_broker(spark, feed_dir).table)


def load_dim_account(spark: SparkSession, feed_dir: str) -> DataFrame:
    """DimAccount: type-2 account versions with broker and customer keys."""
    return published("DimAccount", dim_account(spark, feed_dir), columns=DIM_ACCOUNT_COLUMNS)


# ----------------------------------------------------------- incremental

HEAD_COLUMNS = ("AccountID", "OwnerID", "Status", "AccountDesc", "TaxStatus", "BrokerID",
                "BatchID", "action_ts", "action_seq")


def account_heads(loaded: Loaded, batch_id: int = 1, before: DataFrame | None = None) -> DataFrame:
    """Each account's owner and latest attributes after a batch: all that the next
    batch needs to go on from.

    Rejected versions count too, so a later patch can complete them.  ``before``
    is what this returned for the batch before.
    """
    heads = loaded.table.filter(F.col("BatchID") == batch_id).select(*HEAD_COLUMNS).unionByName(
        loaded.rejects.select(*HEAD_COLUMNS))
    if before is not None:
        heads = heads.unionByName(before)
    return heads.groupBy("AccountID").agg(
        F.max_by(F.struct(*HEAD_COLUMNS[1:]), F.struct("BatchID", "action_ts", "action_seq")).alias("_head")
    ).select("AccountID", "_head.*")


def apply_account_batch(dim: DataFrame, heads: DataFrame, actions: DataFrame, batch_id: int,
                        customers_after: DataFrame, brokers: DataFrame) -> Loaded:
    """DimAccount (with helper columns) after one more batch.

    Only the batch's own actions are read: touched accounts go on from their
    ``heads``.  New versions take the owner's current customer key and keys from
    ``max + 1``.  A new version ends the one before it even if it is rejected itself.
    """
    opened = account_owners(actions.filter(F.col("batch_id") == batch_id))
    known = heads.select("AccountID", F.col("OwnerID").alias("_owner"))
    # An account of an earlier batch was opened before anything in this one.
    first = F.when(F.col("_owner").isNotNull(), F.lit(0)).otherwise(F.col("open_batch_id"))
    owners = opened.join(known, "AccountID", "full").withColumns({
        "OwnerID": F.coalesce("_owner", "OwnerID"), "open_batch_id": first}).drop("_owner")
    events = account_events(actions, batch_id, owners)
    touched = events.select("AccountID").distinct()
    seeds = heads.join(touched, "AccountID", "left_semi").select(
        "AccountID", F.col("BatchID").alias("batch_id"), "action_ts", "action_seq",
        F.col("Status").alias("_status"), "AccountDesc", F.col("TaxStatus").cast("string").alias("TaxStatus"),
        "BrokerID", F.lit(True).alias("_seed"))
    replayed = replay_accounts(seeds.unionByName(events))
    new = replayed.filter(~F.col("_seed")).join(
        owners.select("AccountID", "OwnerID"), "AccountID", "left")
    max_sk = dim.agg(F.max("SK_AccountID")).first()[0]
    start = 0 if max_sk is None else int(max_sk) + 1
    new = assign_surrogate_keys(new, ["AccountID", *ORDER], "SK_AccountID", start=start)
    new = _broker_keys(new, brokers)
    cur_cust = (customers_after.filter(F.col("IsCurrent")).select(
        F.col("CustomerID").alias("_cid"), "SK_CustomerID"))
    new = new.join(cur_cust, F.col("OwnerID") == F.col("_cid"), "left").drop("_cid") \
             .withColumn("BatchID", F.lit(batch_id))
    cols = [*DIM_ACCOUNT_COLUMNS, "OwnerID", "BrokerID", "action_ts", "action_seq"]
    new_valid, rejects = conform(new.select(*cols), account_rules())
    first_new = new.groupBy("AccountID").agg(F.min("EffectiveDate").alias("_close"))
    old = dim.join(first_new, "AccountID", "left").withColumns({
        "EndDate": F.when(F.col("IsCurrent") & F.col("_close").isNotNull(), F.col("_close"))
                    .otherwise(F.col("EndDate")),
        "IsCurrent": F.col("IsCurrent") & F.col("_close").isNull(),
    }).drop("_close")
    return Loaded(old.select(*cols).unionByName(new_valid.select(*cols)), rejects)


def account_loads(spark: SparkSession, feed_dir: str, batch_id: int) -> dict[int, Loaded]:
    """DimAccount (with helper columns, checkpointed) and rejects of each batch 1..``batch_id``."""
    actions = read_feed(spark, feed_dir, "customer_actions")
    brokers = checkpointed(dim_broker(spark, feed_dir).table)
    customers = customer_dimensions(spark, feed_dir, batch_id)
    loads = {1: build_dim_account(actions, customers[1], brokers)}
    heads = checkpointed(account_heads(loads[1]))
    for b in range(2, batch_id + 1):
        loads[b] = apply_account_batch(loads[b - 1].table, heads, actions, b, customers[b], brokers)
        loads[b].table = checkpointed(loads[b].table)
        heads = checkpointed(account_heads(loads[b], b, heads))
    return loads


def account_dimensions(spark: SparkSession, feed_dir: str, batch_id: int) -> dict[int, DataFrame]:
    """DimAccount (with helper columns) after each batch 1..``batch_id``."""
    return {b: loaded.table for b, loaded in account_loads(spark, feed_dir, batch_id).items()}


def account_dimension_after(spark: SparkSession, feed_dir: str, batch_id: int) -> DataFrame:
    return account_dimensions(spark, feed_dir, batch_id)[batch_id]


def update_dim_account(spark: SparkSession, feed_dir: str, batch_id: int | None = None) -> DataFrame:
    """The whole DimAccount after an incremental batch (default: the last)."""
    n = batch_id or last_batch(spark, feed_dir)
    return published("DimAccount", account_loads(spark, feed_dir, n)[n], n, DIM_ACCOUNT_COLUMNS)


# ------------------------------------------------------- SQL statements for DuckDB

LOAD_DIM_ACCOUNT_SQL = """
WITH ca AS (
  SELECT a.action_seq, a.batch_id, a.action_type, a.action_ts, a.customer.c_id AS c_id,
         acct.ca_id AS ca_id, acct.ca_tax_st AS ca_tax_st, acct.ca_b_id AS ca_b_id,
         acct.ca_name AS ca_name
  FROM customer_actions a, LATERAL (SELECT unnest(a.customer.accounts) AS acct) t
  WHERE a.batch_id = 1),
own AS (
  SELECT ca_id AS AccountID, arg_min(c_id, (action_ts, action_seq)) AS OwnerID,
         min((action_ts, action_seq)) AS op
  FROM ca WHERE action_type IN ('NEW', 'ADDACCT') GROUP BY ca_id),
ev AS (
  SELECT ca_id AS AccountID, action_ts, action_seq,
    CASE WHEN action_type IN ('NEW', 'ADDACCT') THEN 'ACTIVE'
         WHEN action_type = 'CLOSEACCT' THEN 'INACTIVE' END AS st,
    ca_name AS d, ca_tax_st AS t, ca_b_id AS b
  FROM ca WHERE action_type IN ('NEW', 'ADDACCT', 'UPDACCT', 'CLOSEACCT') AND ca_id IS NOT NULL
  UNION ALL
  SELECT o.AccountID, i.action_ts, i.action_seq, 'INACTIVE', NULL, NULL, NULL
  FROM customer_actions i JOIN own o ON o.OwnerID = i.customer.c_id
   AND o.op < (i.action_ts, i.action_seq)
  WHERE i.batch_id = 1 AND i.action_type = 'INACT'),
f AS (
  SELECT AccountID, action_ts, action_seq,
    last_value(st IGNORE NULLS) OVER w AS Status,
    NULLIF(last_value(d IGNORE NULLS) OVER w, '') AS AccountDesc,
    TRY_CAST(NULLIF(last_value(t IGNORE NULLS) OVER w, '') AS INTEGER) AS TaxStatus,
    last_value(b IGNORE NULLS) OVER w AS BrokerID,
    CAST(action_ts AS DATE) AS eff, lead(CAST(action_ts AS DATE)) OVER w2 AS nxt
  FROM ev
  WINDOW w AS (PARTITION BY AccountID ORDER BY action_ts, action_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY AccountID ORDER BY action_ts, action_seq)),
v AS (
  SELECT CAST(row_number() OVER (ORDER BY f.AccountID, action_ts, action_seq) - 1 AS BIGINT)
           AS SK_AccountID, f.*, COALESCE(nxt, DATE '9999-12-31') AS EndDate,
         nxt IS NULL AS IsCurrent, o.OwnerID
  FROM f LEFT JOIN own o ON f.AccountID = o.AccountID),
cp AS (
  SELECT customer.c_id AS CustomerID, action_ts, action_seq
  FROM customer_actions WHERE batch_id = 1 AND action_type IN ('NEW', 'UPDCUST', 'INACT')),
cv AS (
  SELECT CustomerID,
    COALESCE(lead(CAST(action_ts AS DATE)) OVER (PARTITION BY CustomerID
             ORDER BY action_ts, action_seq), DATE '9999-12-31') AS EndDate,
    row_number() OVER (PARTITION BY CustomerID ORDER BY action_ts, action_seq) AS Seq
  FROM cp),
ck AS (SELECT CustomerID, EndDate,
              CAST(row_number() OVER (ORDER BY CustomerID, Seq) - 1 AS BIGINT) AS SK
       FROM cv),
br AS (
  SELECT employee_id AS BrokerID FROM hr_employees
  WHERE job_code = 314 AND NULLIF(first_name, '') IS NOT NULL
    AND NULLIF(last_name, '') IS NOT NULL AND length(first_name) <= 50
    AND length(last_name) <= 50 AND COALESCE(length(NULLIF(middle_initial, '')) <= 1, true)
    AND COALESCE(length(NULLIF(branch, '')) <= 50, true)
    AND COALESCE(length(NULLIF(office, '')) <= 50, true)
    AND COALESCE(length(NULLIF(phone, '')) <= 14, true)),
bk AS (SELECT BrokerID, CAST(row_number() OVER (ORDER BY BrokerID) - 1 AS BIGINT) AS SK FROM br),
cust AS (
  SELECT v.SK_AccountID, arg_min(ck.SK, (ck.EndDate, ck.SK)) AS best
  FROM v JOIN ck ON ck.CustomerID = v.OwnerID AND ck.EndDate >= v.EndDate
  GROUP BY v.SK_AccountID)
SELECT v.SK_AccountID, v.AccountID, bk.SK AS SK_BrokerID, cust.best AS SK_CustomerID,
       v.Status, v.AccountDesc, v.TaxStatus, v.IsCurrent, 1 AS BatchID,
       v.eff AS EffectiveDate, v.EndDate
FROM v LEFT JOIN bk ON v.BrokerID = bk.BrokerID
LEFT JOIN cust ON cust.SK_AccountID = v.SK_AccountID
WHERE bk.SK IS NOT NULL AND cust.best IS NOT NULL AND v.TaxStatus IN (0, 1, 2)"""
