"""Cash, holding and watch facts.

* FactCashBalances: end-of-day balance per account and active day, keyed
  to the account version in force.  Days are pre-aggregated first, so the
  hot account is one row per day before any shuffle.
* FactHoldings: holding changes keyed through the trade that opened them.
* FactWatches: a watch placement paired with the first later removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import ntz_micros
from ..operators.joins import point_in_time_join
from ..operators.quality import conform, counters, not_null
from ..sources.tables import date_key, read_feed
from .accounts import dim_account
from .cash import balances_by_day
from .common import Loaded
from .companies import dim_security
from .customers import customer_versions_full, with_customer_keys
from .store import published
from .trades import dim_trade

# ------------------------------------------------------------------ cash

CASH_COLUMNS = ("SK_CustomerID", "SK_AccountID", "SK_DateID", "Cash", "BatchID")


def build_fact_cash_balances(cash: DataFrame, accounts: DataFrame, batch_id: int = 1,
                             opening: DataFrame | None = None) -> Loaded:
    """Balances per account and day with the account version in force.

    Balances run by account id over every row, so a new account version
    does not restart them; days without a version in force are rejects but
    still count toward later balances.  Rows keep their account and day
    (``ct_ca_id``, ``day``) beside the columns of the table.
    """
    days = balances_by_day(cash)
    days = point_in_time_join(days, accounts, "ct_ca_id", "AccountID", "day",
                              ["SK_AccountID", "SK_CustomerID"], prefix="_a_")
    out = days.select(
        F.col("_a_SK_CustomerID").alias("SK_CustomerID"),
        F.col("_a_SK_AccountID").alias("SK_AccountID"),
        date_key(F.col("day")).alias("SK_DateID"),
        F.col("balance").cast("decimal(15,2)").alias("Cash"),
        F.lit(batch_id).alias("BatchID"),
        "ct_ca_id", "day",
    )
    valid, rejects = conform(out, [not_null("SK_AccountID", "account_version_missing")])
    return Loaded(valid, rejects)


def fact_cash_balances(spark: SparkSession, feed_dir: str,
                       accounts: DataFrame | None = None) -> Loaded:
    if accounts is None:
        accounts = dim_account(spark, feed_dir).table
    cash = read_feed(spark, feed_dir, "cash_txns").filter(F.col("batch_id") == 1)
    return build_fact_cash_balances(cash, accounts)


def load_fact_cash_balances(spark: SparkSession, feed_dir: str) -> DataFrame:
    """FactCashBalances of the historical batch."""
    return published("FactCashBalances", fact_cash_balances(spark, feed_dir), columns=CASH_COLUMNS)


# ------------------------------------------------------------------ holdings

HOLDING_COLUMNS = (
    "TradeID", "CurrentTradeID", "SK_CustomerID", "SK_AccountID", "SK_SecurityID",
    "SK_CompanyID", "SK_DateID", "SK_TimeID", "CurrentPrice", "CurrentHolding", "BatchID",
)


def build_fact_holdings(holdings: DataFrame, trades: DataFrame, batch_id: int = 1) -> Loaded:
    """Holding changes with keys, close date and time and price of the opening trade."""
    t = trades.select(
        F.col("TradeID").alias("_tid"), "SK_CustomerID", "SK_AccountID", "SK_SecurityID",
        "SK_CompanyID", F.col("SK_CloseDateID").alias("SK_DateID"),
        F.col("SK_CloseTimeID").alias("SK_TimeID"), F.col("TradePrice").alias("CurrentPrice"),
    )
    out = holdings.join(t, F.col("hh_h_t_id") == F.col("_tid"), "left").select(
        F.col("hh_h_t_id").alias("TradeID"), F.col("hh_t_id").alias("CurrentTradeID"),
        "SK_CustomerID", "SK_AccountID", "SK_SecurityID", "SK_CompanyID", "SK_DateID",
        "SK_TimeID", "CurrentPrice", F.col("hh_after_qty").alias("CurrentHolding"),
        F.lit(batch_id).alias("BatchID"),
    )
    rules = [not_null(c) for c in HOLDING_COLUMNS[2:9]]
    valid, rejects = conform(out, rules)
    return Loaded(valid, rejects)


def fact_holdings(spark: SparkSession, feed_dir: str, trades: DataFrame | None = None) -> Loaded:
    if trades is None:
        trades = dim_trade(spark, feed_dir).table
    hh = read_feed(spark, feed_dir, "holding_history").filter(F.col("batch_id") == 1)
    return build_fact_holdings(hh, trades)


def load_fact_holdings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """FactHoldings of the historical batch."""
    return published("FactHoldings", fact_holdings(spark, feed_dir))


def current_positions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each account's latest quantity per symbol from the holding change history.

    An aggregate with ``max_by``: partial aggregation reduces the hot account
    on the map side.
    """
    hh = read_feed(spark, feed_dir, "holding_history")
    done = read_feed(spark, feed_dir, "trades").filter(F.col("t_st_id") == "CMPT") \
        .select(F.col("t_id").alias("hh_t_id"), "t_ca_id", "t_s_symb", "t_dts") \
        .dropDuplicates(["hh_t_id"])
    j = hh.join(done, "hh_t_id", "inner")
    return j.groupBy("t_ca_id", "t_s_symb").agg(
        F.max_by(F.struct(F.col("hh_after_qty").alias("quantity"), F.col("t_dts").alias("as_of")),
                 F.struct("t_dts", "hh_t_id")).alias("_last"),
        F.count(F.lit(1)).alias("n_changes"),
    ).select("t_ca_id", "t_s_symb", "_last.quantity", "_last.as_of", "n_changes")


CURRENT_POSITIONS_SQL = """
WITH done AS (SELECT DISTINCT t_id, t_ca_id, t_s_symb, t_dts FROM trades WHERE t_st_id = 'CMPT'),
j AS (SELECT h.hh_t_id, h.hh_after_qty, d.t_ca_id, d.t_s_symb, d.t_dts
      FROM holding_history h JOIN done d ON d.t_id = h.hh_t_id)
SELECT t_ca_id, t_s_symb, arg_max(hh_after_qty, (t_dts, hh_t_id)) AS quantity,
       max(t_dts) AS as_of, count(*) AS n_changes
FROM j GROUP BY 1, 2"""


# ------------------------------------------------------------------ watches

def pair_open_close(events: DataFrame, keys: list[str], ts: str, action: str,
                    open_value: str = "ACTV", close_value: str = "CNCL",
                    out: str = "removed_ts") -> DataFrame:
    """Give each opening event the first strictly later closing event of its key.

    Repeated events collapse first (an aggregate, so copies are removed on
    the map side); going back in time, each keeps the earliest closing seen.
    The answer is joined back to every opening row, repeats included.  Several openings before one close all take it,
    and a close with no earlier opening yields nothing.
    """
    distinct = events.groupBy(*keys, ts).agg(
        F.max((F.col(action) == close_value).cast("int")).alias("_closes"),
        F.max((F.col(action) == open_value).cast("int")).alias("_opens"))
    w = Window.partitionBy(*keys).orderBy(F.desc(ts)).rowsBetween(Window.unboundedPreceding, -1)
    answers = distinct.withColumn(
        out, F.min(F.when(F.col("_closes") == 1, F.col(ts))).over(w)
    ).filter(F.col("_opens") == 1).select(*keys, ts, out)
    opens = events.filter(F.col(action) == open_value)
    return opens.join(answers, [*keys, ts], "left")


def watch_intervals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each watch placement with the first later removal of the same customer and symbol."""
    wh = read_feed(spark, feed_dir, "watch_history")
    return pair_open_close(wh, ["w_c_id", "w_s_symb"], "w_dts", "w_action").select(
        "w_c_id", "w_s_symb", F.col("w_dts").alias("placed_ts"), "removed_ts")


WATCH_INTERVALS_SQL = """
SELECT a.w_c_id, a.w_s_symb, a.w_dts AS placed_ts,
  (SELECT min(c.w_dts) FROM watch_history c
   WHERE c.w_action = 'CNCL' AND c.w_c_id = a.w_c_id AND c.w_s_symb = a.w_s_symb
     AND c.w_dts > a.w_dts) AS removed_ts
FROM watch_history a WHERE a.w_action = 'ACTV'"""

WATCH_COLUMNS = ("SK_CustomerID", "SK_SecurityID", "SK_DateID_DatePlaced",
                 "SK_DateID_DateRemoved", "BatchID")


def build_fact_watches(watches: DataFrame, customers: DataFrame, securities: DataFrame,
                       batch_id: int = 1) -> Loaded:
    """One row per placement, keys as of the placement date."""
    w = pair_open_close(watches, ["w_c_id", "w_s_symb"], "w_dts", "w_action")
    w = w.withColumn("_placed", F.to_date("w_dts"))
    w = point_in_time_join(w, customers, "w_c_id", "CustomerID", "_placed",
                           ["SK_CustomerID"], prefix="_c_")
    w = point_in_time_join(w, securities, "w_s_symb", "Symbol", "_placed",
                           ["SK_SecurityID"], prefix="_s_")
    out = w.select(
        F.col("_c_SK_CustomerID").alias("SK_CustomerID"),
        F.col("_s_SK_SecurityID").alias("SK_SecurityID"),
        date_key(F.col("_placed")).alias("SK_DateID_DatePlaced"),
        date_key(F.to_date("removed_ts")).alias("SK_DateID_DateRemoved"),
        F.lit(batch_id).alias("BatchID"),
    )
    valid, rejects = conform(out, [not_null("SK_CustomerID"), not_null("SK_SecurityID")])
    return Loaded(valid, rejects)


def fact_watches(spark: SparkSession, feed_dir: str, customers: DataFrame | None = None,
                 securities: DataFrame | None = None) -> Loaded:
    if customers is None:
        customers = with_customer_keys(customer_versions_full(spark, feed_dir))
    if securities is None:
        securities = dim_security(spark, feed_dir).table
    wh = read_feed(spark, feed_dir, "watch_history").filter(F.col("batch_id") == 1)
    return build_fact_watches(wh, customers, securities)


def load_fact_watches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """FactWatches of the historical batch."""
    return published("FactWatches", fact_watches(spark, feed_dir))


def watch_counters(watches: DataFrame) -> DataFrame:
    """WH_RECORDS and WH_ACTIVE per batch.

    A placement is active at the end of batch N when it arrived by N and
    no later removal of its customer and symbol arrived by N.  Repeated
    events collapse first (with their count); each distinct placement
    carries the first batch that brings such a removal and is counted for
    every batch from its own up to the one before that (an explode over at
    most the number of batches, no cross join).
    """
    keys = ["w_c_id", "w_s_symb"]
    t_us = ntz_micros(F.col("w_dts"))
    last_b = watches.agg(F.max("batch_id")).first()[0]
    events = watches.groupBy(*keys, "w_dts", "w_action", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(t_us.desc()).rangeBetween(Window.unboundedPreceding, -1)
    acts = events.withColumn(
        "_rm", F.min(F.when(F.col("w_action") == "CNCL", F.col("batch_id"))).over(w)
    ).filter(F.col("w_action") == "ACTV")
    upto = F.least(F.coalesce(F.col("_rm") - 1, F.lit(last_b)), F.lit(last_b))
    active = acts.filter(upto >= F.col("batch_id")).select(
        F.explode(F.sequence(F.col("batch_id"), upto)).alias("batch_id"), "_n"
    ).groupBy("batch_id").agg(F.sum("_n").alias("WH_ACTIVE"))
    records = watches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("WH_RECORDS"))
    per = records.join(active, "batch_id", "left")
    return counters(per, "FactWatches", ["WH_RECORDS", "WH_ACTIVE"])


def audit_watch_counters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Watch events per batch and watches still active at the end of each batch."""
    return watch_counters(read_feed(spark, feed_dir, "watch_history"))


AUDIT_WATCH_COUNTERS_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM watch_history),
rec AS (SELECT batch_id, count(*) AS n FROM watch_history GROUP BY 1),
act AS (
  SELECT b.batch_id, count(a.w_c_id) AS n
  FROM b LEFT JOIN watch_history a ON a.w_action = 'ACTV' AND a.batch_id <= b.batch_id
   AND NOT EXISTS (SELECT 1 FROM watch_history c WHERE c.w_action = 'CNCL'
                   AND c.w_c_id = a.w_c_id AND c.w_s_symb = a.w_s_symb AND c.w_dts > a.w_dts
                   AND c.batch_id <= b.batch_id)
  GROUP BY 1),
long AS (SELECT batch_id, 'WH_RECORDS' AS Attribute, n FROM rec
         UNION ALL SELECT batch_id, 'WH_ACTIVE', n FROM act)
SELECT 'FactWatches' AS DataSet, CAST(batch_id AS INTEGER) AS BatchID,
  CASE batch_id WHEN 1 THEN DATE '2016-12-29' WHEN 2 THEN DATE '2016-12-30'
                WHEN 3 THEN DATE '2017-01-02' END AS Date,
  Attribute, CAST(n AS BIGINT) AS Value, CAST(NULL AS DECIMAL(15,5)) AS DValue
FROM long"""


def _cash_fact_sql() -> str:
    from .accounts import LOAD_DIM_ACCOUNT_SQL
    return f"""
WITH acct AS ({LOAD_DIM_ACCOUNT_SQL}),
d AS (SELECT ct_ca_id, CAST(ct_dts AS DATE) AS day, sum(ct_amt) AS total
      FROM cash_txns WHERE batch_id = 1 GROUP BY 1, 2),
b AS (SELECT ct_ca_id, day, sum(total) OVER (PARTITION BY ct_ca_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal FROM d)
SELECT a.SK_CustomerID, a.SK_AccountID, CAST(strftime(b.day, '%Y%m%d') AS BIGINT) AS SK_DateID,
  CAST(b.bal AS DECIMAL(15,2)) AS Cash, 1 AS BatchID
FROM b JOIN acct a ON a.AccountID = b.ct_ca_id AND a.EffectiveDate <= b.day AND b.day < a.EndDate"""


LOAD_FACT_CASH_BALANCES_SQL = _cash_fact_sql()


def _watch_fact_sql() -> str:
    from .companies import LOAD_DIM_SECURITY_SQL
    from .customers import CUSTOMER_VERSIONS_CTE
    return f"""
WITH {CUSTOMER_VERSIONS_CTE},
ck AS (SELECT *, CAST(row_number() OVER (ORDER BY CustomerID, Seq) - 1 AS BIGINT) AS SK FROM cv),
sec AS ({LOAD_DIM_SECURITY_SQL}),
w1 AS (SELECT * FROM watch_history WHERE batch_id = 1),
p AS (
  SELECT a.w_c_id, a.w_s_symb, CAST(a.w_dts AS DATE) AS placed,
    (SELECT CAST(min(c.w_dts) AS DATE) FROM w1 c WHERE c.w_action = 'CNCL' AND c.w_c_id = a.w_c_id
       AND c.w_s_symb = a.w_s_symb AND c.w_dts > a.w_dts) AS removed
  FROM w1 a WHERE a.w_action = 'ACTV')
SELECT ck.SK AS SK_CustomerID, s.SK_SecurityID,
  CAST(strftime(p.placed, '%Y%m%d') AS BIGINT) AS SK_DateID_DatePlaced,
  CAST(strftime(p.removed, '%Y%m%d') AS BIGINT) AS SK_DateID_DateRemoved, 1 AS BatchID
FROM p JOIN ck ON ck.CustomerID = p.w_c_id AND ck.EffectiveDate <= p.placed AND p.placed < ck.EndDate
JOIN sec s ON s.Symbol = p.w_s_symb AND s.EffectiveDate <= p.placed AND p.placed < s.EndDate"""


LOAD_FACT_WATCHES_SQL = _watch_fact_sql()


def latest_close(daily: DataFrame) -> DataFrame:
    """(dm_s_symb, close_date, close): each symbol's last close, as an aggregate."""
    return daily.groupBy("dm_s_symb").agg(
        F.max_by(F.struct(F.col("dm_date").alias("close_date"),
                          F.col("dm_close").alias("close")), F.col("dm_date")).alias("_c")
    ).select("dm_s_symb", "_c.close_date", "_c.close")


def account_market_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each account's holdings valued at the latest close of every symbol held.

    Positions are the latest quantity per account and symbol; a symbol without
    any price adds nothing to the value and is counted in ``n_unpriced``.
    Both inputs are per-key aggregates, so the join is one row per position.
    """
    positions = current_positions(spark, feed_dir)
    closes = latest_close(read_feed(spark, feed_dir, "daily_market"))
    j = positions.join(closes.withColumnRenamed("dm_s_symb", "t_s_symb"), "t_s_symb", "left")
    return j.groupBy("t_ca_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_if(F.col("close").isNull()).alias("n_unpriced"),
        F.coalesce(F.sum(F.col("quantity") * F.col("close")), F.lit(0))
        .cast("decimal(29,2)").alias("market_value"),
        F.max("close_date").alias("priced_as_of"),
    )


ACCOUNT_MARKET_VALUE_SQL = f"""
WITH pos AS ({CURRENT_POSITIONS_SQL}),
cl AS (SELECT dm_s_symb, max(dm_date) AS close_date, arg_max(dm_close, dm_date) AS close
       FROM daily_market GROUP BY 1)
SELECT p.t_ca_id, count(*) AS n_positions, count_if(cl.close IS NULL) AS n_unpriced,
  CAST(COALESCE(sum(p.quantity * cl.close), 0) AS DECIMAL(29,2)) AS market_value,
  max(cl.close_date) AS priced_as_of
FROM pos p LEFT JOIN cl ON cl.dm_s_symb = p.t_s_symb
GROUP BY p.t_ca_id"""


def _holdings_sql() -> str:
    from .trades import LOAD_DIM_TRADE_SQL
    return f"""
WITH dt AS ({LOAD_DIM_TRADE_SQL})
SELECT h.hh_h_t_id AS TradeID, h.hh_t_id AS CurrentTradeID, d.SK_CustomerID, d.SK_AccountID,
  d.SK_SecurityID, d.SK_CompanyID, d.SK_CloseDateID AS SK_DateID, d.SK_CloseTimeID AS SK_TimeID,
  d.TradePrice AS CurrentPrice, h.hh_after_qty AS CurrentHolding, 1 AS BatchID
FROM holding_history h JOIN dt d ON d.TradeID = h.hh_h_t_id
WHERE h.batch_id = 1 AND d.SK_CloseDateID IS NOT NULL AND d.SK_CloseTimeID IS NOT NULL
  AND d.TradePrice IS NOT NULL"""


LOAD_FACT_HOLDINGS_SQL = _holdings_sql()
