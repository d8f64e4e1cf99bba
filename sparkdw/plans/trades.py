"""Trade dimension: milestones from status history, dimension keys as of the
first status, alerts and conformance checks.

The status history is reduced per trade before it meets the trade feed:
one shuffle on the trade id removes exact repeats and computes every
milestone, and the join to the trades reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import parse_flag
from ..session import checkpointed
from ..operators.joins import exists_flag, point_in_time_join
from ..operators.quality import broken_rules, conform, messages, not_null
from ..sources.finwire import finwire_records
from ..sources.tables import date_key, read_feed, time_key
from .accounts import account_owners, dim_account
from .common import Loaded, codes, decode
from .companies import dim_security
from .customers import customer_versions_full
from .store import logged, published, quarantined

DIM_TRADE_COLUMNS = (
    "TradeID", "SK_BrokerID", "SK_CreateDateID", "SK_CreateTimeID", "SK_CloseDateID",
    "SK_CloseTimeID", "Status", "Type", "CashFlag", "SK_SecurityID", "SK_CompanyID", "Quantity",
    "BidPrice", "SK_CustomerID", "SK_AccountID", "ExecutedBy", "TradePrice", "Fee", "Commission",
    "Tax", "BatchID",
)

MARKET_TYPES = ("TMB", "TMS")


def history_milestones(history: DataFrame) -> DataFrame:
    """Per trade: latest SBMT, PNDG and closing (CMPT/CNCL) rows, first time, row count.

    Only the row count needs exact repeated rows to collapse first, and only the
    closing status needs its row.  Each is a measure of its own, so that callers who
    don't use them get one hashed aggregate that shrinks the history before the shuffle.
    """
    st = F.col("th_st_id")
    closes = st.isin("CMPT", "CNCL")
    return history.groupBy(F.col("th_t_id").alias("t_id")).agg(
        F.max(F.when(st == "SBMT", F.col("th_dts"))).alias("_sbmt_ts"),
        F.max(F.when(st == "PNDG", F.col("th_dts"))).alias("_pndg_ts"),
        F.max(F.when(closes, F.col("th_dts"))).alias("close_ts"),
        F.max(F.when(closes, F.struct("th_dts", "th_st_id"))).alias("_close"),
        F.min("th_dts").alias("first_ts"),
        F.count_distinct(F.struct("th_dts", "th_st_id")).alias("n_rows"),
    )


def create_ts(trade_type: Column) -> Column:
    """Create milestone: SBMT for market orders, PNDG for the others."""
    return F.when(trade_type.isin(*MARKET_TYPES), F.col("_sbmt_ts")).otherwise(F.col("_pndg_ts"))


def collapse_milestones(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Trades (one row each) joined to their milestones; no history, no row."""
    m = history_milestones(history)
    return trades.join(m, "t_id", "inner").select(
        trades["*"], create_ts(F.col("t_tt_id")).alias("create_ts"),
        "close_ts", F.col("_close.th_st_id").alias("close_status"),
        "first_ts", "n_rows",
    )


def trade_milestones(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Create and close milestones of each batch-1 trade and its lookup timestamp."""
    trades = read_feed(spark, feed_dir, "trades").filter(F.col("batch_id") == 1) \
        .select("t_id", "t_tt_id")
    hist = read_feed(spark, feed_dir, "trade_history")
    return collapse_milestones(trades, hist).select(
        "t_id", "create_ts", "close_ts", "close_status", "first_ts", "n_rows")


TRADE_MILESTONES_SQL = """
WITH h AS (SELECT DISTINCT th_t_id, th_dts, th_st_id FROM trade_history),
t AS (SELECT t_id, t_tt_id FROM trades WHERE batch_id = 1)
SELECT t.t_id,
  max(CASE WHEN (t.t_tt_id IN ('TMB', 'TMS') AND h.th_st_id = 'SBMT')
            OR (t.t_tt_id NOT IN ('TMB', 'TMS') AND h.th_st_id = 'PNDG') THEN h.th_dts END)
    AS create_ts,
  max(CASE WHEN h.th_st_id IN ('CMPT', 'CNCL') THEN h.th_dts END) AS close_ts,
  max(CASE WHEN h.th_st_id IN ('CMPT', 'CNCL') THEN (h.th_dts, h.th_st_id) END)[2] AS close_status,
  min(h.th_dts) AS first_ts, count(*) AS n_rows
FROM t JOIN h ON h.th_t_id = t.t_id GROUP BY t.t_id"""


# ------------------------------------------------------------------ alerts

def _trade_value() -> Column:
    return F.col("t_trade_price") * F.col("t_qty")


def charge_alerts(trades: DataFrame, batch: Column | int = 1) -> list[DataFrame]:
    """Commission and fee alerts for trades whose charge exceeds price x quantity."""
    tid = F.col("t_id").cast("string")
    comm = trades.filter(F.col("t_comm") > _trade_value())
    fee = trades.filter(F.col("t_chrg") > _trade_value())
    return [
        messages(comm, batch, "DimTrade", "Invalid trade commission",
                 F.concat(F.lit("T_ID = "), tid, F.lit(", T_COMM = "),
                          F.col("t_comm").cast("string"))),
        messages(fee, batch, "DimTrade", "Invalid trade fee",
                 F.concat(F.lit("T_ID = "), tid, F.lit(", T_CHRG = "),
                          F.col("t_chrg").cast("string"))),
    ]


def _batch1_with_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    trades = read_feed(spark, feed_dir, "trades").filter(F.col("batch_id") == 1)
    ids = read_feed(spark, feed_dir, "trade_history").select(F.col("th_t_id").alias("t_id"))
    return trades.join(ids, "t_id", "left_semi")


def alert_trade_commission(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Alerts for batch-1 trades whose commission exceeds the trade value."""
    return logged("alert_trade_commission", charge_alerts(_batch1_with_history(spark, feed_dir))[0])


def alert_trade_fee(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Alerts for batch-1 trades whose fee exceeds the trade value."""
    return logged("alert_trade_fee", charge_alerts(_batch1_with_history(spark, feed_dir))[1])


def _alert_sql(col: str, text: str, tag: str) -> str:
    return f"""
SELECT CAST(NULL AS TIMESTAMP) AS MessageDateAndTime, 1 AS BatchID, 'DimTrade' AS MessageSource,
  '{text}' AS MessageText, 'Alert' AS MessageType,
  'T_ID = ' || CAST(t_id AS VARCHAR) || ', {tag} = ' || CAST({col} AS VARCHAR) AS MessageData
FROM trades
WHERE batch_id = 1 AND t_id IN (SELECT th_t_id FROM trade_history)
  AND {col} > t_trade_price * t_qty"""


ALERT_TRADE_COMMISSION_SQL = _alert_sql("t_comm", "Invalid trade commission", "T_COMM")
ALERT_TRADE_FEE_SQL = _alert_sql("t_chrg", "Invalid trade fee", "T_CHRG")


# ------------------------------------------------------------------ DimTrade

def trade_rows(trades: DataFrame, status_codes: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Decoded trade attributes (status and type names, cash flag)."""
    df = decode(trades, status_codes, "t_st_id", "Status")
    df = decode(df, type_codes, "t_tt_id", "Type")
    return df.withColumns({
        "CashFlag": parse_flag(F.col("t_is_cash")),
        "TradeID": F.col("t_id"), "Quantity": F.col("t_qty"), "BidPrice": F.col("t_bid_price"),
        "ExecutedBy": F.col("t_exec_name"), "TradePrice": F.col("t_trade_price"),
        "Fee": F.col("t_chrg"), "Commission": F.col("t_comm"), "Tax": F.col("t_tax"),
    })


def trade_rules():
    return [not_null(c) for c in ("SK_CreateDateID", "SK_CreateTimeID", "SK_SecurityID",
                                  "SK_CompanyID", "SK_CustomerID", "SK_AccountID", "CashFlag",
                                  "Status", "Type")]


def build_dim_trade(trades: DataFrame, history: DataFrame, status_codes: DataFrame,
                    type_codes: DataFrame, securities: DataFrame, accounts: DataFrame,
                    batch_id: int = 1) -> Loaded:
    """DimTrade of the historical batch."""
    t = collapse_milestones(trades, history)
    t = trade_rows(t, status_codes, type_codes)
    day = F.to_date("first_ts")
    t = t.withColumn("_lookup", day)
    t = point_in_time_join(t, securities, "t_s_symb", "Symbol", "_lookup",
                           ["SK_SecurityID", "SK_CompanyID"], prefix="_s_")
    t = point_in_time_join(t, accounts, "t_ca_id", "AccountID", "_lookup",
                           ["SK_AccountID", "SK_CustomerID", "SK_BrokerID"], prefix="_a_")
    t = t.select(
        "*",
        date_key(F.col("create_ts")).alias("SK_CreateDateID"),
        time_key(F.col("create_ts")).alias("SK_CreateTimeID"),
        date_key(F.col("close_ts")).alias("SK_CloseDateID"),
        time_key(F.col("close_ts")).alias("SK_CloseTimeID"),
        F.col("_s_SK_SecurityID").alias("SK_SecurityID"),
        F.col("_s_SK_CompanyID").alias("SK_CompanyID"),
        F.col("_a_SK_AccountID").alias("SK_AccountID"),
        F.col("_a_SK_CustomerID").alias("SK_CustomerID"),
        F.col("_a_SK_BrokerID").alias("SK_BrokerID"),
        F.lit(batch_id).alias("BatchID"),
    )
    valid, rejects = conform(t.select(*DIM_TRADE_COLUMNS), trade_rules())
    # all trades with a history are in there, so the feeds aren't joined again for alerts
    charges = valid.unionByName(rejects.drop("rules")).select(
        F.col("TradeID").alias("t_id"), F.col("Quantity").alias("t_qty"), F.col("TradePrice").alias("t_trade_price"),
        F.col("Fee").alias("t_chrg"), F.col("Commission").alias("t_comm"))
    return Loaded(valid, rejects, charge_alerts(charges, batch_id))


def dim_trade(spark: SparkSession, feed_dir: str, securities: DataFrame | None = None,
              accounts: DataFrame | None = None) -> Loaded:
    if securities is None:
        securities = dim_security(spark, feed_dir).table
    if accounts is None:
        accounts = dim_account(spark, feed_dir).table
    return build_dim_trade(
        read_feed(spark, feed_dir, "trades").filter(F.col("batch_id") == 1),
        read_feed(spark, feed_dir, "trade_history"),
        codes(spark, feed_dir, "STATUS"), codes(spark, feed_dir, "TRADE_TYPE"),
        securities, accounts,
    )


def load_dim_trade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """DimTrade: one row per batch-1 trade with milestones and dimension keys."""
    return published("DimTrade", dim_trade(spark, feed_dir))


# ------------------------------------------------------------------ checks

def trade_check_rules(status: DataFrame, types: DataFrame, symbols: DataFrame,
                      accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades with flags telling whether each code, symbol and account is known."""
    t = exists_flag(trades, (status.select(F.col("code").alias("t_st_id"))),
                    ["t_st_id"], "_st_ok")
    t = exists_flag(t, (types.select(F.col("code").alias("t_tt_id"))),
                    ["t_tt_id"], "_tt_ok")
    t = exists_flag(t, (symbols.select(F.col("Symbol").alias("t_s_symb"))),
                    ["t_s_symb"], "_sym_ok")
    t = exists_flag(t, accounts.select(F.col("ca_id").alias("t_ca_id")), ["t_ca_id"], "_acct_ok")
    rules = [
        ("cash_flag", ~F.coalesce(F.col("t_is_cash").isin("1", "0", "true", "false"),
                                  F.lit(False))),
        ("status_code", ~F.col("_st_ok")),
        ("type_code", ~F.col("_tt_ok")),
        ("symbol_unknown", ~F.col("_sym_ok")),
        ("account_unknown", ~F.col("_acct_ok")),
        ("exec_name_width", F.char_length("t_exec_name") > 64),
        ("price_missing", (F.col("t_st_id") == "CMPT") & F.col("t_trade_price").isNull()),
    ]
    return t.withColumn("rules", broken_rules(rules)).drop("_st_ok", "_tt_ok", "_sym_ok", "_acct_ok")


def conform_trades(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trade feed rows breaking DimTrade's constraints, with the rules broken."""
    accounts = read_feed(spark, feed_dir, "customer_actions").select(
        F.explode("customer.accounts.ca_id").alias("ca_id"))
    checked = trade_check_rules(
        codes(spark, feed_dir, "STATUS"), codes(spark, feed_dir, "TRADE_TYPE"),
        finwire_records(spark, feed_dir, "SEC").select("Symbol"), accounts,
        read_feed(spark, feed_dir, "trades"))
    return quarantined(
        "conform_trades", checked.filter(F.size("rules") > 0).select("t_id", "batch_id", "cdc_dsn", "rules"))


CONFORM_TRADES_SQL = """
WITH sym AS (
  SELECT DISTINCT NULLIF(trim(substring(regexp_replace(line, '\\r$', ''), 19, 15)), '') AS s
  FROM finwire WHERE substring(regexp_replace(line, '\\r$', ''), 16, 3) = 'SEC'),
acc AS (SELECT DISTINCT unnest(customer.accounts).ca_id AS ca_id FROM customer_actions),
r AS (
  SELECT t_id, batch_id, cdc_dsn, list_sort(list_filter([
    CASE WHEN t_is_cash IS NULL OR t_is_cash NOT IN ('1', '0', 'true', 'false')
         THEN 'cash_flag' END,
    CASE WHEN t_st_id NOT IN (SELECT code FROM ref_codes WHERE code_set = 'STATUS')
           OR t_st_id IS NULL THEN 'status_code' END,
    CASE WHEN t_tt_id NOT IN (SELECT code FROM ref_codes WHERE code_set = 'TRADE_TYPE')
           OR t_tt_id IS NULL THEN 'type_code' END,
    CASE WHEN t_s_symb NOT IN (SELECT s FROM sym WHERE s IS NOT NULL) OR t_s_symb IS NULL
         THEN 'symbol_unknown' END,
    CASE WHEN t_ca_id NOT IN (SELECT ca_id FROM acc WHERE ca_id IS NOT NULL) OR t_ca_id IS NULL
         THEN 'account_unknown' END,
    CASE WHEN length(t_exec_name) > 64 THEN 'exec_name_width' END,
    CASE WHEN t_st_id = 'CMPT' AND t_trade_price IS NULL THEN 'price_missing' END],
    lambda x: x IS NOT NULL)) AS rules
  FROM trades)
SELECT * FROM r WHERE len(rules) > 0"""


# ------------------------------------------------------------------ as-of customer

def trade_customer_asof(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The customer version in force on each trade's first status date."""
    trades = read_feed(spark, feed_dir, "trades").filter(F.col("batch_id") == 1) \
        .select("t_id", "t_ca_id", "t_tt_id")
    hist = read_feed(spark, feed_dir, "trade_history")
    t = collapse_milestones(trades, hist).select(
        "t_id", F.to_date("first_ts").alias("lookup_date"), "t_ca_id")
    owners = account_owners(read_feed(spark, feed_dir, "customer_actions")) \
        .select(F.col("AccountID").alias("t_ca_id"), F.col("OwnerID").alias("CustomerID"))
    t = t.join(owners, "t_ca_id", "left")
    versions = customer_versions_full(spark, feed_dir).select(
        "CustomerID", "Seq", "Status", "EffectiveDate", "EndDate")
    t = point_in_time_join(t, versions, "CustomerID", "CustomerID", "lookup_date",
                           ["Seq", "Status"], prefix="_c_")
    return t.select("t_id", "lookup_date", "t_ca_id", "CustomerID",
                    F.col("_c_Seq").alias("Seq"), F.col("_c_Status").alias("Status"))


TRADE_CUSTOMER_ASOF_SQL = """
WITH h AS (SELECT th_t_id, min(th_dts) AS f FROM trade_history GROUP BY th_t_id),
t AS (SELECT t.t_id, CAST(h.f AS DATE) AS lookup_date, t.t_ca_id
      FROM trades t JOIN h ON h.th_t_id = t.t_id WHERE t.batch_id = 1),
ca AS (
  SELECT a.customer.c_id AS c_id, a.action_ts, a.action_seq, a.batch_id,
         unnest(a.customer.accounts).ca_id AS ca_id
  FROM customer_actions a WHERE a.action_type IN ('NEW', 'ADDACCT')),
own AS (SELECT ca_id, arg_min(c_id, (batch_id, action_ts, action_seq)) AS CustomerID
        FROM ca GROUP BY ca_id),
cp AS (SELECT customer.c_id AS CustomerID, action_ts, action_seq, action_type
       FROM customer_actions WHERE batch_id = 1 AND action_type IN ('NEW', 'UPDCUST', 'INACT')),
cv AS (
  SELECT CustomerID,
    CAST(row_number() OVER w - 1 AS INTEGER) AS Seq,
    CASE WHEN max(CASE WHEN action_type = 'INACT' THEN 1 ELSE 0 END) OVER (PARTITION BY CustomerID
         ORDER BY action_ts, action_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1
         THEN 'INACTIVE' ELSE 'ACTIVE' END AS Status,
    CAST(action_ts AS DATE) AS eff,
    COALESCE(lead(CAST(action_ts AS DATE)) OVER w, DATE '9999-12-31') AS fin
  FROM cp WINDOW w AS (PARTITION BY CustomerID ORDER BY action_ts, action_seq))
SELECT t.t_id, t.lookup_date, t.t_ca_id, own.CustomerID, cv.Seq, cv.Status
FROM t LEFT JOIN own ON own.ca_id = t.t_ca_id
LEFT JOIN cv ON cv.CustomerID = own.CustomerID AND cv.eff <= t.lookup_date
  AND t.lookup_date < cv.fin"""


def broker_monthly_activity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per broker and month of completion: completed trades, distinct accounts,
    traded value, commissions and fees, from DimTrade.

    A trade counts as completed when it has a close date and a trade price.  An
    account counts once, however many versions of it the trades refer to.
    """
    accounts = checkpointed(dim_account(spark, feed_dir).table)
    t = dim_trade(spark, feed_dir, accounts=accounts).table.filter(
        F.col("SK_CloseDateID").isNotNull() & F.col("TradePrice").isNotNull()
    ).join(accounts.select("SK_AccountID", "AccountID"), "SK_AccountID")
    month = (F.col("SK_CloseDateID") / 100).cast("long")
    return t.groupBy("SK_BrokerID", month.alias("close_month")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_distinct("AccountID").alias("n_accounts"),
        F.sum(F.col("TradePrice") * F.col("Quantity")).cast("decimal(30,2)").alias("trade_value"),
        F.sum("Commission").cast("decimal(20,2)").alias("commission"),
        F.sum("Fee").cast("decimal(20,2)").alias("fees"),
    )


def _dim_trade_sql() -> str:
    from .accounts import LOAD_DIM_ACCOUNT_SQL
    from .companies import LOAD_DIM_SECURITY_SQL
    return f"""
WITH sec AS ({LOAD_DIM_SECURITY_SQL}),
acct AS ({LOAD_DIM_ACCOUNT_SQL}),
h AS (SELECT DISTINCT th_t_id, th_dts, th_st_id FROM trade_history),
t AS (SELECT * FROM trades WHERE batch_id = 1),
m AS (
  SELECT t.t_id,
    max(CASE WHEN (t.t_tt_id IN ('TMB', 'TMS') AND h.th_st_id = 'SBMT')
              OR (t.t_tt_id NOT IN ('TMB', 'TMS') AND h.th_st_id = 'PNDG') THEN h.th_dts END)
      AS create_ts,
    max(CASE WHEN h.th_st_id IN ('CMPT', 'CNCL') THEN h.th_dts END) AS close_ts,
    CAST(min(h.th_dts) AS DATE) AS lookup
  FROM t JOIN h ON h.th_t_id = t.t_id GROUP BY t.t_id),
r AS (
  SELECT t.t_id AS TradeID, a.SK_BrokerID,
    CAST(strftime(m.create_ts, '%Y%m%d') AS BIGINT) AS SK_CreateDateID,
    CAST(strftime(m.create_ts, '%H%M%S') AS BIGINT) AS SK_CreateTimeID,
    CAST(strftime(m.close_ts, '%Y%m%d') AS BIGINT) AS SK_CloseDateID,
    CAST(strftime(m.close_ts, '%H%M%S') AS BIGINT) AS SK_CloseTimeID,
    st.name AS Status, tt.name AS Type,
    CASE WHEN t.t_is_cash IN ('1', 'true') THEN true
         WHEN t.t_is_cash IN ('0', 'false') THEN false END AS CashFlag,
    s.SK_SecurityID, s.SK_CompanyID, t.t_qty AS Quantity, t.t_bid_price AS BidPrice,
    a.SK_CustomerID, a.SK_AccountID, t.t_exec_name AS ExecutedBy,
    t.t_trade_price AS TradePrice, t.t_chrg AS Fee, t.t_comm AS Commission, t.t_tax AS Tax,
    1 AS BatchID
  FROM t JOIN m ON m.t_id = t.t_id
  LEFT JOIN (SELECT code, name FROM ref_codes WHERE code_set = 'STATUS') st
         ON st.code = t.t_st_id
  LEFT JOIN (SELECT code, name FROM ref_codes WHERE code_set = 'TRADE_TYPE') tt
         ON tt.code = t.t_tt_id
  LEFT JOIN sec s ON s.Symbol = t.t_s_symb AND s.EffectiveDate <= m.lookup
   AND m.lookup < s.EndDate
  LEFT JOIN acct a ON a.AccountID = t.t_ca_id AND a.EffectiveDate <= m.lookup
   AND m.lookup < a.EndDate)
SELECT * FROM r
WHERE SK_CreateDateID IS NOT NULL AND SK_CreateTimeID IS NOT NULL AND SK_SecurityID IS NOT NULL
  AND SK_CompanyID IS NOT NULL AND SK_CustomerID IS NOT NULL AND SK_AccountID IS NOT NULL
  AND CashFlag IS NOT NULL AND Status IS NOT NULL AND Type IS NOT NULL"""


LOAD_DIM_TRADE_SQL = _dim_trade_sql()
