"""Reports for accounts and managers: realized gains, monthly statements and
commissions of teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import landed
from ..sources.tables import last_batch, read_feed
from .code_tables import dim_broker
from .common import codes
from .incremental import trade_dimension_after

MONEY = "decimal(25,2)"


# ------------------------------------------------------------------ realized gains

def match_units(trades: DataFrame) -> DataFrame:
    """Purchases and sales of each account and symbol that share units, first in,
    first out.

    ``trades`` has account, symbol, at, id, buys (boolean), quantity and price.
    Bought and sold units are numbered in the order of trades, so each trade is an
    interval of numbers, and units with one number match.  Where an interval of
    either side ends, a matched stretch ends: all ends are sorted together, and
    each stretch takes the trade of either side that ends next.  So no purchase
    meets every sale, and an account with many trades costs a sort, no more.
    """
    own = ["account", "symbol"]
    side = Window.partitionBy(*own, "buys").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, 0)
    ends = trades.withColumn("end", F.sum(F.col("quantity").cast("long")).over(side))
    trade = F.struct("id", "price", "at")
    # Both sides may end at one number: their rows become one.
    ends = ends.groupBy(*own, "end").agg(
        F.max(F.when(F.col("buys"), trade)).alias("buy"), F.max(F.when(~F.col("buys"), trade)).alias("sell"))
    # From the last end to the first, the latest trade met is the one that ends next.
    order = Window.partitionBy(*own).orderBy(F.desc("end"))
    met = order.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(
        *own, F.last("buy", ignorenulls=True).over(met).alias("buy"),
        F.last("sell", ignorenulls=True).over(met).alias("sell"),
        (F.col("end") - F.lead("end", 1, 0).over(order)).alias("quantity"),
    ).filter("buy IS NOT NULL AND sell IS NOT NULL")


def realized_gains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gains and losses of matched purchases and sales, first in, first out.

    Completed trades of all batches count, short sales too; fees, commissions
    and taxes don't.
    """
    sells = codes(spark, feed_dir, "TRADE_TYPE").groupBy(F.col("code").alias("t_tt_id")).agg(F.max("is_sell").alias("is_sell"))
    trades = read_feed(spark, feed_dir, "trades").filter(
        "t_st_id = 'CMPT' AND t_qty > 0 AND t_trade_price IS NOT NULL"
    ).join(sells.filter("is_sell IN (0, 1)"), "t_tt_id")
    matched = match_units(trades.select(
        F.col("t_ca_id").alias("account"), F.col("t_s_symb").alias("symbol"), F.col("t_dts").alias("at"),
        F.col("t_id").alias("id"), (F.col("is_sell") == 0).alias("buys"), F.col("t_qty").alias("quantity"),
        F.col("t_trade_price").alias("price"),
    ))
    return matched.select(
        F.col("account").alias("t_ca_id"), F.col("symbol").alias("t_s_symb"),
        F.col("buy.id").alias("buy_t_id"), F.col("sell.id").alias("sell_t_id"), "quantity",
        (F.col("quantity") * (F.col("sell.price") - F.col("buy.price"))).cast(MONEY).alias("gain"),
        F.to_date(F.greatest("buy.at", "sell.at")).alias("closed_on"),
    )


# ------------------------------------------------------------------ monthly statements

def latest_before(marks: DataFrame, events: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """``marks`` with the ``value`` of the latest event up to each one, by ``keys``.

    Both sides are sorted together once.  ``events`` has one row per key and time.
    """
    both = marks.withColumn("_mark", F.lit(1)).unionByName(events.withColumn("_mark", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy(*keys).orderBy(at, "_mark").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(value, F.last(value, ignorenulls=True).over(upto)).filter("_mark = 1").drop("_mark")


def monthly_statements(cash: DataFrame, done: DataFrame, holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Each account's statement of every month with a cash or completed trade row.

    ``cash`` has account_id, day and amount; ``done`` account_id and day of
    completed trades; ``holdings`` account_id, symbol, at, id and quantity after
    each change; ``prices`` symbol, day and close.
    """
    month = F.to_date(F.trunc("day", "month")).alias("month")
    amount = F.col("amount")
    moved = cash.groupBy("account_id", month).agg(
        F.sum(F.when(amount > 0, amount)).alias("deposits"), F.sum(F.when(amount < 0, amount)).alias("withdrawals"))
    traded = done.groupBy("account_id", month).agg(F.count("*").alias("n_trades"))
    out = landed(moved.join(traded, ["account_id", "month"], "full"), "statement-months")

    # What an account held at the end of each month in which a holding changed.
    changed = holdings.groupBy("account_id", "symbol", F.to_date(F.trunc("at", "month")).alias("month")).agg(
        F.max_by("quantity", F.struct("at", "id")).alias("quantity"))
    # A quantity stands until the month before the next change; statements fall in between.
    until = F.lead("month").over(Window.partitionBy("account_id", "symbol").orderBy("month"))
    spans = changed.withColumn("until", until).filter("quantity != 0")
    months = out.groupBy("account_id").agg(F.sort_array(F.collect_set("month")).alias("months"))
    held = spans.join(months, "account_id").withColumn("month", F.explode(F.filter(
        "months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))))
    held = held.select("account_id", "symbol", "month", "quantity")

    closes = prices.groupBy("symbol", F.to_date(F.trunc("day", "month")).alias("month")).agg(
        F.max_by("close", "day").alias("close"))
    marks = held.select("symbol", "month").distinct()
    priced = latest_before(marks, closes, ["symbol"], "month", "close")
    value = held.join(priced, ["symbol", "month"]).groupBy("account_id", "month").agg(
        F.sum(F.col("quantity") * F.col("close")).alias("holdings_value"),
        F.count_if(F.col("close").isNull()).alias("n_unpriced"))

    money = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY).alias(name)
    out = out.join(value, ["account_id", "month"], "left").select(
        "account_id", "month", money("deposits"), money("withdrawals"),
        F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"), money("holdings_value"),
        F.coalesce("n_unpriced", F.lit(0)).cast("long").alias("n_unpriced"))
    change = F.col("deposits") + F.col("withdrawals")
    upto = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(change).over(upto)
    return out.select(
        "account_id", "month", (closing - change).cast(MONEY).alias("opening_cash"), "deposits", "withdrawals",
        closing.cast(MONEY).alias("closing_cash"), "n_trades", "holdings_value", "n_unpriced")


def monthly_account_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cash, completed trades and the value of holdings per account and month."""
    cash = read_feed(spark, feed_dir, "cash_txns").select(
        F.col("ct_ca_id").alias("account_id"), F.to_date("ct_dts").alias("day"), F.col("ct_amt").alias("amount"))
    trades = read_feed(spark, feed_dir, "trades").filter("t_st_id = 'CMPT'").select(
        F.col("t_id").alias("id"), F.col("t_ca_id").alias("account_id"), F.col("t_s_symb").alias("symbol"),
        F.col("t_dts").alias("at"))
    holdings = read_feed(spark, feed_dir, "holding_history").select(
        F.col("hh_t_id").alias("id"), F.col("hh_after_qty").alias("quantity")).join(trades.dropDuplicates(["id"]), "id")
    prices = read_feed(spark, feed_dir, "daily_market").select(
        F.col("dm_s_symb").alias("symbol"), F.col("dm_date").alias("day"), F.col("dm_close").alias("close"))
    return monthly_statements(cash, trades.select("account_id", F.to_date("at").alias("day")), holdings, prices)


# ------------------------------------------------------------------ teams

def team_totals(staff: DataFrame) -> DataFrame:
    """``staff`` (id, manager, own) with team_size and team_total: everyone below a
    person, through any number of managers, and what they and the person earned.

    People whose managers form a circle are all below each other, so a circle
    becomes one node.  What is left are trees.  A node's sum over everyone within
    ever larger distances doubles its reach in each round, by adding the sums of
    those that it just doesn't reach; only sums and one link per node are kept,
    never pairs of people.
    """
    staff = landed(staff, "staff")
    known = staff.select(F.col("id").alias("manager"))
    links = landed(staff.join(known, "manager", "left_semi").select("id", F.col("manager").alias("up")), "managers")

    # Whoever is still somewhere after as many steps as there are people is led
    # into a circle; the smallest id met on such a walk through it names it.
    rounds = max(1, staff.count()).bit_length()
    walk = links.select("id", "up", F.least("id", "up").alias("least"))
    for _ in range(rounds):
        ahead = walk.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("least").alias("_least"))
        walk = landed(walk.join(ahead, "up").select("id", F.col("_up").alias("up"), F.least("least", "_least").alias("least")), "walk")
        if walk.isEmpty():
            break
    # Those in a circle are where such walks end.
    circle = walk.select("up").distinct().join(walk.select(F.col("id").alias("up"), "least"), "up")
    node = landed(staff.join(circle.withColumnRenamed("up", "id"), "id", "left").select(
        "id", "own", F.coalesce("least", "id").alias("node")), "nodes")

    nodes = node.groupBy("node").agg(F.count("*").alias("n"), F.sum("own").alias("total"))
    up = links.join(node.select("id", "node"), "id").join(
        node.select(F.col("id").alias("up"), F.col("node").alias("above")), "up").filter("node != above").select("node", "above")
    state = landed(nodes.join(up, "node", "left"), "teams")
    while not state.filter("above IS NOT NULL").isEmpty():
        # Each node passes its sum on to the one that its reach ends at, and links past it.
        below = state.filter("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(
            F.sum("n").alias("_n"), F.sum("total").alias("_total"))
        past = state.select(F.col("node").alias("above"), F.col("above").alias("_above"))
        state = landed(state.join(below, "node", "left").join(past, "above", "left").select(
            "node", (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total"), F.col("_above").alias("above")), "teams")
    return node.join(state, "node").select(
        "id", "own", (F.col("n") - 1).alias("team_size"), F.col("total").alias("team_total"))


def commission_by_manager(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What each employee earned in commissions, and with everyone below them."""
    trades = trade_dimension_after(spark, feed_dir, last_batch(spark, feed_dir, "trades")).table
    earned = trades.groupBy("SK_BrokerID").agg(F.sum("Commission").alias("own"))
    brokers = dim_broker(spark, feed_dir).table.select("SK_BrokerID", F.col("BrokerID").alias("id"))
    staff = read_feed(spark, feed_dir, "hr_employees").select(F.col("employee_id").alias("id"), F.col("manager_id").alias("manager"))
    own = staff.join(brokers.join(earned, "SK_BrokerID").select("id", "own"), "id", "left")
    teams = team_totals(own.withColumn("own", F.coalesce("own", F.lit(0)).cast(MONEY)))
    return teams.select(
        F.col("id").alias("employee_id"), F.col("own").alias("own_commission"), F.col("team_size").cast("long").alias("team_size"),
        F.col("team_total").cast(MONEY).alias("team_commission"))


# ------------------------------------------------------------------ taxes

def tax_statements(gains: DataFrame, charged: DataFrame, owners: DataFrame, tax_ids: DataFrame, rates: DataFrame) -> DataFrame:
    """Each customer's gains, losses, tax due and tax charged per calendar year.

    ``gains`` has account, year and gain; ``charged`` account, year and tax; ``owners``
    account and c_id; ``tax_ids`` c_id, year, national and local, the last ids given in
    a year (null: none given); ``rates`` tx_id and tx_rate.  An id holds until another
    one is given.
    """
    gain = F.col("gain")
    rows = gains.select("account", "year", F.when(gain > 0, gain).alias("gains"), F.when(gain < 0, gain).alias("losses"))
    rows = rows.unionByName(charged, allowMissingColumns=True)
    money = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name)
    # Summed per account first, so that a busy account joins its owner as a few rows.
    rows = rows.groupBy("account", "year").agg(*map(money, ("gains", "losses", "tax")))
    out = rows.join(owners, "account").groupBy("c_id", "year").agg(*map(money, ("gains", "losses", "tax")))
    for kind in ("national", "local"):
        given = tax_ids.select("c_id", "year", kind).filter(F.col(kind).isNotNull())
        out = latest_before(out, given, ["c_id"], "year", kind).join(
            rates.select(F.col("tx_id").alias(kind), F.col("tx_rate").alias(f"{kind}_rate")), kind, "left")
    net = F.col("gains") + F.col("losses")
    rate = F.coalesce("national_rate", F.lit(0)) + F.coalesce("local_rate", F.lit(0))
    return out.select(
        "c_id", F.col("year").alias("tax_year"), "gains", "losses", "national_rate", "local_rate",
        F.when(net < 0, F.lit(0)).otherwise(F.round(net * rate, 2)).cast(MONEY).alias("tax_due"),
        F.col("tax").alias("tax_charged"))


def yearly_tax_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Tax due on each customer's realized gains and tax already charged on trades, per year."""
    actions = read_feed(spark, feed_dir, "customer_actions")
    order = F.struct("action_ts", "action_seq")
    owners = actions.filter("action_type IN ('NEW', 'ADDACCT')").select(
        F.explode("customer.accounts.ca_id").alias("account"), F.col("customer.c_id").alias("c_id"), order.alias("at")
    ).groupBy("account").agg(F.min_by("c_id", "at").alias("c_id"))
    last = lambda code, name: F.max_by(code, F.when(F.col(code) != "", order)).alias(name)
    tax_ids = actions.select("customer.c_id", "customer.tax_info.*", "action_ts", "action_seq").groupBy(
        "c_id", F.year("action_ts").alias("year")).agg(last("c_nat_tx_id", "national"), last("c_lcl_tx_id", "local"))
    gains = realized_gains(spark, feed_dir).select(F.col("t_ca_id").alias("account"), F.year("closed_on").alias("year"), "gain")
    charged = read_feed(spark, feed_dir, "trades").filter("t_st_id = 'CMPT'").select(
        F.col("t_ca_id").alias("account"), F.year("t_dts").alias("year"), F.col("t_tax").alias("tax"))
    return tax_statements(gains, charged, owners, tax_ids, read_feed(spark, feed_dir, "tax_rates"))
