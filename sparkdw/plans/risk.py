"""Market risk of accounts, from how prices moved in the past."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import landed
from ..sources.tables import read_feed
from .facts import current_positions


#: Groups that accounts are dealt to; each gets the moves of all symbols once.
GROUPS = 8


def value_at_risk(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """What each account would have lost with its present holdings on the worst
    twentieth of past trading days: the least of these losses, and their mean.

    ``positions`` has account, symbol and quantity; ``prices`` symbol, day and close.
    A price stands until the next one, so only days with a price of the symbol move a
    position; an account's other days are losses of 0.  Accounts are dealt to a fixed
    number of groups, and the symbols' moves go to each group, not to each position.
    """
    n = max(prices.select("day").distinct().count() - 1, 0)
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    ratio = F.when(before != 0, F.col("close").cast("double") / before.cast("double") - 1)
    moved = F.col("ratio") != 0
    # Both lists have the same order, as they are made from the same rows.
    moves = landed(prices.withColumn("ratio", ratio).groupBy("symbol").agg(
        F.max_by("close", "day").alias("price"),
        F.collect_list(F.when(moved, F.unix_date("day"))).alias("days"),
        F.collect_list(F.when(moved, F.col("ratio"))).alias("ratios")), "moves")
    value = (F.col("quantity") * F.col("price")).cast("decimal(25,2)")
    accounts = positions.filter("quantity != 0 AND account IS NOT NULL").join(moves.select("symbol", "price"), "symbol").groupBy("account").agg(
        F.sum(value).cast("decimal(25,2)").alias("market_value"),
        F.collect_list(F.struct("symbol", value.cast("double").alias("value"))).alias("held"))
    out = T.StructType([*accounts.drop("held").schema.fields, *(
        T.StructField(name, T.DoubleType()) for name in ("value_at_risk", "expected_shortfall"))])
    dealt = accounts.withColumn("group", F.pmod(F.hash("account"), F.lit(GROUPS))).groupBy("group")
    every = moves.select("symbol", "days", "ratios", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))).alias("group")).groupBy("group")
    return dealt.cogroup(every).applyInArrow(_worst_losses(n), out)


def _worst_losses(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds to accounts, given the symbols' moves, the two measures of their losses on
    the worst of ``n`` days."""
    worst = -(-n // 20)

    def table_of(moves: pa.Table) -> np.ndarray:
        """A row per symbol and a column per day on which any of them moved."""
        batches = [(b["days"].flatten().to_numpy(), b["ratios"].flatten().to_numpy(), b["days"].value_lengths().to_numpy())
                   for b in moves.to_batches()]
        seen = np.unique(np.concatenate([np.unique(days) for days, _, _ in batches]))
        table, row = np.zeros((len(moves), len(seen))), 0
        for days, ratios, sizes in batches:
            table[np.repeat(np.arange(row, row + len(sizes)), sizes), np.searchsorted(seen, days)] = ratios
            row += len(sizes)
        return table

    def of_group(accounts: pa.Table, moves: pa.Table) -> pa.Table:
        found = []
        if worst and len(accounts):
            table = table_of(moves)
            # Days on which nothing moved count as well.
            still = np.zeros(min(n - table.shape[1], worst))
            symbols = moves["symbol"].combine_chunks()
            for batch in accounts.to_batches():
                held = batch["held"].flatten()
                rows = pc.index_in(held.field("symbol"), symbols).to_numpy()
                values = held.field("value").to_numpy()
                ends = np.cumsum(batch["held"].value_lengths().to_numpy())
                for start, end in zip([0, *ends], ends):
                    losses = np.concatenate([0 - values[start:end] @ table[rows[start:end]], still])
                    tail = np.partition(losses, len(losses) - worst)[len(losses) - worst:]
                    found.append((tail[0], tail.mean()))
        measures = zip(*found) if found else [[None] * len(accounts)] * 2
        out = accounts.select(["account", "market_value"])
        for name, column in zip(("value_at_risk", "expected_shortfall"), measures):
            out = out.append_column(name, pa.array(column, "float64"))
        return out

    return of_group


def account_value_at_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One-day loss of each account's present holdings on the worst 5 % of past days."""
    positions = current_positions(spark, feed_dir).select(
        F.col("t_ca_id").alias("account"), F.col("t_s_symb").alias("symbol"), "quantity")
    prices = read_feed(spark, feed_dir, "daily_market").select(
        F.col("dm_s_symb").alias("symbol"), F.col("dm_date").alias("day"), F.col("dm_close").alias("close"))
    return value_at_risk(positions, prices).withColumnRenamed("account", "t_ca_id")
