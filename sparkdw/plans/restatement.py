"""Correct stored balances and price extremes for rows that came too late.

Incremental loads reject rows dated before what they have already stored.  Once such
rows count, later balances and 52-week extremes change too: this job finds each value
that does, and writes both facts anew from all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import last_batch, read_feed
from .accounts import account_dimension_after
from .cash import last_day_before_batch
from .companies import dim_company, dim_security, financial
from .facts import CASH_COLUMNS, build_fact_cash_balances
from .market import MARKET_COLUMNS, build_fact_market_history, last_date_before_batch
from .store import restated

VALUE = "decimal(25,2)"


def _changes(rows: DataFrame, measure: str, item: str, day: str, old: Column, new: Column) -> DataFrame:
    """The rows whose value changes, in the layout of the report."""
    return rows.select(
        F.lit(measure).alias("measure"), F.col(item).cast("string").alias("item"), F.col(day).alias("day"),
        old.cast(VALUE).alias("old_value"), new.cast(VALUE).alias("new_value"),
    ).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def changed_balances(cash: DataFrame) -> DataFrame:
    """End-of-day balances that change once late cash rows count.

    Rows are summed per account and day first, late ones apart, so an account has at
    most one row per day to run through.
    """
    # Per batch as well, so the limits are joined to sums instead of single rows.
    sums = cash.groupBy("ct_ca_id", "batch_id", F.to_date("ct_dts").alias("day")).agg(F.sum("ct_amt").alias("amount"))
    late = (F.col("batch_id") > 1) & F.coalesce(F.col("day") <= F.col("last_day"), F.lit(False))
    days = sums.join(last_day_before_batch(cash), ["ct_ca_id", "batch_id"]).withColumn("late", late).groupBy(
        "ct_ca_id", "day").agg(F.sum("amount").alias("all"), F.sum(F.when(~F.col("late"), F.col("amount"))).alias("timely"))
    upto = Window.partitionBy("ct_ca_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({"new": F.sum("all").over(upto), "old": F.sum("timely").over(upto)})
    return _changes(days, "Cash", "ct_ca_id", "day", F.when(F.col("timely").isNotNull(), F.col("old")), F.col("new"))


def changed_extremes(daily: DataFrame) -> DataFrame:
    """52-week highs and lows that change once late price rows count."""
    late = (F.col("batch_id") > 1) & F.coalesce(F.col("dm_date") <= F.col("_last"), F.lit(False))
    rows = daily.join(last_date_before_batch(daily), ["dm_s_symb", "batch_id"]).withColumn("late", late).groupBy(
        "dm_s_symb", "dm_date").agg(
        F.max("dm_high").alias("high"), F.min("dm_low").alias("low"),
        F.max(F.when(~F.col("late"), F.col("dm_high"))).alias("timely_high"),
        F.min(F.when(~F.col("late"), F.col("dm_low"))).alias("timely_low"))
    year = Window.partitionBy("dm_s_symb").orderBy(F.unix_date("dm_date")).rangeBetween(-364, 0)
    rows = rows.withColumns({
        "new_high": F.max("high").over(year), "old_high": F.max("timely_high").over(year),
        "new_low": F.min("low").over(year), "old_low": F.min("timely_low").over(year)})
    stored = lambda name: F.when(F.col("timely_high").isNotNull(), F.col(name))
    return _changes(rows, "FiftyTwoWeekHigh", "dm_s_symb", "dm_date", stored("old_high"), F.col("new_high")).unionByName(
        _changes(rows, "FiftyTwoWeekLow", "dm_s_symb", "dm_date", stored("old_low"), F.col("new_low")))


def restate_late_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each balance and extreme that late rows change; the corrected FactCashBalances
    and FactMarketHistory are written beside the stored ones."""
    n = last_batch(spark, feed_dir, "cash_txns")
    cash, daily = read_feed(spark, feed_dir, "cash_txns"), read_feed(spark, feed_dir, "daily_market")
    restated("FactCashBalances", build_fact_cash_balances(cash, account_dimension_after(spark, feed_dir, n), n).table.select(*CASH_COLUMNS), n)
    companies = checkpointed(dim_company(spark, feed_dir).table)
    market = build_fact_market_history(
        daily, dim_security(spark, feed_dir, companies).table, financial(spark, feed_dir, companies).table, n)
    restated("FactMarketHistory", market.table.select(*MARKET_COLUMNS), n)
    return changed_balances(cash).unionByName(changed_extremes(daily))
