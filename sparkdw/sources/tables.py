"""Readers for the brokerage feeds stored as one Parquet table each.

A feed folder holds ``<name>.parquet`` per feed.  Readers only name the
table; Catalyst prunes columns and pushes filters (``batch_id = 1`` and the
like) into the Parquet scan, so callers select and filter freely.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = (
    "customer_actions",
    "finwire",
    "hr_employees",
    "prospects",
    "trades",
    "trade_history",
    "holding_history",
    "cash_txns",
    "watch_history",
    "daily_market",
    "ref_codes",
    "tax_rates",
)

# Dates of the batches so far: batch 1 is the historical load, the others are
# incremental days.  Loads of later batches are given theirs.
BATCH_DATES = {
    1: _dt.date(2016, 12, 29),
    2: _dt.date(2016, 12, 30),
    3: _dt.date(2017, 1, 2),
}

# Open end of a type-2 version.
END_OF_TIME = _dt.date(9999, 12, 31)

# First calendar day, used as the effective date of brokers.
FIRST_CALENDAR_DAY = _dt.date(1950, 1, 1)


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one feed table from a feed folder."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def batch(df: DataFrame, batch_id: int, col: str = "batch_id") -> DataFrame:
    """Rows of one batch (pushed down into the scan)."""
    return df.filter(F.col(col) == F.lit(batch_id))


def batch_date(batch_col: Column, dates: dict | None = None) -> Column:
    """Date of a batch id, from ``dates`` (by batch; default: those so far)."""
    dates = dates or BATCH_DATES
    expr = None
    for bid, day in sorted(dates.items()):
        expr = (F.when(batch_col == bid, F.lit(day)) if expr is None
                else expr.when(batch_col == bid, F.lit(day)))
    return expr


def batch_date_lit(batch_id: int, dates: dict | None = None) -> Column:
    day = (dates or BATCH_DATES).get(batch_id)
    if day is None:
        raise ValueError(f"batch {batch_id} needs a date")
    return F.lit(day)


def date_key(day: Column) -> Column:
    """yyyymmdd as a long key, NULL in, NULL out."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def time_key(ts: Column) -> Column:
    """HHMMSS of a timestamp as a long key, NULL in, NULL out."""
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("long")


def last_batch(spark: SparkSession, feed_dir: str, name: str = "customer_actions") -> int:
    """Largest batch id of a feed (answered from Parquet statistics)."""
    row = read_feed(spark, feed_dir, name).agg(F.max("batch_id")).first()
    return int(row[0])


# Declared schemas of the change feeds read as streams.
FEED_SCHEMAS = {
    "cash_txns": "ct_ca_id BIGINT, batch_id INT, cdc_flag STRING, cdc_dsn BIGINT, "
                 "ct_dts TIMESTAMP_NTZ, ct_amt DECIMAL(15,2), ct_name STRING",
    "daily_market": "dm_date DATE, dm_s_symb STRING, dm_close DECIMAL(8,2), "
                    "dm_high DECIMAL(8,2), dm_low DECIMAL(8,2), dm_vol BIGINT, batch_id INT, "
                    "cdc_flag STRING, cdc_dsn BIGINT",
    "watch_history": "w_c_id BIGINT, batch_id INT, cdc_flag STRING, cdc_dsn BIGINT, "
                     "w_s_symb STRING, w_dts TIMESTAMP_NTZ, w_action STRING",
    "trades": "t_id BIGINT, batch_id INT, cdc_flag STRING, cdc_dsn BIGINT, t_dts TIMESTAMP_NTZ, "
              "t_st_id STRING, t_tt_id STRING, t_is_cash STRING, t_s_symb STRING, t_qty INT, "
              "t_bid_price DECIMAL(6,2), t_ca_id BIGINT, t_exec_name STRING, "
              "t_trade_price DECIMAL(8,2), t_chrg DECIMAL(10,2), t_comm DECIMAL(10,2), "
              "t_tax DECIMAL(10,2)",
}
