"""Aggregates, running and rolling measures.

Row-heavy inputs are reduced before any window: ``daily_totals`` groups to
one row per key and day with map-side partial aggregation, so a hot key
(one account holding a tenth of all cash rows) shrinks to at most one row
per calendar day before the shuffle.  Windows then run over bounded
per-key histories.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



def daily_totals(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    amount: str,
    day: str = "day",
    total: str = "total",
    count: str | None = "n_txns",
) -> DataFrame:
    """Exact decimal sum of ``amount`` per key and calendar day of ``ts``."""
    aggs = [F.sum(amount).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys, F.to_date(F.col(ts)).alias(day)).agg(*aggs)


def running_balance(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    amount: str,
    out: str = "balance",
    opening: Column | None = None,
) -> DataFrame:
    """Prefix sum of ``amount`` per key in ``order``, plus an optional opening."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, 0))
    running = F.sum(F.col(amount)).over(w)
    if opening is not None:
        running = running + F.coalesce(opening, F.lit(0))
    return df.withColumn(out, running)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Top-1 row per key by ``order`` descending, as an aggregate.

    ``max_by`` over a struct keeps the map-side partial aggregation, so a hot
    key is reduced before the shuffle instead of being sorted in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    row = F.max_by(F.struct(*[F.col(c) for c in payload]), ordering)
    return df.groupBy(*keys).agg(row.alias("_top")).select(*keys, "_top.*")


def rolling_extremes(
    df: DataFrame,
    key: str,
    day: str,
    high: str,
    low: str,
    days: int = 365,
    prefix: str = "",
) -> DataFrame:
    """Highest high and lowest low over ``(d - days, d]`` with their dates.

    Ties take the earliest date.  Rows come sorted by key, so a task holds one batch of
    them and the key that it ends with, and its work hardly grows with ``days``.
    """
    names = [f"{prefix}{name}" for name in ("high_52", "high_52_date", "low_52", "low_52_date")]
    types = [df.schema[c].dataType for c in (high, day, low, day)]
    schema = T.StructType([*df.schema.fields, *map(T.StructField, names, types)])

    def over_ranges(ranks: np.ndarray, first: np.ndarray, last: np.ndarray, pick: np.ufunc) -> np.ndarray:
        """``pick`` (maximum or minimum) over ``ranks[first:last]``, for each such range.

        Any range is covered by two overlapping ones whose length is a power of two; those
        of each length follow from the ones half as long.
        """
        level = np.frexp(last - first)[1] - 1
        out, spans = np.empty_like(ranks), ranks
        for k in range(level.max() + 1):
            at, width = level == k, 1 << k
            out[at] = pick(spans[first[at]], spans[last[at] - width])
            spans = pick(spans[:-width], spans[width:])
        return out

    def of_keys(parts: list[pa.RecordBatch]) -> pa.Table:
        rows = pa.Table.from_batches(parts).combine_chunks()
        # Days of different keys are far apart, and rows without a day are only compared
        # with each other.
        number = pc.fill_null(rows[day].cast("int32").cast("int64"), -(1 << 40)).to_numpy()
        number = number + (key_numbers(rows[key].combine_chunks()) << 42)
        order = np.argsort(number, kind="stable")
        rows, number = rows.take(pa.array(order)), number[order]
        first, last = np.searchsorted(number, number - (days - 1)), np.searchsorted(number, number, "right")
        for i, (value, days_go, pick) in enumerate([(high, "descending", np.maximum), (low, "ascending", np.minimum)]):
            ranked = pc.sort_indices(rows, sort_keys=[(value, "ascending"), (day, days_go)], null_placement="at_start").to_numpy()
            ranks = np.empty(len(ranked), "int64")
            ranks[ranked] = np.arange(len(ranked))
            found = pa.array(ranked[over_ranges(ranks, first, last, pick)])
            rows = rows.append_column(names[2 * i], rows[value].take(found)).append_column(names[2 * i + 1], rows[day].take(found))
        return rows

    def key_numbers(keys: pa.Array) -> np.ndarray:
        return keys.dictionary_encode("encode").indices.to_numpy().astype("int64")

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            numbers = key_numbers(batch[key])
            last = int(np.searchsorted(numbers, numbers[-1]))  # where the batch's last key begins
            if last or held and held[-1][key][-1].as_py() != batch[key][0].as_py():
                yield from of_keys([*held, batch.slice(0, last)]).to_batches()
                held = []
            held.append(batch.slice(last))
        if held:
            yield from of_keys(held).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(of_partition, schema)


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive quarter number: year * 4 + quarter - 1."""
    return year * 4 + quarter - 1


def quarter_index_of(day: Column) -> Column:
    return quarter_index(F.year(day), F.quarter(day))


def trailing_quarters_sum(
    filings: DataFrame,
    keys: Sequence[str],
    qidx: str,
    value: str,
    n: int = 4,
    out: str = "trailing",
    out_count: str = "n_quarters",
) -> DataFrame:
    """Sum of ``value`` over the ``n`` quarters before each target quarter.

    Filings are first reduced to one row per key and quarter, then each
    quarter's sum is sent to the ``n`` quarters it counts for.  The result
    has one row per key and target quarter ``qidx`` that has at least one
    filing among its ``n`` predecessors, ready for an equi-join.
    """
    per_q = filings.groupBy(*keys, qidx).agg(F.sum(value).alias("_v"))
    spread = per_q.select(
        *keys,
        F.explode(F.sequence(F.col(qidx) + 1, F.col(qidx) + n)).alias("_target"),
        "_v",
    )
    return spread.groupBy(*keys, F.col("_target").alias(qidx)).agg(
        F.sum("_v").alias(out), F.count(F.lit(1)).cast("int").alias(out_count)
    )
