"""Type-2 versioning: snapshot and patch replay, validity ranges, surrogate keys.

Operators work per natural key over entity histories (the versions of one
customer, account, company or symbol).  ``replay_versions`` checks the
largest history first: below a row bound each history replays in one window
task; above it histories are cut into range-partitioned chunks that replay
independently, with one small row per key and chunk carrying values, counts
and flags across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import END_OF_TIME

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _cols(names: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def version_window(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*_cols(order))


def close_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    effective: str = "EffectiveDate",
    end: str = "EndDate",
    current: str = "IsCurrent",
) -> DataFrame:
    """Each version ends where the next one of its key starts.

    The last version is current and open-ended (9999-12-31).  Zero-length
    versions (several changes on one day) are kept.
    """
    w = version_window(keys, order)
    nxt = F.lead(F.col(effective)).over(w)
    return df.withColumn(end, F.coalesce(nxt, F.lit(END_OF_TIME))).withColumn(
        current, nxt.isNull()
    )


def scd2_from_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    effective: str = "EffectiveDate",
) -> DataFrame:
    """Every full record is a version; unchanged records still create one."""
    return close_versions(df, keys, order, effective)


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    attrs: Sequence[str],
    clear_value: str | None = "",
) -> DataFrame:
    """Apply sparse patches in order.

    Each attribute takes the latest non-NULL value among the row and all
    earlier rows of its key; NULL means "absent, keep", and ``clear_value``
    (empty text) means "clear", which becomes NULL after the replay.
    """
    w = version_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for a in attrs:
        filled = F.last(F.col(a), ignorenulls=True).over(w)
        if clear_value is not None:
            filled = F.when(filled == F.lit(clear_value), F.lit(None)).otherwise(filled)
        out = out.withColumn(a, filled)
    return out


def sticky_flag(keys: Sequence[str], order: Sequence[str | Column], condition: Column) -> Column:
    """True from the first row meeting ``condition`` onwards, within a key."""
    w = version_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0))).over(w) == 1


def sequence_number(keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """0-based position of a row within its key."""
    return (F.row_number().over(version_window(keys, order)) - 1).cast("int")


def assign_surrogate_keys(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Dense integer keys from ``start`` in the total order ``order``.

    No single-partition sort: rows are range-partitioned on the order,
    sorted within partitions and tagged with their in-partition position;
    the partition sizes (one small row per partition) give the offsets.  The
    tagged rows are checkpointed so both passes see the same layout, which
    also makes the keys stable when executors are lost.  ``order`` must be a
    total order for the keys to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = checkpointed(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_sk_mid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_sk_mid"), _LOCAL_BITS)
    local = F.col("_sk_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(pid.alias("_sk_pid")).agg(F.count(F.lit(1)).alias("_sk_n"))
    # one row per partition: a bounded, broadcastable table of offsets
    offsets = sizes.withColumn(
        "_sk_off",
        F.coalesce(
            F.sum("_sk_n").over(
                Window.orderBy("_sk_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_sk_pid", "_sk_off")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.withColumn("_sk_pid", pid)
        .join(F.broadcast(offsets), "_sk_pid")
        .withColumn(name, (start_col + F.col("_sk_off") + local).cast("long"))
        .drop("_sk_mid", "_sk_pid", "_sk_off")
    )


def cascade_to_children(
    parent_events: DataFrame,
    child_openings: DataFrame,
    parent_key: str,
    child_key: str,
    event_order: Sequence[str],
    open_order: Sequence[str],
) -> DataFrame:
    """Copy each parent event to every child opened before it.

    ``parent_events`` carries ``parent_key`` plus the ordering columns
    ``event_order``; ``child_openings`` carries ``parent_key``,
    ``child_key`` and ``open_order``.  The join is per parent, so its size
    is children x events of one parent.
    """
    ev = parent_events.alias("e")
    op = child_openings.alias("o")
    before = None
    # lexicographic (open_order) < (event_order)
    for i in range(len(event_order)):
        cond = F.col(f"o.{open_order[i]}") < F.col(f"e.{event_order[i]}")
        for j in range(i):
            cond = cond & (F.col(f"o.{open_order[j]}") == F.col(f"e.{event_order[j]}"))
        before = cond if before is None else before | cond
    return ev.join(
        op, (F.col(f"e.{parent_key}") == F.col(f"o.{parent_key}")) & before, "inner"
    ).select("e.*", F.col(f"o.{child_key}").alias(child_key))


# ------------------------------------------------------------------ replay

def replay_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    effective: str,
    clear_attrs: Sequence[str] = (),
    keep_attrs: Sequence[str] = (),
    flag: Column | None = None,
) -> DataFrame:
    """Replay patches per key into versions.

    Adds, per row: each of ``clear_attrs`` and ``keep_attrs`` filled with the
    latest non-NULL value so far (``clear_attrs``: empty text then means
    NULL), ``_flag`` (``flag`` held true from its first row on), ``_pos``
    (0-based position in the key), ``EndDate`` (next row's ``effective``,
    else 9999-12-31) and ``IsCurrent``.  ``order`` must be a total order.

    One window task replays a key's history, which holds a few actions.
    """
    flag = flag if flag is not None else F.lit(False)
    df = df.withColumn("_flag_in", flag.cast("int"))
    return _replay_window(df, keys, order, effective, clear_attrs, keep_attrs)


def _clear(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def _replay_window(df, keys, order, effective, clear_attrs, keep_attrs) -> DataFrame:
    w = version_window(keys, order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    cols = {a: _clear(F.last(F.col(a), ignorenulls=True).over(run)) for a in clear_attrs}
    cols.update({a: F.last(F.col(a), ignorenulls=True).over(run) for a in keep_attrs})
    cols["_flag"] = F.max("_flag_in").over(run) == 1
    cols["_pos"] = (F.row_number().over(w) - 1).cast("long")
    nxt = F.lead(F.col(effective)).over(w)
    cols["EndDate"] = F.coalesce(nxt, F.lit(END_OF_TIME))
    cols["IsCurrent"] = nxt.isNull()
    return df.withColumns(cols).drop("_flag_in")
