"""Conformance checks, alert messages and audit counters.

* ``conform`` evaluates named rules per row and splits valid rows from
  rejects, which carry the sorted array of broken rule names.
* ``messages`` builds rows in the message-log layout (alerts, status).
* ``counters`` builds rows in the Audit layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import landed
from ..sources.tables import batch_date

MESSAGE_COLUMNS = (
    "MessageDateAndTime", "BatchID", "MessageSource", "MessageText", "MessageType",
    "MessageData",
)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("MessageDateAndTime", T.TimestampNTZType()),
    T.StructField("BatchID", T.IntegerType()),
    T.StructField("MessageSource", T.StringType()),
    T.StructField("MessageText", T.StringType()),
    T.StructField("MessageType", T.StringType()),
    T.StructField("MessageData", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("DataSet", T.StringType()),
    T.StructField("BatchID", T.IntegerType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Attribute", T.StringType()),
    T.StructField("Value", T.LongType()),
    T.StructField("DValue", T.DecimalType(15, 5)),
])


# ---------------------------------------------------------------- conformance

def not_null(col: str, rule: str | None = None) -> tuple[str, Column]:
    return rule or f"{col}_missing", F.col(col).isNull()


def max_width(col: str, width: int, rule: str | None = None) -> tuple[str, Column]:
    """Longer than ``width`` Unicode characters (NULL passes)."""
    return rule or f"{col}_too_wide", F.coalesce(F.char_length(F.col(col)) > width, F.lit(False))


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted, distinct array of the names of rules whose violation holds."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    names = F.sort_array(F.array_except(flagged, F.array(F.lit(None).cast("string"))))
    # nearly all rows break none, and need no work on arrays
    broken = reduce(or_, [F.coalesce(cond, F.lit(False)) for _, cond in rules])
    return F.when(broken, names).otherwise(F.array().cast("array<string>"))


def checked(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str = "rules") -> DataFrame:
    """``df`` with the sorted names of the rules that each row breaks, computed once."""
    return landed(df.withColumn(out, broken_rules(rules)), "checked")


def conform(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str = "rules"):
    """Split ``df`` into (valid rows, rejects with a ``rules`` array).

    The checked rows are written once, and both outputs read them from there, so
    the plan behind ``df`` runs once for the table, its rejects and its messages.
    """
    tagged = checked(df, rules, out)
    valid = tagged.filter(F.size(out) == 0).drop(out)
    rejects = tagged.filter(F.size(out) > 0)
    return valid, rejects


def table_rules(spec: Iterable[tuple[str, str, bool, int | None]]) -> list[tuple[str, Column]]:
    """NOT NULL and width rules from (column, type, required, width) specs."""
    rules = []
    for name, _typ, required, width in spec:
        if required:
            rules.append(not_null(name))
        if width:
            rules.append(max_width(name, width))
    return rules


# ------------------------------------------------------------------ messages

def messages(
    df: DataFrame,
    batch_id: Column | int,
    source: str,
    text: str,
    data: Column,
    kind: str = "Alert",
) -> DataFrame:
    """One message-log row per input row; the timestamp is the run time."""
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return df.select(
        F.localtimestamp().alias("MessageDateAndTime"),
        bid.cast("int").alias("BatchID"),
        F.lit(source).alias("MessageSource"),
        F.lit(text).alias("MessageText"),
        F.lit(kind).alias("MessageType"),
        data.cast("string").alias("MessageData"),
    )


def status_messages(counts: DataFrame, source: str, batch_col: str = "BatchID") -> DataFrame:
    """Status messages from a (BatchID, MessageText, n) table of counts."""
    return counts.select(
        F.localtimestamp().alias("MessageDateAndTime"),
        F.col(batch_col).cast("int").alias("BatchID"),
        F.lit(source).alias("MessageSource"),
        F.col("MessageText"),
        F.lit("Status").alias("MessageType"),
        F.col("n").cast("long").cast("string").alias("MessageData"),
    )


def empty_messages(spark) -> DataFrame:
    return spark.createDataFrame([], MESSAGE_SCHEMA)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name, filling missing columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ------------------------------------------------------------------- audit

def counters(
    per_batch: DataFrame,
    dataset: str,
    attributes: Sequence[str],
    batch_col: str = "batch_id",
) -> DataFrame:
    """Audit rows from a table with one row per batch and one column per counter.

    The wide row is unpivoted into (Attribute, Value); Date is the batch date.
    """
    wide = per_batch.select(batch_col, *[F.col(a).cast("long").alias(a) for a in attributes])
    long = wide.unpivot([batch_col], list(attributes), "Attribute", "Value")
    return long.select(
        F.lit(dataset).alias("DataSet"),
        F.col(batch_col).cast("int").alias("BatchID"),
        batch_date(F.col(batch_col)).alias("Date"),
        F.col("Attribute"),
        F.coalesce(F.col("Value"), F.lit(0)).cast("long").alias("Value"),
        F.lit(None).cast(T.DecimalType(15, 5)).alias("DValue"),
    )
