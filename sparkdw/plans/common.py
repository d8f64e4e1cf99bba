"""Shared pieces of the table loads."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import empty_messages, union_all
from ..sources.tables import read_feed


@dataclass
class Loaded:
    """A load's outputs: the table, its quarantined rows and its messages.

    ``rejects`` carries the offending rows plus a ``rules`` array naming the
    rules each breaks.
    """

    table: DataFrame
    rejects: DataFrame | None = None
    messages: list[DataFrame] = field(default_factory=list)

    def message_log(self, spark: SparkSession) -> DataFrame:
        return union_all(self.messages) if self.messages else empty_messages(spark)


def codes(spark: SparkSession, feed_dir: str, code_set: str) -> DataFrame:
    """One code list of ``ref_codes`` (fixed, small)."""
    return read_feed(spark, feed_dir, "ref_codes").filter(F.col("code_set") == code_set)


def decode(df: DataFrame, code_list: DataFrame, on: str, out: str) -> DataFrame:
    """Left lookup of a code's name; the code list has a fixed size, so it is
    broadcast."""
    lookup = code_list.groupBy(F.col("code").alias("_code")).agg(F.min("name").alias(out))
    return df.join(F.broadcast(lookup), F.col(on) == F.col("_code"), "left").drop("_code")
