"""Reading the text tables and landing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdw.session import scratch_path


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{feed_dir}/{name}.parquet")


def packed(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """The columns ``names`` of ``docs`` with all others in one struct, out of the way
    of columns that an operator adds; and what to select to have them all back."""
    rest = [c for c in docs.columns if c not in names]
    if not rest:
        return docs, [F.col(c) for c in docs.columns]
    own = docs.select(*names, F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_rest"))
    return own, [F.col(c) if c in names else F.col("_rest")[c].alias(c) for c in docs.columns]


def landed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: computed once,
    and still there when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
