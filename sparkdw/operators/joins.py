"""Lookups between facts and dimensions.

Spark picks each join by the size of its sides: small dimensions are broadcast,
large ones sort-merge joined, with skewed fact partitions (a hot symbol or
account) split into several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def decode_codes(
    df: DataFrame,
    codes: DataFrame,
    on: str,
    code_col: str,
    name_col: str,
    out: str,
) -> DataFrame:
    """Left lookup of a code's name in a (small, fixed) code list."""
    lookup = codes.select(F.col(code_col).alias("_code"), F.col(name_col).alias(out))
    return df.join(F.broadcast(lookup), F.col(on) == F.col("_code"), "left").drop("_code")


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    day: str | Column,
    cols: Sequence[str],
    effective: str = "EffectiveDate",
    end: str = "EndDate",
    how: str = "left",
    prefix: str = "_d_",
) -> DataFrame:
    """Attach the dimension version in force on ``day``.

    Validity is half open: ``EffectiveDate <= day < EndDate``, so zero-length
    same-day versions never match.  Equi-join on the key with the range as
    a residual predicate; each fact row matches at most one version.
    """
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    d = F.col(day) if isinstance(day, str) else day
    side = dim.select(
        F.col(dim_key).alias(f"{prefix}key"),
        F.col(effective).alias(f"{prefix}eff"),
        F.col(end).alias(f"{prefix}end"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    cond = (
        (fk == F.col(f"{prefix}key"))
        & (F.col(f"{prefix}eff") <= d)
        & (d < F.col(f"{prefix}end"))
    )
    out = fact.join(side, cond, how)
    return out.drop(f"{prefix}key", f"{prefix}eff", f"{prefix}end")


def current_version_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    cols: Sequence[str],
    current: str = "IsCurrent",
    prefix: str = "_d_",
    how: str = "left",
) -> DataFrame:
    """Lookup against the current version of each key."""
    side = dim.filter(F.col(current)).select(
        F.col(dim_key).alias(f"{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in cols]
    )
    return fact.join(side, F.col(fact_key) == F.col(f"{prefix}key"), how).drop(f"{prefix}key")


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_bound: str,
    right_bound: str,
    right_value: str,
    out: str,
    row_id: Sequence[str],
) -> DataFrame:
    """First right row, per key, whose bound is on or after the left bound.

    Among right rows with ``right_bound >= left_bound`` the smallest bound
    wins, ties to the smaller ``right_value``.  Reduced with ``min_by`` in
    an aggregate keyed by ``row_id`` (one left row).
    """
    r = right.select(
        F.col(right_key).alias("_rk"), F.col(right_bound).alias("_rb"),
        F.col(right_value).alias("_rv"),
    )
    joined = left.join(
        r, (F.col(left_key) == F.col("_rk")) & (F.col("_rb") >= F.col(left_bound)), "left"
    )
    best = joined.groupBy(*row_id).agg(
        F.min(F.when(F.col("_rv").isNotNull(), F.struct("_rb", "_rv"))).alias("_best")
    )
    return left.join(best, list(row_id), "left").withColumn(out, F.col("_best._rv")).drop("_best")


def exists_flag(df: DataFrame, other: DataFrame, on: Sequence[str], out: str) -> DataFrame:
    """Semi-join as a boolean column: true if any row of ``other`` matches."""
    keys = other.select(*on).distinct().withColumn(out, F.lit(True))
    return df.join(keys, list(on), "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def match_enrich(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    pick_order: str,
    cols: Sequence[str],
) -> DataFrame:
    """Copy columns from the best matching source row onto dimension rows.

    The source is reduced to one row per match key first (lowest
    ``pick_order`` wins), so duplicate keys never fan the dimension out.
    """
    best = source.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(pick_order)).alias("_m")
    ).select(key, "_m.*")
    return dim.join(best, key, "left")
