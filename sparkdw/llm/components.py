"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdw.llm.tables import landed


def _nearest(arcs: DataFrame) -> DataFrame:
    """Each arc (u, v) with ``m``, the smallest of u and all that u leads to.

    The minimum is summed up per vertex before it is joined back, so a vertex
    with very many arcs doesn't meet them all in one task.
    """
    least = arcs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return arcs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the component is the
    smallest id that it is linked with, directly or by way of others.

    Alternating star operations: vertices are linked ever closer to the
    smallest one they know of, until every component is a star around it.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        larger = _nearest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = landed(larger.filter("u != v").distinct(), "component-links")
        smaller = _nearest(larger)
        smaller = smaller.select("u", F.col("m").alias("v")).union(smaller.select("v", "m")).toDF("u", "v")
        edges = landed(smaller.filter("u != v").distinct(), "component-links")
        # Done once every id has one link, to an id that has none of its own.
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("out")).union(edges.select("v", F.lit(0)).distinct())
        if not ends.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").limit(1).count():
            break
    centres = edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component"))
    return landed(edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(centres), "components")
