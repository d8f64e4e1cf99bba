"""Groups of records that are linked through what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import landed


def groups_by_shared_keys(uses: DataFrame) -> DataFrame:
    """(id, group): records that share a key, directly or through others, are one
    group, named by its smallest id.

    ``uses`` has id and key; a record without keys has one row with a null key.  Each
    key links its records to the smallest of them, so a key of many records gives one
    link each, not one per pair.  Every record points to a smaller one of its group;
    in each round it moves on to where that one points, so long chains take few rounds.
    """
    uses = landed(uses.distinct(), "uses")
    first = uses.filter("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("b"))
    links = uses.join(first, "key").filter("id != b").select(F.col("id").alias("a"), "b").distinct()
    links = landed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    ups = landed(uses.select("id", F.col("id").alias("up")).distinct(), "groups")
    while True:
        tops = ups.join(ups.select(F.col("id").alias("up"), F.col("up").alias("top")), "up")
        near = links.join(tops.select(F.col("id").alias("b"), "top"), "b").groupBy("a").agg(F.min("top").alias("least"))
        seen = tops.join(near.withColumnRenamed("a", "id"), "id", "left").withColumn("least", F.least("least", "top"))
        # What a record learns also holds for the one that it points to.
        learnt = seen.select("id", "least").unionByName(seen.groupBy(F.col("up").alias("id")).agg(F.min("least").alias("least")))
        new = ups.join(learnt.groupBy("id").agg(F.min("least").alias("least")), "id").select(
            "id", F.least("up", "least").alias("up"), (F.col("least") < F.col("up")).alias("moved"))
        new = landed(new, "groups")
        ups = new.select("id", "up")
        if new.filter("moved").isEmpty():
            return ups.withColumnRenamed("up", "group")
