"""Mixing sources to target weights by apportioning blocks of tokens.

The mix is dealt out in blocks of equally many words.  Sainte-Laguë's method
gives each block to the source with the highest quotient of its target and
twice its blocks so far plus one.  Each source's documents are hashed into
shards of bounded size, and the source's blocks are apportioned to its shards
in the same way.  A shard lines its documents up in a seeded order and reads
its quota of consecutive blocks from a seeded start, going round again where
the quota is longer than the shard.  So a source is repeated evenly, and equal
input and seed give an equal mix.

Texts count by their words; documents without words are never taken.  A null
source is a source of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdw.llm.tables import landed, packed, read_table
from sparkdw.llm.words import words

#: Words of a block.
BLOCK = 16
#: A source may be repeated so many times.
MOST_REPEATS = 3
#: Documents of a shard, about.
SHARD_ROWS = 5_000


def sainte_lague(votes: Sequence[float], seats: int) -> np.ndarray:
    """Seats by highest quotients votes / (2 * seats so far + 1); of equal
    quotients the first in order counts as higher."""
    votes = np.asarray(votes, dtype=float)
    given = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return given
    # The seats won with a quotient above d are votes / d, rounded.  Halving
    # the range of d leaves only quotients that are (nearly) equal.
    low, high = 0.0, 2 * votes.max() + 1
    for _ in range(120):
        d = (low + high) / 2
        won = np.ceil(votes / (2 * d) - 0.5) if d > 0 else np.full(len(votes), np.inf)
        low, high, given = (low, d, won) if won.sum() <= seats else (d, high, given)
    given = np.maximum(given, 0).astype(np.int64)
    while (left := int(seats - given.sum())) > 0:
        best = np.argsort(-votes / (2 * given + 1), kind="stable")
        given[best[: min(left, int((votes > 0).sum()))]] += 1
    return given


def target_words(sizes: Mapping, weights: Mapping, most: float = MOST_REPEATS) -> dict:
    """Share the sum of ``sizes`` by ``weights``; no target exceeds ``most``
    times its source's size, and what is above goes to the others by weight."""
    total, targets = float(sum(sizes.values())), {}
    free = dict(weights)
    while free:
        unit = (total - sum(targets.values())) / sum(free.values())
        full = [s for s in free if unit * free[s] > most * sizes[s]]
        for s in full or list(free):
            targets[s] = float(most * sizes[s]) if full else unit * free[s]
            del free[s]
    return targets


def cycled_weights(sources: Sequence, cycle: Sequence[float]) -> dict:
    """Weights for sources by code point, null last, from a repeating list."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mixed(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken`` (words that the mix takes, repeats counted).

    Columns of these names that ``docs`` has already give way to them.  The driver
    holds one number per source, as it holds the weights.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    spark = docs.sparkSession
    own = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.withColumn("size", F.size(words(F.col("text"))).cast("long")).withColumn("_order", own)
    rows = landed(sized.select("source", "size", "_order"), "mix-sizes")
    totals = {r["source"]: r for r in rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    if not totals:
        return sized.drop("_order").select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("source_size", "long"), ("target", "double"), ("taken", "long"))])
    sizes = {s: r["words"] for s, r in totals.items()}
    targets = target_words(sizes, cycled_weights(list(sizes), cycle))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = sainte_lague([targets[s] for s in names], round(sum(sizes.values()) / BLOCK))
    plan = spark.createDataFrame(
        [(s, sizes[s], targets[s], int(b), -(-totals[s]["n"] // SHARD_ROWS)) for s, b in zip(names, blocks)],
        "_source string, source_size long, target double, _blocks long, _shards long",
    )

    def placed(df: DataFrame) -> DataFrame:
        """Each row with its source's plan and its shard."""
        shard = F.pmod(F.xxhash64("_order"), F.col("_shards"))
        return df.join(plan, df["source"].eqNullSafe(plan["_source"])).withColumn("_shard", shard)

    def quotas(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_shard")
        return pdf.assign(_quota=sainte_lague(pdf["_length"], int(pdf["_blocks"].iloc[0])))[["_source", "_shard", "_length", "_quota"]]

    # One row per shard, so a source's rows are few even if its documents aren't.
    shards = placed(rows).groupBy("_source", "_shard", "_blocks").agg(F.sum("size").alias("_length"))
    shards = landed(
        shards.groupBy("_source").applyInPandas(quotas, "_source string, _shard long, _length long, _quota long"),
        "mix-quotas",
    ).withColumnsRenamed({"_source": "_s", "_shard": "_k"})
    line = Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    out = placed(sized).withColumn("_end", F.sum("size").over(line))
    out = out.join(shards, out["_source"].eqNullSafe(shards["_s"]) & (out["_shard"] == shards["_k"]))
    length = F.greatest("_length", F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "_shard", "_source"), F.ceil(length / BLOCK)) * BLOCK
    reads = F.least(F.col("_quota") * BLOCK, F.col("_length") * MOST_REPEATS)

    def read_before(at):
        """Words of this document among the first ``at`` of the shard's round."""
        rest = F.pmod(at, length) - (F.col("_end") - F.col("size"))
        return F.floor(at / length) * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))

    taken = (read_before(start + reads) - read_before(start)).cast("long")
    return out.withColumn("taken", taken).select(*docs.columns, "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The mix itself: whole documents, each as often as the mix takes it,
    rounded, with the columns they came with."""
    docs, own = packed(docs, "doc_id", "text", "source")
    copies = F.round(F.try_divide(F.col("taken"), F.col("size"))).cast("int")
    out = mixed(docs, cycle, seed).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(0)))))
    return out.select(*own)


def source_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document."""
    docs = read_table(spark, feed_dir, "documents").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken")
