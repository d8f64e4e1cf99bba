"""Even shards by histogram sort.

Documents are placed by a key, and shards are ranges of it.  To find the
boundaries, all partitions count the bytes below a few candidate keys; the
candidates around each goal are refined until a boundary's bytes are within a
tolerance of it.  Only then are the documents exchanged, once.

The key is a hash of the text followed by a hash of doc_id, so equal texts lie
together.  Candidates fall between texts first: copies share a shard unless
there are so many that only a boundary among them keeps the shards even.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdw.llm.tables import landed, read_table

#: Low bits of a key, which order the documents of one text.
ID_BITS = 23
#: Candidates per boundary and pass.
PROBES = 64
#: Largest distance of a boundary from its goal, as a share of a mean shard.
TOLERANCE = 0.001
#: Documents numbered in one task, about.
PART_ROWS = 100_000


def sort_key() -> Column:
    """Non-negative, 63 bits."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - (63 - ID_BITS))
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 64 - ID_BITS))


def text_bytes() -> Column:
    """UTF-8 bytes of the text plus one, so that empty documents count too."""
    return (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")


def _below(rows: DataFrame, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each of the sorted ``keys``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(keys) + 1, dtype=np.int64)
        n = np.zeros(len(keys) + 1, dtype=np.int64)
        for b in batches:
            at = np.searchsorted(keys, b.column(0).to_numpy(), side="right")
            np.add.at(sizes, at, b.column(1).to_numpy())
            n += np.bincount(at, minlength=len(keys) + 1)
        full = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(sizes[full]), pa.array(n[full])], ["at", "bytes", "n"])

    counts = rows.select("key", "size").mapInArrow(count, "at long, bytes long, n long")
    found = counts.groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).toPandas()
    sums = np.zeros((2, len(keys) + 1), dtype=np.int64)
    sums[:, found["at"]] = found[["bytes", "n"]].to_numpy().T
    return tuple(np.cumsum(sums, axis=1)[:, :-1])


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from ``rows`` (key, size)."""
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    if not total["n"]:
        return [0] * (shards - 1)
    goals = total["bytes"] * np.arange(1, shards) / shards
    near = tolerance * total["bytes"] / shards
    # Per boundary the closest candidates so far: key, bytes and rows below it.
    low = [(0, 0, 0)] * (shards - 1)
    high = [(2**63 - 1, total["bytes"], total["n"])] * (shards - 1)

    def closest(j: int) -> tuple[int, int, int]:
        return min(low[j], high[j], key=lambda x: abs(x[1] - goals[j]))

    while True:
        open_ = [j for j in range(shards - 1)
                 if abs(closest(j)[1] - goals[j]) > near and high[j][2] - low[j][2] > 1 and high[j][0] - low[j][0] > 1]
        if not open_:
            return [closest(j)[0] for j in range(shards - 1)]
        probes = set()
        for j in open_:
            step = 1 << ID_BITS if high[j][0] >> ID_BITS > (low[j][0] >> ID_BITS) + 1 else 1
            first, last = low[j][0] // step + 1, -(-high[j][0] // step) - 1
            if first > last:  # the one text between them straddles a boundary between texts
                step, first, last = 1, low[j][0] + 1, high[j][0] - 1
            count = min(PROBES, last - first + 1)
            probes |= {(first + (last - first) * i // max(1, count - 1)) * step for i in range(count)}
        keys = np.array(sorted(probes), dtype=np.int64)
        for x in zip(keys.tolist(), *(v.tolist() for v in _below(rows, keys))):
            for j in open_:
                if low[j][0] < x[0] < high[j][0]:
                    if x[1] <= goals[j]:
                        low[j] = x
                    else:
                        high[j] = x


def sharded(docs: DataFrame, shards: int = 8, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, its number
    within the shard, without gaps from 0.

    Shards have nearly equally many bytes, as far as single documents allow.
    Slots mix the order of documents.  A null text counts as empty.  Columns of
    these names that ``docs`` has already give way to them.
    """
    docs = docs.drop("size", "shard", "slot")
    keyed = docs.withColumn("size", text_bytes()).withColumn("_key", sort_key())
    keyed = keyed.withColumn("_part", F.xxhash64(F.lit(11), "doc_id"))
    rows = landed(keyed.select(F.col("_key").alias("key"), "size", "_part"), "shard-keys")
    bounds = splitters(rows, shards, tolerance)
    parts = max(1, -(-rows.count() // (shards * PART_ROWS)))

    def placed(df: DataFrame, key: str) -> DataFrame:
        begun = F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<long>"), lambda b: b <= F.col(key))
        return df.withColumn("shard", F.size(begun)).withColumn("_part", F.pmod("_part", F.lit(parts)))

    counts = placed(rows, "key").groupBy("shard", "_part").agg(F.count("*").alias("n"))
    # One row per part, numbered on within each shard.
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("n")
    offsets = counts.select(F.col("shard").alias("_s"), F.col("_part").alias("_p"), before.alias("_before"))
    out = placed(keyed, "_key")
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key", "doc_id"))
    out = out.withColumn("_number", number).join(
        offsets, (F.col("shard") == F.col("_s")) & (F.col("_part") == F.col("_p"))
    )
    slot = (F.col("_before") + F.col("_number") - 1).cast("long")
    return out.withColumn("slot", slot).select(*docs.columns, "size", "shard", "slot")


def shard_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every document's size, checksum, shard and slot; shards are even in bytes."""
    docs = read_table(spark, feed_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    # The checksum stands for the text from here on, so texts aren't exchanged.
    keyed = sharded(docs.withColumn("text_crc32", crc))
    return keyed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
