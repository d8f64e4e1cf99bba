"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  Its signature has the minimum of
the set under many hash functions.  Runs of minima (bands) put likely pairs
into common buckets; of each minimum only the lowest bits are kept beyond
that, packed into a few integers.  Counting equal bits, less those equal by
chance, estimates a pair's similarity.  What the estimate leaves is compared on
the full sets.

Documents with equal sets are one class from the start.  Within a bucket,
members are compared with one centre, not with each other.  Where that leaves
several components, their members are compared in blocks, by bit prints that
tell at least how many shingles two sets differ in, and what passes in full.  So
large groups of copies cost little and no link is lost; what grows with the
square of its size is only a group whose members mostly differ by more than the
threshold from every centre.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdw.llm.components import components
from sparkdw.llm.shingles import mixed_bits, shingle_sets
from sparkdw.llm.tables import landed, packed, read_table

#: Minima per band, and bands.  A pair of similarity 0.8 misses all bands with
#: a chance of 6 in 100,000.
ROWS, BANDS = 6, 32
#: Bits kept of each minimum.
BITS = 2
#: The estimate may fall below the similarity by so much: five standard deviations.
SLACK = 0.17
#: Sets of fewer shingles are compared without an estimate.
SMALL = 20
#: Bits of a print, and members of a bucket that are compared in one group.
PRINT_BITS, BLOCK = 2048, 2000

_HASHES = ROWS * BANDS
_random = np.random.default_rng(1)
_FACTORS = _random.integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 2**32, _HASHES, dtype=np.uint32)
_SALTS = _random.integers(0, 2**63, BANDS, dtype=np.uint64)


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """For sets that aren't empty: a row of minima each."""
    x = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(x * f + t, starts) for f, t in zip(_FACTORS, _TERMS)], axis=1)


def _packed(minima: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of each minimum, 64 / BITS of them per integer."""
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(minima), _HASHES * BITS // 64, 64 // BITS)
    return (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)


def _bands(minima: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    keys = np.broadcast_to(_SALTS, (len(minima), BANDS))
    for i in range(ROWS):
        keys = mixed_bits(keys + minima[:, i::ROWS].astype(np.uint64))
    return keys.view(np.int64)


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per document (doc_id, text): n_shingles, ``digest`` of the set, bucket
    keys ``bands`` and packed bits ``low``; the last three null without shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "digest", "bands", "low"]
        for batch in batches:
            part, first = [], 0

            def done() -> pa.RecordBatch:
                full = [s for s in part if len(s)]
                m = _minima(full) if full else np.zeros((0, _HASHES), np.uint32)
                bands, low = iter(_bands(m).tolist()), iter(_packed(m).tolist())
                columns = [
                    pa.array([len(s) for s in part], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in part], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in part], pa.list_(pa.int64())),
                    pa.array([next(low) if len(s) else None for s in part], pa.list_(pa.int64())),
                ]
                return pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *columns], names)

            for s in shingle_sets(batch.column(1), n):
                part.append(s)
                if sum(map(len, part[-1:])) + len(part) * 500 > 250_000:
                    yield done()
                    first, part = first + len(part), []
            if part:
                yield done()

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, low array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed bits: the share of equal minima,
    corrected for those whose kept bits agree by chance."""
    lanes = sum(1 << i for i in range(0, 64, BITS))
    lanes -= (1 << 64) if lanes >= 1 << 63 else 0

    def unlike(x: Column, y: Column) -> Column:
        x = x.bitwiseXOR(y)
        for i in range(1, BITS):
            x = x.bitwiseOR(F.shiftrightunsigned(x, i))
        return F.bit_count(x.bitwiseAND(F.lit(lanes)))

    count = F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda s, x: s + x)
    chance = 2.0**-BITS
    return (1 - count / _HASHES - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for s, t in zip(shingle_sets(batch.column(2), n), shingle_sets(batch.column(3), n)):
                both = len(np.intersect1d(s, t, assume_unique=True))
                alike.append(100 * both >= percent * (len(s) + len(t) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(texts.toDF(side, f"text_{side}"), side)
    return landed(pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "near-links")


def _open_members(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` (key, id, component) whose buckets hold several components."""
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    return placed.join(mixed.filter("x != y").select("key", "n"), "key")


def _prints(texts: DataFrame, n: int) -> DataFrame:
    """Per document (id, size, print): the number of shingles, and bits.  Each shingle flips one of ``PRINT_BITS`` bits.
    So two prints differ in no more bits than their sets differ in shingles."""

    def flip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints = [], []
            for s in shingle_sets(batch.column(1), n):
                hits = np.bincount((s % np.uint64(PRINT_BITS)).astype(np.int64), minlength=PRINT_BITS)
                sizes.append(len(s))
                prints.append(np.packbits((hits & 1).astype(np.uint8)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary())], ["id", "size", "print"])

    return texts.select("doc_id", "text").mapInArrow(flip, "id long, size long, print binary")


def _near_in_blocks(rest: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (a, b) of one bucket but different components in ``rest`` (key, id,
    component, and n, the members of the bucket) whose prints leave a link possible."""

    def compare(block: pa.Table) -> pa.Table:
        ids, component, size, part = (block[c].to_numpy() for c in ("id", "component", "size", "part"))
        prints = np.frombuffer(b"".join(block["print"].to_pylist()), np.uint64).reshape(len(ids), -1)
        values, counts = np.unique(component, return_counts=True)
        sides = {p: np.flatnonzero(part == p) for p in (part.min(), part.max())}
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # Each pair has a member outside of the largest component.
        for i in np.flatnonzero(component != values[counts.argmax()]):
            others = sides[part.max() if part[i] == part.min() else part.min()]
            others = others[component[others] != component[i]]
            differ = np.bitwise_count(prints[others] ^ prints[i]).sum(axis=1, dtype=np.int64)
            near = ids[others[(100 + percent) * differ <= (100 - percent) * (size[others] + size[i])]]
            a.append(np.full(len(near), ids[i]))
            b.append(near)
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    members = rest.select(F.col("id").alias("doc_id")).distinct()
    prints = landed(_prints(texts.join(members, "doc_id", "left_semi"), n), "near-prints")
    rows = rest.withColumn("parts", F.ceil(F.col("n") / BLOCK)).join(prints, "id")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rows = rows.select("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "id", "component", "size", "part", "print")
    return landed(rows.groupBy("key", "x", "y").applyInArrow(compare, "a long, b long"), "near-pairs")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, text): n_shingles, component_id and kept.

    Documents are linked if their shingles of ``n`` words have at least
    ``percent`` % in common (intersection to union).  component_id is the
    smallest doc_id that a document is linked with, directly or by way of
    others, or its own; ``kept`` holds for that one document.  Texts without
    words are linked with nothing.  Rows of one doc_id should hold one text.
    """
    signed = landed(signatures(docs, n), "signatures")
    classes = signed.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    classes = landed(classes, "near-classes")
    first = signed.join(classes.withColumnRenamed("digest", "_d"), (F.col("digest") == F.col("_d")) & (F.col("doc_id") == F.col("id")))
    first = landed(first.select("id", "n_shingles", "bands", "low"), "near-first")

    def likely(pairs: DataFrame) -> DataFrame:
        """Distinct pairs that size and estimate leave."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct()
        for side in ("a", "b"):
            pairs = pairs.join(first.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("low").alias(f"low_{side}")), side)
        sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        # The estimate isn't good enough for very small sets, which are soon compared.
        small = F.greatest("n_a", "n_b") < SMALL
        near = estimated_similarity(F.col("low_a"), F.col("low_b")) >= percent / 100 - SLACK
        return pairs.filter(sizes & (small | near)).select("a", "b")

    buckets = first.select("id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min(F.struct(F.xxhash64(F.lit(0), "id").alias("rank"), F.col("id").alias("centre"))).alias("c"), F.count("*").alias("n")).filter("n > 1")
    members = landed(buckets.join(shared.select("key", "c.centre"), "key"), "near-buckets")
    texts = docs.select("doc_id", "text").join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = landed(texts.dropDuplicates(["doc_id"]), "near-texts")

    links = _confirmed(likely(members.select(F.col("id").alias("a"), F.col("centre").alias("b"))), texts, n, percent)
    found = components(links)
    placed = members.select("key", "id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = landed(_open_members(placed), "near-open")
    new = _confirmed(likely(_near_in_blocks(rest, texts, n, percent)), texts, n, percent)
    # Links between components are few; they are joined by their smallest ids.
    for side in ("a", "b"):
        new = new.join(found.toDF(side, f"c_{side}"), side, "left").withColumn(side, F.coalesce(f"c_{side}", side))
    joined = components(new.select("a", "b")).toDF("component", "_j")
    ids = found.union(new.select(F.explode(F.array("a", "b")).alias("id"), F.col("id").alias("component"))).distinct()
    found = ids.join(joined, "component", "left").select("id", F.coalesce("_j", "component").alias("component"))
    classes = classes.join(found, "id", "left").select(F.col("digest").alias("_d"), F.coalesce("component", "id").alias("_c"))
    out = signed.select("doc_id", "n_shingles", "digest").join(classes, F.col("digest") == F.col("_d"), "left")
    component = F.coalesce("_c", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``.

    Of rows with one doc_id, any one stays.  Documents without an id are told
    apart by their texts, and go where a near duplicate has an id.
    """
    # Above all ids in use, and equal for equal texts.
    unnamed = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(1 << 62))
    own, columns = packed(docs, "doc_id", "text")
    own = own.withColumn("_id", F.coalesce("doc_id", unnamed))
    gone = near_duplicates(own.select(F.col("_id").alias("doc_id"), "text"), n, percent).filter("not kept")
    left = own.join(gone.select(F.col("doc_id").alias("_id")), "_id", "left_anti")
    again = landed(own.groupBy("_id").count().filter("count > 1").select("_id"), "near-repeated")
    # Only repeated rows have to meet.
    once = left.join(again, "_id", "left_anti")
    return once.union(left.join(again, "_id", "left_semi").dropDuplicates(["_id"])).select(*columns)


def near_duplicate_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates(read_table(spark, feed_dir, "documents"), n=2)
