"""Passages that occur more than once in a corpus, found by phrases.

After prefix-free parsing, texts are cut into phrases by a rolling hash (see
`phrases`), so repeated passages consist of the same phrases.  All strings of
``LENGTH`` bytes that begin in a phrase share its core; a phrase whose core is
unique in the corpus holds no repeated string, and one that is repeated with
everything its strings cover holds nothing else.  Only phrases in between,
where a repeated passage begins or ends, are compared string by string.

Strings count as repeated wherever else they begin, in the same text too.
Bytes are those of UTF-8.  Null texts are empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdw.llm import phrases as cut
from sparkdw.llm.shingles import steps, text_bytes
from sparkdw.llm.tables import landed, read_table

#: Bytes of the strings compared.
LENGTH = 200
#: Phrases compared in one task, about.
GROUP_ROWS = 20_000
#: A core with more different phrases than this is compared by one row per
#: string, which Spark sums up over many tasks.
HOT_PHRASES = 20_000


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))


def _phrase_rows(keyed: DataFrame) -> DataFrame:
    """For every phrase of the texts: hashes of its ``core`` and of its
    ``whole`` extent, and where its strings begin (``first``, ``count``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, ends = text_bytes(batch.column(1))
            for a, b in steps(ends):
                if ends[b] - ends[a] < LENGTH:
                    continue
                bounds = ends[a : b + 1] - ends[a]
                rolling = cut.Rolling(data[ends[a] : ends[b]])
                found = cut.phrases(rolling, bounds, LENGTH)
                text = np.searchsorted(bounds, found.first, side="right") - 1
                yield _batch({
                    "core": rolling.of(found.trigger, found.trigger + LENGTH - cut.WINDOW + 1).view(np.int64),
                    "whole": rolling.of(found.first, found.last + LENGTH).view(np.int64),
                    "key": keys[a + text],
                    "first": (found.first - bounds[text]).astype(np.int32),
                    "count": (found.last - found.first + 1).astype(np.int32),
                })

    return keyed.select("key", "text").mapInArrow(find, "core long, whole long, key long, first int, count int")


def _string_hashes(extents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all strings within each extent, with their row and place in it."""
    data, ends = text_bytes(extents)
    begins = cut.Rolling(data[ends[0] : ends[-1]]).all_of(LENGTH)
    counts = np.diff(ends) - LENGTH + 1
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return begins[(ends[:-1] - ends[0])[row] + place], row, place


def _repeated_among(extents: DataFrame, groups: int) -> DataFrame:
    """(key, first, count): the strings that occur more than once in
    ``extents`` (core, key, first, extent).  Equal strings have equal cores."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        hashes, row, place = _string_hashes(column("extent"))
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = counts[which] > 1
        row, at = row[again], place[again] + column("first").to_numpy()[row[again]]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        begins = np.flatnonzero(new)
        return pa.table({"key": column("key").to_numpy()[row[begins]], "first": at[begins].astype(np.int32),
                         "count": np.diff(begins, append=len(row)).astype(np.int32)})

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2000):
                part = batch.slice(a, 2000)
                hashes, row, place = _string_hashes(part.column(2))
                yield _batch({"string": hashes.view(np.int64), "key": part.column(0).to_numpy()[row],
                              "first": (place + part.column(1).to_numpy()[row]).astype(np.int32)})

    few = extents.filter("not hot").withColumn("_group", F.pmod("core", F.lit(groups)))
    few = few.select("_group", "key", "first", "extent").groupBy("_group").applyInArrow(compare, "key long, first int, count int")
    single = extents.filter("hot").select("key", "first", "extent").mapInArrow(explode, "string long, key long, first int")
    again = single.groupBy("string").count().filter("count > 1").select("string")
    return few.union(single.join(again, "string").select("key", "first", F.lit(1).alias("count")))


def removed_runs(size: int, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of bytes covered by strings that begin at
    ``count`` places from each ``first`` on."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + count - 1 + LENGTH, -1)
    covered = np.diff((np.cumsum(change[:-1]) > 0).astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) its remaining ``kept`` bytes, ``n_bytes``
    before, and ``spans``, the removed runs (start, end).

    Every byte goes that is covered by a string of ``LENGTH`` bytes that also
    begins elsewhere.  Removal is judged on the texts as given.
    """
    # Rows that share this key are equal throughout.
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("doc_id", "text"))
    found = _phrase_rows(keyed)
    again = found.groupBy("core").count().filter("count > 1").select("core")
    found = landed(found.join(again, "core"), "repeated-phrases")

    # Phrases with the same core but other surroundings meet in one of each kind.
    kinds = found.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("key", "first")).alias("one"))
    per_core = kinds.groupBy("core").agg(F.count("*").alias("kinds"))
    kinds = landed(kinds.join(per_core, "core"), "phrase-kinds").withColumnsRenamed({"core": "_c", "whole": "_w"})
    known = found.join(kinds, (F.col("core") == F.col("_c")) & (F.col("whole") == F.col("_w")))
    compared = (F.col("kinds") > 1) & (F.struct("key", "first") == F.col("one"))
    mark = F.struct("core", "first", "count", (F.col("copies") > 1).alias("repeated"), compared.alias("compared"),
                    (F.col("kinds") > HOT_PHRASES).alias("hot"))
    marks = known.groupBy("key").agg(F.collect_set(mark).alias("marks"))
    marked = landed(keyed.join(marks, "key", "left"), "marked-texts")

    open_ = marked.select("key", "text", F.explode(F.filter("marks", lambda m: m["compared"])).alias("m"))
    extent = F.substring("text", F.col("m.first") + 1, F.col("m.count") + LENGTH - 1)
    extents = open_.select("m.core", "key", "m.first", "m.hot", extent.alias("extent"))
    groups = 1 + kinds.filter("kinds > 1").count() // GROUP_ROWS
    more = _repeated_among(extents, groups).groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("more"))

    whole = F.transform(F.filter("marks", lambda m: m["repeated"]), lambda m: F.struct(m["first"], m["count"]))
    none = F.array().cast("array<struct<first:int,count:int>>")
    rows = marked.join(more, "key", "left").select(
        "doc_id", "text", F.concat(F.coalesce(whole, none), F.coalesce("more", none)).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            runs = batch.column(2)
            ends, inner = runs.offsets.to_numpy(), runs.values
            first, count = (inner.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            for text, a, b in zip(batch.column(1).to_pylist(), ends[:-1], ends[1:]):
                begins, stops = removed_runs(len(text), first[a:b], count[a:b]) if b > a else ((), ())
                bounds = [0, *(x for run in zip(begins, stops) for x in run), len(text)]
                kept.append(b"".join(text[x:y] for x, y in zip(bounds[::2], bounds[1::2])))
                sizes.append(len(text))
                spans.append([{"start": x, "end": y} for x, y in zip(begins, stops)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, kind)],
                ["doc_id", "kept", "n_bytes", "spans"])

    return rows.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, spans array<struct<start:long,end:long>>")


def repeated_passages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per document the bytes before, the bytes and runs removed, and a digest
    of what remains."""
    out = without_repeats(read_table(spark, feed_dir, "documents"))
    return out.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
