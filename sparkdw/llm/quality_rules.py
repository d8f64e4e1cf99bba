"""Quality rules whose cutoffs adapt to each language and source.

Every text gets a few measures (word count, symbols, repeated lines and
phrases).  Instead of one fixed cutoff per measure, the cutoffs come from
mergeable quantile sketches, one per language, source and measure: values fall
into geometric buckets, and a sketch is the count per bucket.  Sketches of
several batches merge by adding counts, a hot source is summed before it is
shuffled, and equal input gives equal cutoffs.  Documents are then joined with
the cutoffs of their language and source and filtered.

A null text counts as empty; a null language or source is a group of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparkdw.llm.tables import landed, packed, read_table
from sparkdw.llm.words import SPACES, words

NOT_SYMBOLS = r"[^#*$%&|<>]+"

#: Relative width of a sketch bucket: quantiles are right within 1 %.
BUCKET_RATIO = 1.02
#: What the sketches watch: name, value per document, and the smallest value
#: that can matter (smaller ones share the lowest bucket).
MEASURES = {
    "symbol_rate": ("n_symbols / n_words", 0.05),
    "duplicate_line_rate": ("n_dup_lines / n_lines", 0.15),
    "repeated_word_rate": ("n_repeat_words / n_words", 0.1),
    "word_length": ("word_chars / n_words", 1.0),
}
#: A cutoff lies this many times above the median of a group, and at least as
#: many times the distance between its lower quartile and its median.
SPREAD = 4.0


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(said: Column) -> Column:
    """Words inside three-word windows that the text holds more than once."""

    def count(hashes: Column) -> Column:
        def covered(ranked: Column) -> Column:
            again = F.filter(
                ranked,
                lambda x, j: F.coalesce(x["h"] == F.get(ranked, j - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(ranked, j + 1)["h"], F.lit(False)),
            )
            at = F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
            return F.size(F.array_distinct(F.flatten(at)))

        ranked = F.sort_array(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(ranked, covered)
        )

    starts = F.slice(said, F.lit(1), F.greatest(F.size(said) - 2, F.lit(0)))
    hashes = F.transform(
        starts, lambda w, i: F.xxhash64(w, F.get(said, i + 1), F.get(said, i + 2))
    )
    return _let(hashes, count)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``measures``: n_words, word_chars, n_symbols,
    n_lines, n_dup_lines and n_repeat_words of the whole text, all long.

    Words are runs of anything but ASCII white space.  n_lines counts lines
    with a word, n_dup_lines those equal to an earlier one.  An empty or null
    text has zeros throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, SPACES, "")) > 0)
    of_words = _let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    n_symbols = F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long")
    # Exploded, as a filter on a plain column would compute it all over again.
    both = F.array(F.struct(of_words.alias("w"), of_lines.alias("l"), n_symbols.alias("s")))
    named = F.transform(
        both,
        lambda m: F.struct(
            m["w"]["n_words"].alias("n_words"),
            m["w"]["word_chars"].alias("word_chars"),
            m["s"].alias("n_symbols"),
            m["l"]["n_lines"].alias("n_lines"),
            m["l"]["n_dup_lines"].alias("n_dup_lines"),
            m["w"]["n_repeat_words"].alias("n_repeat_words"),
        ),
    )
    return docs.withColumn("measures", F.explode(named))


def base_failed(m: Column) -> Column:
    """Too short, or more than half of its words in repeated phrases."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _value(m: Column, name: str) -> Column:
    top, _, below = MEASURES[name][0].partition(" / ")
    return F.coalesce(F.try_divide(m[top], m[below]), F.lit(0.0))


def _bucket(value: Column, least: float) -> Column:
    return F.ceil(F.log(F.greatest(value, F.lit(least)) / least) / math.log(BUCKET_RATIO)).cast("int")


def sketches(docs: DataFrame) -> DataFrame:
    """One row per language, source, measure and bucket with its count, over
    the documents that pass the base rules.  ``docs`` comes from `measured`."""
    values = F.array(
        *[
            F.struct(F.lit(k).alias("measure"), _bucket(_value(F.col("measures"), k), least).alias("bucket"))
            for k, (_, least) in MEASURES.items()
        ]
    )
    return (
        docs.filter(~base_failed(F.col("measures")))
        .select("lang", "source", F.explode(values).alias("v"))
        .groupBy("lang", "source", "v.measure", "v.bucket")
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(*parts: DataFrame) -> DataFrame:
    """The sketch of all documents behind ``parts``."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("lang", "source", "measure", "bucket").agg(F.sum("n").alias("n"))


def cutoffs(sketch: DataFrame) -> DataFrame:
    """Per language and source a struct ``most`` with the largest value of each
    measure that still passes.

    On the logarithmic scale of the buckets, a cutoff lies above the group's
    median by ``SPREAD`` times its distance to the lower quartile, and by a
    factor of ``SPREAD`` at least, so a group without outliers loses nothing.
    Junk has high values; below the median there is none while it makes up less
    than half of a group, so it doesn't widen the limits that it is held to.
    """
    group = Window.partitionBy("lang", "source", "measure")
    share = F.sum("n").over(group.orderBy("bucket")) / F.sum("n").over(group)
    quantiles = (
        sketch.withColumn("share", share)
        .groupBy("lang", "source", "measure")
        .agg(
            F.min(F.when(F.col("share") >= 0.5, F.col("bucket"))).alias("median"),
            F.min(F.when(F.col("share") >= 0.25, F.col("bucket"))).alias("quartile"),
        )
    )
    least = math.log(SPREAD) / math.log(BUCKET_RATIO)
    reach = F.greatest(SPREAD * (F.col("median") - F.col("quartile")), F.lit(least))
    top = quantiles.withColumn("top", F.col("median") + reach)
    return top.groupBy("lang", "source").agg(
        F.struct(*[F.max(F.when(F.col("measure") == k, F.col("top"))).alias(k) for k in MEASURES]).alias("most")
    )


def judged(docs: DataFrame, limits: DataFrame) -> DataFrame:
    """``docs`` (from `measured`) with booleans ``base_failed`` and ``kept``."""
    right = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "most")
    joined = docs.join(
        right,
        docs["lang"].eqNullSafe(right["_lang"]) & docs["source"].eqNullSafe(right["_source"]),
        "left",
    )
    within = F.lit(True)
    for name, (_, least) in MEASURES.items():
        within &= F.coalesce(_bucket(_value(F.col("measures"), name), least) <= F.col("most")[name], F.lit(True))
    failed = base_failed(F.col("measures"))
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("kept", ~failed & within)
        .drop("_lang", "_source", "most")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the base rules and their group's cutoffs, with
    the columns they came with.  Texts are measured twice rather than shuffled."""
    docs, own = packed(docs, "text", "lang", "source")
    limits = landed(cutoffs(sketches(measured(docs))), "quality-cutoffs")
    return judged(measured(docs), limits).filter("kept").select(*own)


def quality_verdicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """doc_id, the measures, base_failed and kept of every document."""
    docs = read_table(spark, feed_dir, "documents")
    rows = landed(measured(docs).select("doc_id", "lang", "source", "measures"), "quality-measures")
    m = F.col("measures")
    return judged(rows, cutoffs(sketches(rows))).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), "base_failed", "kept",
    )
