"""Prepare a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, feed_dir) and returns the documents that it
keeps; `run` writes every stage's result to the shared work folder before the
next one starts, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkdw.llm import decontaminate, mixing, near_duplicates, quality_rules, sharding
from sparkdw.llm.tables import landed, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Documents that fail the quality rules of their language and source go."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Documents in which a test item occurs go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, feed_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Documents are left out or repeated until sources have their target weights."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Documents get a shard and a place in it; shards are even in bytes."""
    return sharding.sharded(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, feed_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, feed_dir), f"corpus-{name}")
    return docs
