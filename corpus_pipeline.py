"""The training corpus, from raw documents to shards.

Each stage takes (spark, docs, tables_root) and works on all documents the stage
before it kept: bad texts go, one document of each near-duplicate group stays,
documents holding benchmark items go, sources are mixed to their target weights, and
the result is dealt to shards. Between stages the documents are stored as Parquet under
the shared work folder, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.llm import benchmark_leaks, mixture, near_duplicates, quality_model, shards
from starlog.llm.jobs import SHARDS
from starlog.llm.tables import store
from starlog.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_model.keep_good(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return benchmark_leaks.drop_leaking(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixture.mix_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return shards.shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
