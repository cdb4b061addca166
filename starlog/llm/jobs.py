"""Corpus questions over a folder of tables, each as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.llm import (
    benchmark_leaks,
    mixture,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    secret_scan,
    shards,
    token_alignment,
    vector_duplicates,
    whitening,
)
from starlog.llm.vocabulary import default_byte_level_vocabulary, default_pieces
from starlog.sources.tables import read_table

SHARDS = 40


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.score_quality(
        read_table(spark, root, "documents"), read_table(spark, root, "labels")
    )


def benchmark_leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return benchmark_leaks.find_leaks(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(read_table(spark, root, "documents"))


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document."""
    return shards.shard_report(read_table(spark, root, "documents"), SHARDS)


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    return mixture.measure_mixture(read_table(spark, root, "documents"))


def token_alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    return token_alignment.alignment_report(
        read_table(spark, root, "documents"), default_byte_level_vocabulary(), default_pieces()
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitening.whitening_report(read_table(spark, root, "embeddings"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding that has near-duplicates of the same label."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, root, "embeddings"))
