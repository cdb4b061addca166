"""Validation job: valid rows and a quarantine with reasons, stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlog.operators.quality import RAW_COLUMNS, rating_validation
from starlog.sources.schemas import RAW_SCHEMAS
from starlog.sources.store import table_sink

_ADDED = StructType().add("reason", "string").add("set", "string")


def validate_and_store(
    spark: SparkSession, ratings: DataFrame, movies: DataFrame, target: str
) -> DataFrame:
    """Classify every row and store it once, laid out as two tables.

    ``<target>/set=valid`` holds rows without a reason and
    ``<target>/set=quarantine`` the rest with their reason. One write covers
    both, so the log is classified once. Returns every stored row (five
    columns and reason); valid plus quarantined equals the input rows.
    """
    checked = rating_validation(ratings, movies).withColumn(
        "set", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    )
    table_sink(checked, target, partition_by=["set"])
    return _stored(spark, target).select(*RAW_COLUMNS, "reason")


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """The whole stored table; a set without rows has no folder of its own."""
    schema = StructType([*RAW_SCHEMAS["ratings"], *_ADDED])
    return spark.read.schema(schema).parquet(target)


def valid_rows(spark: SparkSession, target: str) -> DataFrame:
    return _stored(spark, target).where("set = 'valid'").select(*RAW_COLUMNS)


def quarantine(spark: SparkSession, target: str) -> DataFrame:
    return _stored(spark, target).where("set = 'quarantine'").select(*RAW_COLUMNS, "reason")
