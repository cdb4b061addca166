"""Versioned stored tables: each change writes a new version folder.

A version is visible only after its write committed and a row naming it was
added to the table's commit log, so readers never see a half-written version
and a job that dies mid-write leaves the previous version current. Writing the
same version number again replaces that version, which makes a replayed
batch harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starlog.sources.store import is_complete, table_sink

_LOG_SCHEMA = StructType(
    [StructField("version", LongType(), False), StructField("tag", StringType(), True)]
)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version-{version:012d}"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """Committed versions: version, tag (what the version applied)."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest committed version (under ``below`` if given), or None."""
    log = commit_log(spark, root)
    if below is not None:
        log = log.where(F.col("version") < F.lit(below))
    row = log.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def has_tag(spark: SparkSession, root: str, tag: str) -> bool:
    """True when a committed version recorded ``tag``."""
    return commit_log(spark, root).where(F.col("tag") == F.lit(tag)).limit(1).count() > 0


def write_version(
    spark: SparkSession, root: str, df: DataFrame, version: int, tag: str | None = None
) -> str:
    """Store ``df`` as ``version`` and record it in the commit log."""
    path = table_sink(df, version_path(root, version))
    if not is_complete(spark, path):
        raise RuntimeError(f"write of {path} did not complete")
    spark.createDataFrame([(int(version), tag)], _LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(_log_path(root))
    return path


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table, or None before the first commit."""
    v = latest_version(spark, root)
    return None if v is None else read_version(spark, root, v)
