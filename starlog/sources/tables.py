"""Reading the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one export: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw export as a DataFrame with its declared schema.

    The schema is given to the reader, so no footer is read to infer it, and a
    column whose stored type differs from the declared one fails the scan
    instead of silently changing every query.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the six exports under one folder, read once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self[name]
