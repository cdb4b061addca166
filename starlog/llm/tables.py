"""Intermediate tables and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starlog.session import run_folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back.

    Later steps start from the stored rows: they are computed once, and an executor
    lost afterwards costs no work before this point.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
