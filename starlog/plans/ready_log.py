"""Building and storing the analysis-ready log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlog.operators.ready_log import analysis_ready_log, film_map, row_outcomes
from starlog.sources.store import read_stored, stored_path, table_sink
from starlog.sources.tables import Tables


def build_ready_log(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Store ``films`` (title to film), ``log`` and ``outcomes`` (input rows by what became
    of them) under ``target`` and return the stored log."""
    t = Tables(spark, source_root)
    films = read_stored(spark, table_sink(film_map(t.movies, t.links), stored_path(target, "films")))
    ready = analysis_ready_log(t.ratings, films)
    log = read_stored(spark, table_sink(ready, stored_path(target, "log")))
    table_sink(row_outcomes(t.ratings, films, log), stored_path(target, "outcomes"))
    return log
