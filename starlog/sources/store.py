"""Stored tables: writing results, completeness markers and the idempotent load."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from starlog.sources.ingest import ingest_lookup_tables, ingest_ratings, ingest_tags
from starlog.sources.schemas import TABLE_NAMES
from starlog.sources.tables import Tables, read_table

# Spark's file committer writes this marker only after every task's output has
# been moved into place, so its presence means the table is complete.
SUCCESS_MARKER = "_SUCCESS"

# Beside the tables of one load, a one-row table tells whether the load as a whole finished.
LOAD_STATE = "load_state"


def stored_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def table_sink(df: DataFrame, target: str, partition_by: Iterable[str] | None = None) -> str:
    """Store a result as Parquet at ``target``, replacing what was there.

    The write is one Spark job; the completeness marker appears only when it
    has committed. ``partition_by`` lays the table out by column values so
    later filters on them prune whole folders.
    """
    writer = df.write.mode("overwrite")
    cols = list(partition_by or [])
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(target)
    return target


def is_complete(spark: SparkSession, target: str) -> bool:
    """True when the stored table at ``target`` finished its last write."""
    try:
        spark.read.format("text").load(f"{target.rstrip('/')}/{SUCCESS_MARKER}")
    except AnalysisException:
        return False
    return True


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


@contextmanager
def bucketed(
    df: DataFrame,
    root: str,
    by: str,
    buckets: int,
    reduce_rows: Callable[[DataFrame], DataFrame] = lambda dealt: dealt,
) -> Iterator[DataFrame]:
    """``df`` stored below ``root`` in buckets by the hash of a column.

    ``reduce_rows`` is applied to the dealt rows before they are stored; if it groups them by
    that column, alone or with others, this takes no further shuffle.

    Work that joins or groups by that column again and again then needs no shuffle for it.
    Spark keeps the layout in its catalog, so the table has an entry of its own there for as
    long as the context lasts; the files stay.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid4().hex}"
    writer = reduce_rows(df.repartition(buckets, by)).write.format("parquet").bucketBy(buckets, by)
    writer.option("path", stored_path(root, name)).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def named_view(df: DataFrame, name: str = "movie_dim") -> DataFrame:
    """Publish a DataFrame under a name later SQL can query; returns it."""
    df.createOrReplaceTempView(name)
    return df


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n_rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def typed_table(raw: DataFrame, name: str) -> DataFrame:
    """The stored form of one export: event logs get timestamps, the rest is kept."""
    if name == "ratings":
        return ingest_ratings(raw)
    if name == "tags":
        return ingest_tags(raw)
    return ingest_lookup_tables({name: raw})[name]


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, n_rows, n_nulls (over all columns), n_chars (over all
    text columns), and first_at and last_at of its time column, NULL without one."""

    def total(columns: Iterable[Column]) -> Column:
        return sum((F.coalesce(F.sum(c), F.lit(0)) for c in columns), F.lit(0)).cast("long")

    def profile(name: str, df: DataFrame) -> DataFrame:
        texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
        times = [f.name for f in df.schema if isinstance(f.dataType, TimestampType)]
        time = F.col(times[0]) if times else F.lit(None).cast("timestamp")
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            total(F.isnull(c).cast("long") for c in df.columns).alias("n_nulls"),
            total(F.length(c) for c in texts).alias("n_chars"),
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, (profile(name, df) for name, df in tables.items()))


def _load_finished(spark: SparkSession, target_root: str) -> bool:
    path = stored_path(target_root, LOAD_STATE)
    return is_complete(spark, path) and read_stored(spark, path).first()["finished"]


def _mark_load(spark: SparkSession, target_root: str, finished: bool) -> None:
    state = spark.range(1).select(F.lit(finished).alias("finished"))
    table_sink(state, stored_path(target_root, LOAD_STATE))


def load_tables(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    names: Iterable[str] = TABLE_NAMES,
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> DataFrame:
    """Load the raw exports into typed stored tables, once.

    If an earlier load finished and every table is complete, nothing is written and each
    table's action is 'skipped'. Otherwise all of them are rewritten, since the
    tables are only consistent with one another when loaded together, and the
    action is 'loaded'. ``read`` takes (spark, source_root, name) and returns one export;
    ``starlog.sources.csv.read_csv_table`` reads CSV files instead of Parquet. Returns
    table_name, action and the stored row count.
    """
    names = list(names)
    targets = {name: stored_path(target_root, name) for name in names}
    action = "skipped"
    if not (
        _load_finished(spark, target_root)
        and all(is_complete(spark, path) for path in targets.values())
    ):
        action = "loaded"
        _mark_load(spark, target_root, finished=False)
        for name in names:
            table_sink(typed_table(read(spark, source_root, name), name), targets[name])
        _mark_load(spark, target_root, finished=True)
    counts = table_row_counts(stored_tables(spark, target_root, names))
    return counts.select("table_name", F.lit(action).alias("action"), "n_rows")


def stored_tables(
    spark: SparkSession, target_root: str, names: Iterable[str] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """The tables of a load by name."""
    return {name: read_stored(spark, stored_path(target_root, name)) for name in names}


class LoadedTables(Tables):
    """The tables of a load under the columns of the raw exports, so that every job can read
    them in place of the exports. Arrival times are not stored and so are absent."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_stored(self.spark, stored_path(self.root, name))
            for time, epoch in (("rated_at", "rated_epoch"), ("tagged_at", "tagged_epoch")):
                if time in df.columns:
                    df = df.withColumn(time, F.unix_seconds(time)).withColumnRenamed(time, epoch)
            self._cache[name] = df
        return self._cache[name]


# Reference SQL (DuckDB) for a first load: every table loaded, row counts kept.

LOAD_TABLES_SQL = """
SELECT 'ratings' AS table_name, 'loaded' AS action, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'movies', 'loaded', count(*) FROM movies
UNION ALL SELECT 'tags', 'loaded', count(*) FROM tags
UNION ALL SELECT 'links', 'loaded', count(*) FROM links
UNION ALL SELECT 'genome_tags', 'loaded', count(*) FROM genome_tags
UNION ALL SELECT 'genome_scores', 'loaded', count(*) FROM genome_scores
"""
