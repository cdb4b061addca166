"""Streaming jobs: typed ingest, per-title statistics, daily volume, burst alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.calendar import period_start_epoch, to_ts
from starlog.sources import versions
from starlog.sources.parts import PartedTable
from starlog.sources.store import table_sink
from starlog.streaming.source import rating_stream, run_to_end

_INGESTED = (
    "user_id long, movie_id long, rating double, rated_at timestamp, received_at timestamp, "
    "batch long"
)
_SPANS = "batch long, first long, last long, undated boolean"
_PAIRS = "day long, user_id long, n long, late long"
_BURSTS = "user_id long, rated_epoch long, n long, alert_n long, alert_batch long"
_FIRST_ALERTS = "user_id long, rated_epoch long, alert_n long, batch long"


def _matching(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``rows`` whose keys occur in ``others`` (``left_semi``) or don't (``left_anti``);
    nulls count as equal."""
    mine, theirs = rows.alias("mine"), others.select(*keys).alias("theirs")
    return mine.join(theirs, [F.col(f"mine.{k}").eqNullSafe(F.col(f"theirs.{k}")) for k in keys], how)


# Typed ingest without exact repeats


def ingest_stream(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int = 1
):
    """Append each distinct rating row, typed, to a Parquet table at ``target``.

    Exact repeats share their arrival time, so a repeat of a stored row can only be
    among rows that arrived in the time a micro-batch spans. Each batch has its own
    folder, and beside them stands which time it spans: a new batch opens only the
    folders whose time overlaps its own, however late or out of order its files land.
    No state is kept between batches, and a replayed batch rewrites its own folder.
    """
    root = target.rstrip("/")
    arrived = F.col("received_at")
    micros = F.unix_micros(arrived)

    def store_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "user_id", "movie_id", "rating", to_ts("rated_epoch").alias("rated_at"), "received_at"
        ).distinct()
        first, last, undated = batch.agg(F.min(micros), F.max(micros), F.bool_or(arrived.isNull())).first()
        if batch_id > 0:
            edges = F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))
            stored = _overlapping(spark, root, batch_id, first, last).where(
                arrived.between(*edges) | arrived.isNull()
            )
            rows = _matching(rows, stored, rows.columns, "left_anti")
        table_sink(rows, f"{root}/batch={batch_id:012d}")
        span = spark.createDataFrame([(batch_id, first, last, undated)], _SPANS)
        table_sink(span.coalesce(1), f"{root}/_spans/{batch_id:012d}")

    writer = rating_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(store_new)
    return run_to_end(writer, checkpoint)


def _overlapping(spark: SparkSession, root: str, batch_id: int, first: int | None, last: int | None) -> DataFrame:
    """Rows of the earlier batches that may hold arrivals from ``first`` to ``last`` or without a time."""
    spans = spark.read.schema(_SPANS).option("recursiveFileLookup", "true").parquet(f"{root}/_spans")
    overlaps = (F.col("first") <= F.lit(last)) & (F.col("last") >= F.lit(first))
    found = spans.where(F.col("batch") < batch_id).where(overlaps | F.col("undated")).select("batch").collect()
    if not found:
        return spark.createDataFrame([], _INGESTED)
    folders = [f"{root}/batch={row['batch']:012d}" for row in found]
    return spark.read.schema(_INGESTED).option("basePath", root).parquet(*folders)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_INGESTED).parquet(target).drop("batch")


# Per-title statistics


def movie_stats_stream(
    spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger: int = 1
):
    """Keep per-title counts, sums and the latest event time up to date.

    The stored table is the only state, and it grows with the catalog, not the log:
    each micro-batch adds its rows to the totals of the version before it and stores
    them as a new version. A replayed batch rebuilds the same version from the same
    predecessor.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(
            "movie_id",
            F.lit(1).cast("long").alias("n_ratings"),
            F.col("rating").isNotNull().cast("long").alias("n_valued"),
            F.col("rating").alias("sum_rating"),
            F.col("rated_epoch").alias("last_epoch"),
        )
        last = versions.latest_version(spark, target, below=batch_id)
        if last is not None:
            counts = versions.read_version(spark, target, last).unionByName(counts)
        totals = counts.groupBy("movie_id").agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("n_valued").alias("n_valued"),
            F.sum("sum_rating").alias("sum_rating"),
            F.max("last_epoch").alias("last_epoch"),
        )
        versions.write_version(spark, target, totals, batch_id)

    stream = rating_stream(spark, landing, max_files_per_trigger)
    return run_to_end(stream.writeStream.foreachBatch(merge), checkpoint)


def read_movie_stats(spark: SparkSession, target: str) -> DataFrame:
    """movie_id, n_ratings, n_valued, sum_rating, avg_rating (unrounded), last_rated_at."""
    stored = versions.read_latest(spark, target)
    return stored.select(
        "movie_id",
        "n_ratings",
        "n_valued",
        F.when(F.col("n_valued") > 0, F.col("sum_rating")).alias("sum_rating"),
        F.try_divide(F.col("sum_rating"), F.col("n_valued").cast("double")).alias("avg_rating"),
        to_ts("last_epoch").alias("last_rated_at"),
    )


# Daily volume by event time


def daily_volume_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    late_after_seconds: int = 86400,
    max_files_per_trigger: int = 1,
):
    """Maintain rows, distinct raters and late rows per UTC day of the event.

    Counts per (day, user) are stored by month of the event. Each micro-batch adds
    its own counts without rewriting those of its months, and the days it touches
    replace their old rows in a new version of the day table. Late rows land in their
    own day, however late they arrive.
    """
    pairs = PartedTable(spark, f"{target.rstrip('/')}/pairs", _PAIRS)
    days_root = f"{target.rstrip('/')}/days"
    month = period_start_epoch("day", "month")
    delay = F.unix_micros("received_at") - F.col("rated_epoch") * F.lit(1_000_000)
    late = delay > F.lit(late_after_seconds * 1_000_000)

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "user_id").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = pairs.add(batch, month, None, add_up, batch_id)
        # As few as the calendar has, the days are listed once for all that follows.
        days = spark.createDataFrame(added.select("day").distinct().collect(), "day long")
        stored = pairs.read(pairs.parts_of(days, month))
        volume = add_up(_matching(stored, F.broadcast(days), ["day"], "left_semi")).groupBy("day").agg(
            F.sum("n").alias("n"), F.count("user_id").alias("raters"), F.sum("late").alias("late_rows")
        )
        last = versions.latest_version(spark, days_root, below=batch_id)
        if last is not None:
            before = versions.read_version(spark, days_root, last)
            volume = _matching(before, F.broadcast(days), ["day"], "left_anti").unionByName(volume)
        versions.write_version(spark, days_root, volume, batch_id)

    counts = rating_stream(spark, landing, max_files_per_trigger).select(
        period_start_epoch("rated_epoch", "day").alias("day"),
        "user_id",
        F.lit(1).cast("long").alias("n"),
        F.coalesce(late.cast("long"), F.lit(0)).alias("late"),
    )
    return run_to_end(counts.writeStream.foreachBatch(merge), checkpoint)


def read_daily_volume(spark: SparkSession, target: str) -> DataFrame:
    """day, n, raters, late_rows."""
    stored = versions.read_latest(spark, f"{target.rstrip('/')}/days")
    return stored.select(to_ts("day").alias("day"), "n", "raters", "late_rows")


# Burst alerts


def burst_alerts_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    min_n: int = 3,
    max_files_per_trigger: int = 1,
):
    """Flag (user, second) keys once they reach ``min_n`` rows.

    Counts per key are stored by month of the event, and each micro-batch adds its
    own without rewriting those of its months, so late rows count however late they
    arrive and no state stays in memory. Keys that reach ``min_n`` in a batch are
    written to an alert log, one folder per batch, which a replay rewrites.
    """
    counts = _burst_counts(spark, target)
    keys = ["user_id", "rated_epoch"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        month = period_start_epoch("rated_epoch", "month")
        months = counts.parts_of(batch, month)
        before = counts.read(months, below=batch_id)
        seen = before.select(*keys, "n", "alert_batch", F.lit(0).alias("added")).unionByName(
            batch.select(*keys, F.lit(1).alias("n"), F.lit(None).alias("alert_batch"), F.lit(1).alias("added"))
        )
        # One grouping finds both the keys of the batch and what is stored of them.
        totals = seen.groupBy(*keys).agg(
            F.sum("added").alias("added"), F.sum("n").alias("total"), F.max("alert_batch").alias("alerted")
        ).where(F.col("added") > 0)
        first = F.col("alerted").isNull() & (F.col("total") >= min_n)
        changes = totals.select(
            *keys,
            F.col("added").alias("n"),
            F.when(first, F.col("total")).alias("alert_n"),
            F.when(first, F.lit(batch_id).cast("long")).alias("alert_batch"),
        )
        written = counts.add(changes, month, months, _add_up_bursts, batch_id, combined=True)
        alerts = written.where(F.col("alert_batch") == batch_id).select(*keys, "alert_n")
        table_sink(alerts, f"{target.rstrip('/')}/first_alerts/batch={batch_id:012d}")

    stream = rating_stream(spark, landing, max_files_per_trigger).select(*keys)
    return run_to_end(stream.writeStream.foreachBatch(merge), checkpoint)


def _add_up_bursts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "rated_epoch").agg(
        F.sum("n").alias("n"), F.max("alert_n").alias("alert_n"), F.max("alert_batch").alias("alert_batch")
    )


def _burst_counts(spark: SparkSession, target: str) -> PartedTable:
    return PartedTable(spark, f"{target.rstrip('/')}/counts", _BURSTS)


def read_burst_alerts(spark: SparkSession, target: str) -> DataFrame:
    """user_id, rated_at, n: the current count of every alerted key."""
    alerted = _add_up_bursts(_burst_counts(spark, target).read()).where(F.col("alert_batch").isNotNull())
    return alerted.select("user_id", to_ts("rated_epoch").alias("rated_at"), "n")


def read_first_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every alert as first raised: user_id, rated_at, n at that time, batch_id."""
    stored = spark.read.schema(_FIRST_ALERTS).parquet(f"{target.rstrip('/')}/first_alerts")
    return stored.select(
        "user_id",
        to_ts("rated_epoch").alias("rated_at"),
        F.col("alert_n").alias("n"),
        F.col("batch").alias("batch_id"),
    )
