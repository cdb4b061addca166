"""Streaming jobs: results after a stop and restart equal the batch answers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from starlog.operators import seams
from starlog.sources.parts import PartedTable
from starlog.sources.tables import read_table
from starlog.streaming import jobs

from tests.conftest import scale_dir
from tests.helpers import epoch, sorted_rows


def _rows(df):
    return sorted_rows(df)


def _landing(spark):
    """Odd ratings cut into three arrival-ordered files; a callable lands each."""
    ratings = read_table(spark, scale_dir("odd"), "ratings")
    t = F.unix_micros("received_at")
    cuts = ratings.agg(F.percentile_approx(t, [1 / 3, 2 / 3], 1000)).first()[0]
    part = F.when(t <= cuts[0], 0).when(t <= cuts[1], 1).otherwise(2)
    sliced = ratings.withColumn("_p", part)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")

    def land(i):
        sliced.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(landing)

    return ratings, root, landing, land


def _run_twice(spark, start):
    ratings, root, landing, land = _landing(spark)
    target, checkpoint = os.path.join(root, "out"), os.path.join(root, "cp")
    land(0)
    land(1)
    start(spark, landing, target, checkpoint)
    land(2)
    start(spark, landing, target, checkpoint)
    start(spark, landing, target, checkpoint)
    return ratings, target


def test_ingest_stream_drops_exact_repeats_only(spark):
    ratings, target = _run_twice(spark, jobs.ingest_stream)
    got = jobs.read_ingested(spark, target)
    want = ratings.distinct().select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_epoch").alias("rated_at"), "received_at"
    )
    assert _rows(got) == _rows(want)


def test_title_stats_take_few_files_however_many_shuffle_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    early, late = "2000-01-01 00:00:00", "2010-01-11 00:00:00"
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        for rows in ([(1, 10, 4.0, late), (1, 11, None, early)], [(2, 10, 3.0, early), (2, 12, 1.0, early)]):
            _land_rows(spark, landing, rows)
            jobs.movie_stats_stream(spark, landing, target, checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stats = jobs.read_movie_stats(spark, target).drop("last_rated_at").orderBy("movie_id").collect()
    assert [tuple(r) for r in stats] == [(10, 2, 2, 7.0, 3.5), (11, 1, 0, None, None), (12, 1, 1, 1.0, 1.0)]
    files = [name for _, _, names in os.walk(root) for name in names if not name.endswith(".crc")]
    assert len(files) < 64


def test_daily_volume_stream(spark):
    ratings, target = _run_twice(spark, jobs.daily_volume_stream)
    got = jobs.read_daily_volume(spark, target)
    late = (F.unix_micros("received_at") - F.col("rated_epoch") * 1_000_000) > 86400 * 1_000_000
    want = ratings.groupBy(F.timestamp_seconds(F.floor(F.col("rated_epoch") / 86400) * 86400).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("user_id").alias("raters"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    assert _rows(got) == _rows(want)


def test_daily_volume_reads_each_batch_once(spark, monkeypatch):
    """Rows without a rater or a time count like others, also across batches."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    read, stream = spark.sparkContext.accumulator(0), jobs.rating_stream

    def count(epoch):
        read.add(1)
        return epoch

    counted = F.udf(count, "long").asNondeterministic()
    monkeypatch.setattr(jobs, "rating_stream", lambda *a: stream(*a).withColumn("rated_epoch", counted("rated_epoch")))
    for rows in ([(1, 5), (1, 5), (None, 5), (2, None), (3, 90_000)], [(2, 5), (None, 5), (None, None)]):
        ratings = spark.createDataFrame(rows, "user_id long, rated_epoch long")
        ratings.coalesce(1).write.mode("append").parquet(landing)
        jobs.daily_volume_stream(spark, landing, target, checkpoint)
    volume = jobs.read_daily_volume(spark, target).select(F.unix_seconds("day"), "n", "raters", "late_rows")
    assert _rows(volume) == [(None, 2, 1, 0), (0, 5, 2, 0), (86_400, 1, 1, 0)]
    assert read.value == 8


def test_burst_alerts_stream(spark):
    ratings, target = _run_twice(spark, jobs.burst_alerts_stream)
    assert _rows(jobs.read_burst_alerts(spark, target)) == _rows(seams.timestamp_bursts(ratings, 3))
    first = jobs.read_first_alerts(spark, target)
    assert first.count() == first.select("user_id", "rated_at").distinct().count()
    assert first.count() == seams.timestamp_bursts(ratings, 3).count()


def _land_rows(spark, landing, rows):
    from tests.helpers import ratings_df

    ratings_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_late_rows_always_count_in_burst_alerts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    early, late = "2000-01-01 00:00:00", "2010-01-11 00:00:00"
    for rows in ([(1, 10, 4.0, early), (1, 11, 4.0, early), (9, 10, 3.0, late)], [(1, 12, 4.0, early)]):
        _land_rows(spark, landing, rows)
        jobs.burst_alerts_stream(spark, landing, target, checkpoint)
    assert [(r["user_id"], r["n"]) for r in jobs.read_burst_alerts(spark, target).collect()] == [(1, 3)]


def test_burst_counts_take_one_shuffle_and_no_join(spark, monkeypatch):
    """Rows without a rater or a time count like others, also across batches."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    plans, add = [], PartedTable.add

    def planned(table, changes, *args, **options):
        plans.append(changes._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0])
        return add(table, changes, *args, **options)

    monkeypatch.setattr(PartedTable, "add", planned)
    batches = [[(None, 5), (None, 5), (1, None), (2, 5), (2, 5), (2, 5)], [(None, 5), (1, None), (1, None), (3, 5)]]
    for rows in batches:
        ratings = spark.createDataFrame(rows, "user_id long, rated_epoch long")
        ratings.coalesce(1).write.mode("append").parquet(landing)
        jobs.burst_alerts_stream(spark, landing, target, checkpoint)
    assert _rows(jobs.read_burst_alerts(spark, target).select("user_id", "n")) == [(None, 3), (1, 3), (2, 3)]
    first = jobs.read_first_alerts(spark, target).select("user_id", "n", "batch_id")
    assert _rows(first) == [(None, 3, 1), (1, 3, 1), (2, 3, 0)]
    assert [(plan.count("Exchange hashpartitioning"), "Join" in plan) for plan in plans] == [(1, False)] * 2


def test_a_small_batch_writes_only_its_own_rows(spark):
    """One late row after a month of ratings: nothing already stored is written again."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    starts = {"ingest": jobs.ingest_stream, "volume": jobs.daily_volume_stream, "bursts": jobs.burst_alerts_stream}
    month = [(user, 10, 4.0, f"2000-01-{day:02d} 00:00:00") for user in range(5) for day in range(1, 31)]
    for rows in (month, [(1, 11, 3.0, "2000-01-07 00:00:00", "2000-01-30 00:00:00")]):
        _land_rows(spark, landing, rows)
        for name, start in starts.items():
            start(spark, landing, os.path.join(root, name), os.path.join(root, name + "-cp"))
    for table, folder in (("ingest", "batch="), ("volume/pairs", "version-"), ("bursts/counts", "version-")):
        versions = [spark.read.parquet(os.path.join(root, table, f"{folder}{v:012d}")).count() for v in (0, 1)]
        assert versions == [150, 1], table
    seventh = jobs.read_daily_volume(spark, os.path.join(root, "volume")).where("n > 5").collect()
    assert [(r["n"], r["raters"], r["late_rows"]) for r in seventh] == [(6, 5, 1)]


def test_ingest_opens_only_batches_of_the_same_time(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    january, june = (1, 10, 4.0, "2000-01-05 00:00:00"), (1, 10, 4.0, "2000-06-05 00:00:00")
    for rows in ([january], [june], [january, (2, 10, 4.0, "2000-01-05 00:00:00")]):
        _land_rows(spark, landing, rows)
        jobs.ingest_stream(spark, landing, target, checkpoint)
    assert jobs.read_ingested(spark, target).count() == 3
    june_micros = epoch("2000-06-05 00:00:00") * 1_000_000
    opened = jobs._overlapping(spark, target, 3, june_micros, june_micros)
    assert [r["batch"] for r in opened.select("batch").distinct().collect()] == [1]


def test_ingest_keeps_every_distinct_row_of_overlapping_files(spark):
    """Files whose arrival times overlap, taken one at a time with stops in between."""
    ratings = read_table(spark, scale_dir("odd"), "ratings")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    for part in ratings.randomSplit([1.0, 1.0], seed=3):
        part.repartition(3).write.mode("append").parquet(landing)
        jobs.ingest_stream(spark, landing, target, checkpoint)
    typed = ratings.select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_epoch").alias("rated_at"), "received_at"
    )
    assert _rows(jobs.read_ingested(spark, target)) == _rows(typed.distinct())


def test_files_without_rows_do_not_stop_a_stream(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    _land_rows(spark, landing, [])
    for name, start, read in (
        ("volume", jobs.daily_volume_stream, jobs.read_daily_volume),
        ("ingest", jobs.ingest_stream, jobs.read_ingested),
    ):
        target, checkpoint = os.path.join(root, name), os.path.join(root, name + "-cp")
        start(spark, landing, target, checkpoint)
        assert read(spark, target).count() == 0
    _land_rows(spark, landing, [(1, 10, 4.0, "2000-01-01 00:00:00")])
    jobs.daily_volume_stream(spark, landing, os.path.join(root, "volume"), os.path.join(root, "volume-cp"))
    assert jobs.read_daily_volume(spark, os.path.join(root, "volume")).count() == 1
