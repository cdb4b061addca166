"""The analysis-ready log, worked out by hand and checked for its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlog.operators.ready_log import analysis_ready_log, film_map, row_outcomes
from starlog.plans.ready_log import build_ready_log
from starlog.session import run_folder
from tests.conftest import scale_dir
from tests.helpers import links_df, movies_df, ratings_df, sorted_rows

OLD, HOLE, NEW = "1997-01-01 00:00:00", "1997-08-15 00:00:00", "2005-01-01 00:00:00"


def test_current_ratings_per_film(spark):
    movies = movies_df(spark, [(1, "A", "X"), (2, "B", "X"), (5, "A again", "X"), (6, "No link", "X")])
    films = film_map(movies, links_df(spark, [(5, "01", 1), (1, "01", 1), (2, "02", 2), (0, "02", 3)]))
    assert sorted_rows(films) == [(1, 1), (2, 2), (5, 1), (6, 6)]
    log = ratings_df(
        spark,
        [(1, 1, 2.0, OLD), (1, 5, 4.0, NEW), (1, 5, 4.5, NEW), (1, 5, 4.5, NEW)]
        + [(2, 2, 3.0, NEW), (3, 2, 3.0, NEW), (4, 6, 1.0, NEW), (5, 6, 5.0, HOLE)]
        + [(6, 1, None, NEW), (6, 1, 0.25, NEW), (6, 9, 4.0, NEW)],
    )
    ready = analysis_ready_log(log, films)
    got = {(r["user_id"], r["film_id"]): (r["rating"], r["era"], r["era_position"]) for r in ready.collect()}
    era = got[1, 1][1]
    assert got == {
        (1, 1): (4.5, era, 0.875),
        (2, 2): (3.0, era, 0.5),
        (3, 2): (3.0, era, 0.5),
        (4, 6): (1.0, era, 0.125),
        (5, 6): (5.0, None, None),
    }
    assert sorted_rows(row_outcomes(log, films, ready)) == [
        ("invalid", 2), ("kept", 5), ("superseded", 3), ("unknown_title", 1)
    ]


def test_stored_log_keeps_its_laws(spark):
    target = run_folder(spark, "ready-log")
    log = build_ready_log(spark, scale_dir("odd"), target)
    assert log.count() == log.select("user_id", "film_id").distinct().count() > 0
    for row in log.where("era IS NOT NULL").groupBy("era").agg(F.avg("era_position")).collect():
        assert row[1] == pytest.approx(0.5)
    total = spark.read.parquet(f"{target}/outcomes").agg(F.sum("n")).first()[0]
    assert total == spark.read.parquet(f"{scale_dir('odd')}/ratings.parquet").count()
