"""Title and rater effects against a direct solution, and the forecasts built on them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlog.plans.effects import (
    _met_raters,
    _met_way,
    _rater_part,
    fit_effects,
    harshness,
    on_scale,
    title_quality,
)
from starlog.plans.forecast import current_ratings, latest_per_rater, mark_latest, next_rating_forecast
from starlog.session import run_folder
from starlog.sources.store import bucketed, read_stored, table_sink
from tests.helpers import ratings_df, sorted_rows

MINUTE = "2005-01-01 00:{:02d}:{:02d}"

# Rater 3 is harsh and rates the good titles; title 9 has one rating, and it repeats.
ROWS = [
    (1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 4.5), (2, 2, 2.5), (3, 1, 3.0), (3, 3, 2.0),
    (4, 9, 5.0), (4, 9, 5.0), (4, 1, None), (5, 2, 0.25),
]


def _log(spark, rows=ROWS):
    return ratings_df(spark, [(u, m, r, MINUTE.format(*divmod(i, 60))) for i, (u, m, r) in enumerate(rows)])


def _direct(rows, penalty=5):
    """The penalised least-squares effects by one dense system: mean, titles, raters."""
    used = [r for r in rows if r[2] in np.arange(1, 11) / 2]
    titles, raters = sorted({m for _, m, _ in used}), sorted({u for u, _, _ in used})
    design = np.zeros((len(used), len(titles) + len(raters)))
    for i, (u, m, _) in enumerate(used):
        design[i, titles.index(m)] = design[i, len(titles) + raters.index(u)] = 1
    values = np.array([r for _, _, r in used])
    system = design.T @ design + penalty * np.eye(design.shape[1])
    effects = np.linalg.solve(system, design.T @ (values - values.mean()))
    return values.mean(), dict(zip(titles, effects)), dict(zip(raters, effects[len(titles):]))


def test_effects_minimise_the_penalised_error(spark):
    fitted = fit_effects(on_scale(_log(spark)), run_folder(spark, "effects"))
    mean, titles, raters = _direct(ROWS)
    got = {r["movie_id"]: r for r in title_quality(fitted).collect()}
    assert {m: r["adjusted_avg"] for m, r in got.items()} == pytest.approx(
        {m: mean + t for m, t in titles.items()}, abs=1e-9
    )
    assert (got[9]["n_used"], got[9]["raw_avg"]) == (2, 5.0)
    assert {r["user_id"]: r["effect"] for r in fitted.raters.collect()} == pytest.approx(raters, abs=1e-9)


def test_a_step_shuffles_sums_per_title_only(spark):
    rows = [(u, m, 1, float(u + m)) for u in range(60) for m in range(40)]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, n long, excess double")
    ways = spark.range(40).selectExpr("id AS movie_id", "id / 10 AS way")

    def step(cells):
        moved = cells.join(ways.hint("broadcast"), "movie_id")
        return _met_raters(cells, _rater_part(moved, F.col("n") * F.col("way"), 5).hint("merge"))

    with bucketed(cells, run_folder(spark, "buckets"), "user_id", 4) as stored:
        result = step(stored)
        plan = result._jdf.queryExecution().executedPlan().toString()
        got = {r["movie_id"]: r["met"] for r in result.collect()}
    assert "hashpartitioning(movie_id" in plan and "hashpartitioning(user_id" not in plan
    assert got == pytest.approx({r["movie_id"]: r["met"] for r in step(cells).collect()})
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_harshness_separates_choice_from_judgement(spark):
    log = _log(spark, ROWS + [(3, 2, None)] * 50)
    (many, few) = sorted(
        harshness(fit_effects(on_scale(log), run_folder(spark, "effects")), log).collect(),
        key=lambda r: r["n_used"],
    )
    mean, titles, raters = _direct(ROWS)
    assert (many["bucket"], many["n_used"], many["avg_rating"]) == ("b: 50-199", 2, 2.5)
    assert many["titles_avg"] == pytest.approx(mean + (titles[1] + titles[3]) / 2)
    assert many["raters_avg"] == pytest.approx(mean + raters[3])
    assert (few["bucket"], few["n_used"]) == ("a: 20-49", 7)


def test_a_log_without_valid_ratings_has_no_effects(spark):
    log = _log(spark, [(1, 1, None), (1, 2, 7.0)])
    fitted = fit_effects(on_scale(log), run_folder(spark, "effects"))
    assert title_quality(fitted).isEmpty() and harshness(fitted, log).isEmpty()
    assert next_rating_forecast(log, run_folder(spark, "forecast")).isEmpty()


def test_the_latest_rating_is_held_back(spark):
    rows = [(1, 1, 2.0), (1, 2, 3.0), (1, 1, 4.0), (2, 1, 5.0), (2, 1, 4.5), (3, 2, 1.0), (3, 5, 2.0)]
    current = current_ratings(_log(spark, rows))
    assert sorted_rows(latest_per_rater(current)) == [(1, 1, 4.0), (3, 5, 2.0)]
    forecast = sorted_rows(next_rating_forecast(_log(spark, rows), run_folder(spark, "forecast")))
    changed = rows[:2] + [(1, 1, 0.5)] + rows[3:6] + [(3, 5, 5.0)]
    again = sorted_rows(next_rating_forecast(_log(spark, changed), run_folder(spark, "forecast")))
    assert [r[3] for r in forecast] == pytest.approx([r[3] for r in again])
    assert all(0.5 <= r[3] <= 5 for r in forecast)


def test_a_step_never_shuffles_the_log_whatever_the_catalog_size(spark):
    rows = [(u, m, 1 + (u + m) % 2, 0.0) for u in range(60) for m in range(40) if (u * m) % 3]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, n long, excess double")
    ways = spark.range(40).selectExpr("id AS movie_id", "id / 10 AS way")
    histories = cells.groupBy("user_id").agg(F.collect_list(F.struct("movie_id", "n")).alias("cells"))
    histories = read_stored(spark, table_sink(histories, run_folder(spark, "histories")))
    expected = _met_raters(cells, _rater_part(cells.join(ways, "movie_id"), F.col("n") * F.col("way"), 5))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        met = _met_way(histories, ways, 5)
        plan = met._jdf.queryExecution().executedPlan().toString()
        got = {r["movie_id"]: r["met"] for r in met.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("hashpartitioning") == 1 and "Coalesce" in plan
    assert got == pytest.approx({r["movie_id"]: r["met"] for r in expected.collect()})


def test_rows_are_reduced_in_their_buckets(spark):
    log = _log(spark).select("user_id", "movie_id")
    plans = []

    def count(rows):
        counted = rows.groupBy("user_id", "movie_id").count()
        plans.append(counted._jdf.queryExecution().executedPlan().toString())
        return counted

    with bucketed(log, run_folder(spark, "buckets"), "user_id", 3, count) as stored:
        assert sorted_rows(stored) == sorted_rows(log.groupBy("user_id", "movie_id").count())
    assert plans[0].count("hashpartitioning") == 1


def test_the_latest_ratings_are_found_where_the_log_was_dealt(spark):
    marked = mark_latest(current_ratings(_log(spark).repartition("user_id")))
    assert marked._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
