"""Hand-worked cases for the traps in grain, rounding, ties, twins and empty logs."""

from __future__ import annotations

from starlog.operators import seams, sweeps
from starlog.sources.schemas import RAW_SCHEMAS

from tests.helpers import  ratings_df

T = "2005-01-01 00:00:00"


def test_empty_log(spark):
    empty = ratings_df(spark, [])
    edges = seams.seam_edges(empty).first()
    assert (edges["last_before"], edges["first_after"]) == (None, None)
    assert seams.first_off_grid(empty).first()[0] is None
    share = sweeps.band_share(empty).first()
    assert (share["n_in_band"], share["pct"], share["mode_rating"]) == (0, None, None)
    cut = seams.cutover_shift(empty).first()
    assert (cut["n_before"], cut["n_after"], cut["distance"]) == (0, 0, None)
    assert seams.era_profile(empty).first()["rating_values"] is None
    assert seams.cohort_end_share(empty).first()["pct"] is None


def test_spanning_cohort_and_last_day(spark):
    rows = [
        (1, 1, 3.0, "1997-01-01 00:00:00"), (1, 2, 3.0, "1998-06-04 10:00:00"),
        (2, 1, 3.0, "1997-02-01 00:00:00"), (2, 2, 3.0, "1998-06-04 23:59:59"),
        (3, 1, 3.0, "1997-03-01 00:00:00"), (3, 2, 3.0, "1999-01-01 00:00:00"),
        (4, 1, 3.0, "1997-03-01 00:00:00"), (4, 2, 3.0, "1997-08-31 23:59:59"),
    ]
    ratings = ratings_df(spark, rows)
    assert seams.spanning_users(ratings).first()[0] == 3
    share = seams.cohort_end_share(ratings).first()
    assert (share["cohort_users"], share["ended_in_window"], share["pct"]) == (3, 2, 66.7)
    days = [(str(r["last_day"])[:10], r["users"]) for r in seams.cohort_last_day(ratings).collect()]
    assert days == [("1998-06-04", 2), ("1999-01-01", 1)]


def test_time_gaps_cross_and_within_days(spark):
    times = ["2000-01-01 00:00:00", "2000-01-01 10:00:00", "2000-03-01 00:00:00", "2000-03-01 00:00:00", "2000-03-02 12:00:00"]
    ratings = ratings_df(spark, [(1, 1, 3.0, t) for t in times])
    gaps = sorted((r["gap_seconds"]) for r in seams.consecutive_gaps(ratings, 0).collect())
    assert gaps == [36000, 129600, 60 * 86400 - 36000]
    big = seams.time_gaps(ratings, 30).collect()
    assert [r["gap_seconds"] for r in big] == [60 * 86400 - 36000]


def test_missing_months_and_walls(spark):
    times = ["2000-01-05 00:00:00"] * 10 + ["2000-03-05 00:00:00"] + ["2000-04-01 00:00:00"] * 5
    ratings = ratings_df(spark, [(i, 1, 3.0, t) for i, t in enumerate(times)])
    assert [str(r[0])[:10] for r in seams.missing_periods(ratings).collect()] == ["2000-02-01"]
    walls = [(str(r["period"])[:10], r["ratio"]) for r in seams.volume_walls(ratings, 5).collect()]
    assert sorted(walls) == [("2000-03-01", 0.1), ("2000-04-01", 5.0)]


def test_rerating_drift_first_last_ties_and_gaps(spark):
    ratings = ratings_df(
        spark,
        [
            # back to the first value: change 0, 40 days apart
            (1, 1, 3.0, "2005-01-01 00:00:00"),
            (1, 1, 4.0, "2005-01-05 00:00:00"),
            (1, 1, 3.0, "2005-02-10 00:00:00"),
            # two values at one instant: the lower is first
            (2, 1, 5.0, "2005-01-01 00:00:00"),
            (2, 1, 2.0, "2005-01-01 00:00:00"),
            # the same value twice is no change of mind
            (3, 1, 4.0, "2005-01-01 00:00:00"),
            (3, 1, 4.0, "2006-01-01 00:00:00"),
            # NULL values and times are left out; the rest spans the eras
            (4, 2, 1.0, "1996-01-01 00:00:00"),
            (4, 2, None, "2004-01-01 00:00:00"),
            (4, 2, 4.5, "2004-01-01 00:00:00"),
            (5, 2, 2.0, "2005-01-01 00:00:00"),
        ],
    ).unionByName(
        spark.createDataFrame([(5, 2, 5.0, None, None)], RAW_SCHEMAS["ratings"])
    )
    got = sorted(tuple(r) for r in seams.rerating_drift(ratings).collect())
    assert got == [
        ("half_star", 0.0, "d: 30-364 days", 1),
        ("half_star", 3.0, "a: under 1 day", 1),
        ("imported", 3.5, "e: 365+ days", 1),
    ]
