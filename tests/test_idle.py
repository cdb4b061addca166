"""Idle titles, worked out by hand."""

from __future__ import annotations

from starlog.operators.idle import catalog_dead_weight
from tests.helpers import movies_df, ratings_df, tags_df


def test_idle_titles_and_their_weight(spark):
    movies = movies_df(spark, [(i, f"T{i}", "X") for i in range(1, 6)])
    ratings = ratings_df(
        spark,
        [(1, 1, 3.0, "2005-01-11 00:00:00"), (2, 1, None, "2005-01-01 00:00:00")]
        + [(1, 2, 3.0, "2005-01-01 00:00:01"), (1, 99, 3.0, "2005-01-11 12:00:00")]
        + [(1, 4, 3.0, "2005-01-01 00:00:00")],
    )
    tags = tags_df(spark, [(1, 3, "x", "2005-01-02 00:00:00"), (1, 2, None, "2005-01-01 00:00:00")])
    got = {
        r["movie_id"]: (r["n_ratings"], r["n_tags"], r["idle_days"], r["title_pct"], r["rating_pct"])
        for r in catalog_dead_weight(movies, ratings, tags).collect()
    }
    assert got == {
        1: (2, 0, 0, 100.0, 100.0),
        2: (1, 1, 10, 60.0, 50.0),
        3: (0, 1, 9, 80.0, 50.0),
        4: (1, 0, 10, 60.0, 50.0),
        5: (0, 0, None, 20.0, 0.0),
    }


def test_unrated_catalog_has_no_rating_share(spark):
    movies = movies_df(spark, [(1, "T", "X")])
    (row,) = catalog_dead_weight(movies, ratings_df(spark, []), tags_df(spark, [])).collect()
    assert (row["last_active_at"], row["idle_days"], row["title_pct"], row["rating_pct"]) == (None, None, 100.0, None)
