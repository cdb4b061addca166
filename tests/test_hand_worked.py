"""Small tables whose answers were worked out by hand.

Three titles are rated: 1 by two users with 5 and 5; 2 by four with 4, 3, 2 and no value;
3 by one with 5. Title 4 has nothing. Titles 1 and 3 carry the same text and film id.
"""

from __future__ import annotations

import pytest

from starlog.operators import  rankings, seams
from starlog.plans.shared import value_month_counts
from tests.helpers import genome_df, links_df, movies_df, ratings_df, sorted_rows, tags_df

T = "2005-01-01 00:00:00"


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "movies": movies_df(
            spark, [(1, "A (2000)", "X|Y"), (2, "B (2000)", "X"), (3, "A (2000)", "Y"), (4, "C (2001)", "Y")]
        ),
        "links": links_df(spark, [(1, "0000001", 1), (2, "0000002", 2), (3, "0000001", None)]),
        "ratings": ratings_df(
            spark,
            [(1, 1, 5.0, T), (2, 1, 5.0, T), (1, 3, 5.0, T)]
            + [(1, 2, 4.0, T), (2, 2, 3.0, T), (3, 2, 2.0, T), (4, 2, None, T)],
        ),
        "tags": tags_df(spark, [(1, 2, "slow", T), (2, 2, "slow", T)]),
        "genome_scores": genome_df(spark, [(1, 1, 0.5), (1, 2, 0.25)]),
    }


def test_most_rated(tables):
    assert [tuple(r) for r in rankings.most_rated(**tables, k=2).collect()] == [
        (2, "B (2000)", "X", "0000002", 4, 3.0, 2, 0),
        (1, "A (2000)", "X|Y", "0000001", 2, 5.0, 0, 2),
    ]


def test_era_profile_writes_values_in_full(spark):
    old, new = "1996-05-01 00:00:00", "1999-01-01 00:00:00"
    rows = [(1, 1, 3.25, old), (2, 1, 3.0, old), (2, 2, 3.0, old), (3, 1, None, old), (3, 2, 4.5, new)]
    ratings = ratings_df(spark, rows)
    assert sorted_rows(seams.era_profile(ratings)) == [(4, 3, "3.0,3.25")]
    shared = seams.era_profile(ratings, counts=value_month_counts(ratings), spans=seams.user_spans(ratings))
    assert sorted_rows(shared) == [(4, 3, "3.0,3.25")]
    assert sorted_rows(seams.era_profile(ratings.where("rated_epoch < 0"))) == [(0, 0, None)]
