"""The released dataset and the common ruler, worked out by hand."""

from __future__ import annotations

import pytest

from starlog.operators.fairness import common_ruler, on_common_ruler
from starlog.plans import jobs
from starlog.plans.release import broken_promises, build_release, read_release
from starlog.session import run_folder
from starlog.sources.tables import read_table
from tests.conftest import scale_dir
from tests.helpers import genome_df, links_df, movies_df, ratings_df, sorted_rows, tags_df

OLD, NEW = "1997-01-01 00:00:00", "2005-01-01 00:00:00"


class _Source(dict):
    __getattr__ = dict.__getitem__


@pytest.fixture(scope="module")
def source(spark):
    """Titles 1 and 5 are one film; rater 2 has too few films; title 4 has neither rating nor tag."""
    return _Source(
        movies=movies_df(spark, [(i, f"T{i}", "X") for i in (1, 2, 3, 4, 5)]),
        links=links_df(spark, [(1, "01", 1), (5, "01", 1), (2, "02", 2), (4, "04", 4)]),
        ratings=ratings_df(
            spark,
            [(1, 1, 2.0, OLD), (1, 5, 4.0, NEW), (1, 2, 3.0, NEW), (1, 2, 3.0, NEW)]
            + [(1, 3, 3.25, NEW), (1, 9, 5.0, NEW), (2, 1, 5.0, NEW), (2, 5, 5.0, NEW)],
        ),
        tags=tags_df(
            spark,
            [(1, 5, "slow", NEW), (1, 1, "slow", NEW), (1, 3, "x", NEW), (1, 3, " \t", NEW), (1, 3, None, NEW)]
            + [(2, 1, "y", NEW), (1, 9, "z", NEW)],
        ),
        genome_scores=genome_df(spark, [(5, 1, 0.5), (1, 2, 0.25), (5, 2, 0.75), (4, 1, 0.1)]),
        genome_tags=spark.createDataFrame([(1, "a"), (2, "b")], "tag_id long, tag string"),
    )


def test_release_keeps_its_promises(spark, source):
    target = run_folder(spark, "release-test")
    report = build_release(spark, source, target, min_films=2)
    assert {r["table_name"]: tuple(r)[1:] for r in report.collect()} == {
        "ratings": (8, 2, 1, 2),
        "tags": (7, 2, 1, 2),
        "movies": (5, 3, None, 3),
        "links": (4, 2, None, 2),
        "genome_scores": (4, 2, None, 1),
        "genome_tags": (2, 2, None, None),
    }
    released = read_release(spark, target)
    assert sorted_rows(released["ratings"].select("user_id", "movie_id", "rating")) == [(1, 1, 4.0), (1, 2, 3.0)]
    assert sorted_rows(released["tags"].select("movie_id", "tag")) == [(1, "slow"), (3, "x")]
    assert sorted_rows(released["genome_scores"]) == [(1, 1, 0.5), (1, 2, 0.25)]


def test_nothing_is_released_unless_all_promises_hold(spark, source):
    assert "a rater rated a film twice" in broken_promises(source, 1)
    with pytest.raises(ValueError, match="no release"):
        read_release(spark, run_folder(spark, "none"))


def test_odd_exports_can_be_released(spark):
    rows = {r["table_name"]: r for r in jobs.release_build(spark, scale_dir("odd")).collect()}
    assert rows["ratings"]["n_in"] == read_table(spark, scale_dir("odd"), "ratings").count()
    assert 0 < rows["ratings"]["n_out"] < rows["ratings"]["n_in"]


def test_ruler_reads_between_the_half_stars(spark):
    """Title 1 was rated 2, 4, 4, 4 and is now rated 1.5, 2.5, 3.5, 4.5; title 2 bridges
    nothing, but its 5 is listed."""
    rows = [(u, 1, v, OLD) for u, v in enumerate((2.0, 4.0, 4.0, 4.0))]
    rows += [(u, 1, v, NEW) for u, v in enumerate((1.5, 2.5, 3.5, 4.5))] + [(1, 2, 5.0, OLD), (2, 2, None, NEW)]
    ratings = ratings_df(spark, rows)
    ruler = common_ruler(ratings, floor=4)
    assert sorted_rows(ruler) == [
        ("imported", 2.0, 1, 0.125, 1.5),
        ("imported", 4.0, 1, 0.625, 3.5),
        ("imported", 5.0, 1, 1.0, 4.5),
    ]
    assert common_ruler(ratings, floor=5).isEmpty()
    converted = on_common_ruler(ratings, ruler)
    assert sorted(r["half_star_value"] for r in converted.collect()) == [1.5, 1.5, 2.5, 3.5, 3.5, 3.5, 3.5, 4.5, 4.5]


def test_ruler_never_falls(spark):
    rows = sorted_rows(common_ruler(read_table(spark, scale_dir("sf0.1"), "ratings"), floor=50))
    assert rows
    for a, b in zip(rows, rows[1:], strict=False):
        assert a[0] != b[0] or a[4] <= b[4]
