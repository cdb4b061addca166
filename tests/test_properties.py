"""Properties over generated logs: sizes, grains and independence from partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlog.operators import  seams
from starlog.sources.schemas import RAW_SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ratings_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.integers(1, 8),
        st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0, 3.25, -1.0])),
        st.integers(800_000_000, 1_100_000_000),
    ),
    max_size=40,
)


def _ratings(spark, rows):
    import datetime as dt

    recv = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(u, m, r, e, recv) for u, m, r, e in rows], RAW_SCHEMAS["ratings"])


def _catalog(spark, ids):
    movies = spark.createDataFrame([(i, f"T{i % 3}", "A|B" if i % 2 else "B") for i in ids], RAW_SCHEMAS["movies"])
    links = spark.createDataFrame([(i, f"{i % 4:07d}", i) for i in ids if i % 5], RAW_SCHEMAS["links"])
    return movies, links


@SETTINGS
@given(rows=ratings_rows)
def test_gaps_match_a_sorted_scan(spark, rows):
    ratings = _ratings(spark, rows)
    times = sorted({e for _, _, _, e in rows})
    want = sorted(b - a for a, b in zip(times, times[1:]))
    got = sorted(r["gap_seconds"] for r in seams.consecutive_gaps(ratings, 0).collect())
    assert got == want
