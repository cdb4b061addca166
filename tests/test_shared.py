"""Audit steps answered from the shared log counts equal the log-scanning jobs."""

from __future__ import annotations

import math
import tempfile

import pytest

from starlog.plans import jobs
from starlog.plans.shared import SHARED_STEPS, LogFacts
from starlog.sources.tables import Tables
from tests.conftest import scale_dir
from tests.helpers import sorted_rows


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _same(got, want) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shared(request, spark):
    root = scale_dir(request.param)
    tables = Tables(spark, root)
    facts = LogFacts(spark, tables.ratings, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return root, tables, facts


@pytest.mark.parametrize("name", sorted(SHARED_STEPS))
def test_shared_step_matches_job(spark, shared, name):
    root, tables, facts = shared
    got = SHARED_STEPS[name](tables, facts)
    want = getattr(jobs, name)(spark, root)
    assert got.columns == want.columns
    assert _same(sorted_rows(got), sorted_rows(want))


def test_facts_are_written_once(spark, shared):
    _, tables, facts = shared
    first = facts["value_month"]
    again = LogFacts(spark, tables.ratings, facts.root)["value_month"]
    assert sorted_rows(again) == sorted_rows(first)
    assert again.agg({"n": "sum"}).first()[0] == tables.ratings.count()


@pytest.mark.parametrize("name", sorted(SHARED_STEPS))
def test_shared_step_does_not_read_the_log(spark, shared, name):
    _, tables, facts = shared
    files = SHARED_STEPS[name](tables, facts).inputFiles()
    assert files and not any("ratings.parquet" in f for f in files)


def test_log_profile_from_counts_on_an_empty_log(spark):
    from starlog.operators import seams, sweeps
    from starlog.plans.shared import FACT_BUILDERS
    from tests.helpers import ratings_df

    empty = ratings_df(spark, [(1, 1, 4.0, "2005-01-01 00:00:00")]).limit(0)
    titles = FACT_BUILDERS["title_era"](empty)
    got = sweeps.log_profile_from_counts(
        FACT_BUILDERS["value_month"](empty), FACT_BUILDERS["users"](empty), titles, seams.day_spans(empty)
    )
    assert sorted_rows(got) == sorted_rows(sweeps.log_profile(empty)) == [(0, 0, 0, None, None, None, None)]


@pytest.mark.parametrize("era_name", ["imported", "native", "half_star"])
def test_era_profile_from_counts_for_each_era(spark, shared, era_name):
    from starlog.functions.eras import DEFAULT_ERAS
    from starlog.operators import seams

    _, tables, facts = shared
    era = next(e for e in DEFAULT_ERAS if e.name == era_name)
    got = seams.era_profile(tables.ratings, era, counts=facts["value_month"], spans=facts["users"])
    assert sorted_rows(got) == sorted_rows(seams.era_profile(tables.ratings, era))


@pytest.mark.parametrize(
    "bounds", [("1997-08-01", "1997-09-01"), ("1997-08-01 12:00:00", "1999-03-04 05:06:07")]
)
def test_seam_edges_from_days_matches_the_log(spark, shared, bounds):
    from starlog.operators import seams

    _, tables, facts = shared
    got = seams.seam_edges(tables.ratings, *bounds, days=facts["days"])
    assert sorted_rows(got) == sorted_rows(seams.seam_edges(tables.ratings, *bounds))
