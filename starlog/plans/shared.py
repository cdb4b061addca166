"""Compact counts of the rating log, shared by the steps of one audit run.

The rating log is by far the largest export, yet most audit questions need it
only counted at a coarse grain: per rating value, month and era; per title and
era; per user; per day. Each of those tables is written once per run and is
orders of magnitude smaller than the log (values x months, titles x eras,
users, days). The steps in ``SHARED_STEPS`` roll up from them and give the same
answers as the jobs that scan the log.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.calendar import period_start_epoch
from starlog.functions.eras import era_of
from starlog.operators import analysis, contracts, rankings, seams, sweeps
from starlog.operators.dimension import ITEM
from starlog.operators.dimension import movie_dim as build_movie_dim
from starlog.operators.dimension import rated_titles
from starlog.sources import store
from starlog.sources.tables import Tables

EPOCH = "rated_epoch"


def value_month_counts(ratings: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """Rows per (rating value, UTC month, era): rating, rated_epoch (the month
    start), era, n. NULL values, times and eras are groups of their own."""
    return ratings.groupBy(
        "rating",
        period_start_epoch(epoch, "month").alias(epoch),
        era_of(epoch).alias("era"),
    ).agg(F.count(F.lit(1)).alias("n"))


# The shared tables, each built from the rating log alone.
FACT_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "value_month": value_month_counts,
    "title_era": analysis.title_era_facts,
    "users": analysis.user_facts,
    "days": seams.day_spans,
}


class LogFacts:
    """The shared tables of one run, written under ``root`` on first use.

    A table whose write completed earlier under the same ``root`` is reused,
    so a run stopped part-way does not count the log again.
    """

    def __init__(self, spark: SparkSession, ratings: DataFrame, root: str):
        self.spark = spark
        self.ratings = ratings
        self.root = root.rstrip("/")
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            path = f"{self.root}/{name}"
            if not store.is_complete(self.spark, path):
                store.table_sink(FACT_BUILDERS[name](self.ratings), path)
            self._read[name] = store.read_stored(self.spark, path)
        return self._read[name]

    @property
    def titles(self) -> DataFrame:
        """Per title: n_ratings, n_valued, sum_rating (the era rows summed)."""
        return self["title_era"].groupBy(ITEM).agg(
            F.sum("n_ratings").cast("long").alias("n_ratings"),
            F.sum("n_valued").cast("long").alias("n_valued"),
            F.sum("sum_rating").alias("sum_rating"),
        )


def _rated(t: Tables, f: LogFacts) -> DataFrame:
    return rated_titles(t.movies, None, facts=f.titles)


def _grain_rank_shift(t: Tables, f: LogFacts) -> DataFrame:
    by_rating = analysis.label_avg_by_rating(None, t.movies, facts=f.titles)
    by_item = analysis.label_avg_by_item(_rated(t, f), 100)
    return analysis.grain_rank_shift(by_rating, by_item)


def _join_fanout(t: Tables, f: LogFacts) -> DataFrame:
    per_title = f.titles.select(ITEM, F.col("n_ratings").alias("n"))
    return analysis.join_fanout(t.movies, [t.links, t.tags, t.genome_scores], counted=[per_title])


# Audit steps answered from the shared tables, with the same parameters as
# the matching jobs.
SHARED_STEPS: dict[str, Callable[[Tables, LogFacts], DataFrame]] = {
    "movie_dim": lambda t, f: build_movie_dim(
        t.movies, t.links, None, t.tags, t.genome_scores, facts=f.titles
    ),
    "most_rated": lambda t, f: rankings.most_rated(
        t.movies, t.links, None, t.tags, t.genome_scores, 20, facts=f.titles
    ),
    "log_profile": lambda t, f: sweeps.log_profile_from_counts(
        f["value_month"], f["users"], f.titles, f["days"]
    ),
    "id_shape": lambda t, f: sweeps.id_shape(
        {
            "ratings.user_id": f["users"].select("user_id"),
            "ratings.movie_id": f.titles.select(ITEM),
            "movies.movie_id": t.movies.select(ITEM),
            "tags.user_id": t.tags.select("user_id"),
            "tags.movie_id": t.tags.select(ITEM),
        }
    ),
    "value_histogram": lambda t, f: sweeps.value_histogram(f["value_month"], weight="n"),
    "floor_histogram": lambda t, f: sweeps.floor_histogram(f["value_month"], weight="n"),
    "band_share": lambda t, f: sweeps.band_share(f["value_month"], 3, 4, weight="n"),
    "period_volume": lambda t, f: sweeps.period_volume(
        f["value_month"], "month", "2000-01-01", weight="n"
    ),
    "monthly_scale_mix": lambda t, f: sweeps.monthly_scale_mix(f["value_month"], weight="n"),
    "rated_once": lambda t, f: sweeps.rated_once(
        None, per_item=f.titles.select(ITEM, F.col("n_ratings").alias("n"))
    ),
    "coverage_contract": lambda t, f: contracts.coverage_contract(
        t.movies, None, t.tags, rated_keys=f.titles
    ),
    "orphan_keys": lambda t, f: contracts.orphan_keys(
        None, t.movies, per_key=f.titles.select(ITEM, F.col("n_ratings").alias("n_rows"))
    ),
    "newest_unrated": lambda t, f: contracts.newest_unrated(
        t.movies, None, 1, rated_keys=f.titles
    ),
    "unrated_items": lambda t, f: contracts.unrated_items(t.movies, None, rated_keys=f.titles),
    "seam_edges": lambda t, f: seams.seam_edges(None, days=f["days"]),
    "era_profile": lambda t, f: seams.era_profile(None, counts=f["value_month"], spans=f["users"]),
    "time_gaps": lambda t, f: seams.time_gaps(None, 30, days=f["days"]),
    "missing_periods": lambda t, f: seams.missing_periods(f["value_month"], weight="n"),
    "volume_walls": lambda t, f: seams.volume_walls(f["value_month"], 5, weight="n"),
    "spanning_users": lambda t, f: seams.spanning_users(None, spans=f["users"]),
    "cohort_last_day": lambda t, f: seams.cohort_last_day(None, k=10, spans=f["users"]),
    "cohort_end_share": lambda t, f: seams.cohort_end_share(None, spans=f["users"]),
    "era_distribution": lambda t, f: seams.era_distribution(
        f["value_month"], era_col="era", weight="n"
    ),
    "era_fingerprint": lambda t, f: seams.era_fingerprint(
        f["value_month"], era_col="era", weight="n"
    ),
    "boundary_mass": lambda t, f: seams.boundary_mass(f["value_month"], era_col="era", weight="n"),
    "best_rated": lambda t, f: rankings.best_rated_runs(_rated(t, f), [(1000, 20), (10000, 10)]),
    "floor_sensitivity": lambda t, f: rankings.floor_sensitivity(_rated(t, f), (0, 1000, 10000)),
    "perfect_scores": lambda t, f: analysis.perfect_scores(_rated(t, f)),
    "activity_buckets": lambda t, f: analysis.activity_buckets(None, users=f["users"]),
    "activity_concentration": lambda t, f: analysis.activity_concentration(None, users=f["users"]),
    "label_avg_by_rating": lambda t, f: analysis.label_avg_by_rating(None, t.movies, facts=f.titles),
    "label_avg_by_item": lambda t, f: analysis.label_avg_by_item(_rated(t, f), 100),
    "grain_rank_shift": _grain_rank_shift,
    "top_n_per_label": lambda t, f: rankings.top_n_per_label(_rated(t, f), floor=100, n=1),
    "tagged_vs_untagged": lambda t, f: analysis.tagged_vs_untagged(
        build_movie_dim(t.movies, None, None, t.tags, None, facts=f.titles), 100
    ),
    "item_era_means": lambda t, f: analysis.item_era_means(
        None, t.movies, (13, 2, 29, 41), title_eras=f["title_era"]
    ),
    "era_shift_bands": lambda t, f: analysis.era_shift_bands(
        None, min_n=200, title_eras=f["title_era"]
    ),
    "band_gradient": lambda t, f: analysis.band_gradient(None, min_n=200, title_eras=f["title_era"]),
    "join_fanout": _join_fanout,
}
