"""One job per audit question, each taking (spark, tables_root).

``tables_root`` is the folder holding the six exports as ``<name>.parquet``, or a
``Tables`` object that reads them from elsewhere.
Each job reads what it needs, applies the operator with the audit's
parameters and returns a lazy DataFrame. Jobs whose purpose is to store a
table write it under a new folder of the session's work root and return the
stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.buckets import activity_bucket
from starlog.functions.calendar import period_start_epoch
from starlog.operators import (
    analysis,
    approx,
    contracts,
    fairness,
    features,
    idle,
    movement,
    rankings,
    seams,
    sweeps,
    tags as tag_ops,
    users,
)
from starlog.operators.dimension import movie_dim as build_movie_dim
from starlog.operators.dimension import rated_titles
from starlog.operators.quality import on_scale
from starlog.plans import effects, forecast
from starlog.plans.ready_log import build_ready_log
from starlog.plans.release import build_release
from starlog.session import run_folder
from starlog.sources import ingest, store
from starlog.sources.tables import Tables


def _t(spark: SparkSession, root: str | Tables) -> Tables:
    return root if isinstance(root, Tables) else Tables(spark, root)


# Dimension and rankings


def most_rated(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 titles with the most ratings, with their dimension fields."""
    t = _t(spark, root)
    return rankings.most_rated(t.movies, t.links, t.ratings, t.tags, t.genome_scores, k)


def movie_dim(spark: SparkSession, root: str) -> DataFrame:
    """The full title dimension, published as the view ``movie_dim``."""
    t = _t(spark, root)
    dim = build_movie_dim(t.movies, t.links, t.ratings, t.tags, t.genome_scores)
    store.named_view(dim, "movie_dim")
    return spark.table("movie_dim")


def best_rated(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 at a floor of 1,000 ratings and top 10 at 10,000."""
    t = _t(spark, root)
    return rankings.best_rated_runs(rated_titles(t.movies, t.ratings), [(1000, 20), (10000, 10)])


def floor_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """The winner and its tie count at floors 0, 1,000 and 10,000."""
    t = _t(spark, root)
    return rankings.floor_sensitivity(rated_titles(t.movies, t.ratings), (0, 1000, 10000))


def top_n_per_label(spark: SparkSession, root: str) -> DataFrame:
    """The best title of each genre at a floor of 100 ratings."""
    t = _t(spark, root)
    return rankings.top_n_per_label(rated_titles(t.movies, t.ratings), floor=100, n=1)


# Sweeps


def value_histogram(spark, root):
    return sweeps.value_histogram(_t(spark, root).ratings)


def floor_histogram(spark, root):
    return sweeps.floor_histogram(_t(spark, root).ratings)


def period_profile(spark, root):
    return sweeps.period_profile(_t(spark, root).ratings, "year")


def period_volume(spark, root):
    return sweeps.period_volume(_t(spark, root).ratings, "month", "2000-01-01")


def log_profile(spark, root):
    return sweeps.log_profile(_t(spark, root).ratings)


def id_shape(spark, root):
    t = _t(spark, root)
    return sweeps.id_shape(
        {
            "ratings.user_id": t.ratings.select("user_id"),
            "ratings.movie_id": t.ratings.select("movie_id"),
            "movies.movie_id": t.movies.select("movie_id"),
            "tags.user_id": t.tags.select("user_id"),
            "tags.movie_id": t.tags.select("movie_id"),
        }
    )


def band_share(spark, root):
    return sweeps.band_share(_t(spark, root).ratings, 3, 4)


def rated_once(spark, root):
    return sweeps.rated_once(_t(spark, root).ratings)


def time_slice(spark, root):
    return sweeps.time_slice(_t(spark, root).ratings, None, "1996-01-01", "left")


def preview(spark, root):
    return sweeps.preview(_t(spark, root).ratings, 10)


def monthly_scale_mix(spark, root):
    return sweeps.monthly_scale_mix(_t(spark, root).ratings)


def late_arrivals(spark, root):
    return sweeps.late_arrivals(_t(spark, root).ratings)


# Contracts


def label_bridge(spark, root):
    return contracts.label_bridge(_t(spark, root).movies)


def label_vocabulary(spark, root):
    return contracts.label_vocabulary(_t(spark, root).movies)


def coverage_contract(spark, root):
    t = _t(spark, root)
    return contracts.coverage_contract(t.movies, t.ratings, t.tags)


def duplicate_keys(spark, root):
    return contracts.duplicate_keys(_t(spark, root).ratings, ("user_id", "movie_id"))


def key_uniqueness(spark, root):
    t = _t(spark, root)
    return contracts.key_uniqueness({"movies": t.movies, "links": t.links})


def orphan_keys(spark, root):
    t = _t(spark, root)
    return contracts.orphan_keys(t.ratings, t.movies)


def unrated_items(spark, root):
    t = _t(spark, root)
    return contracts.unrated_items(t.movies, t.ratings)


def newest_unrated(spark, root):
    t = _t(spark, root)
    return contracts.newest_unrated(t.movies, t.ratings, 1)


def vocabulary_diff(spark, root):
    return contracts.vocabulary_diff(_t(spark, root).movies)


def title_twins(spark, root):
    t = _t(spark, root)
    return contracts.title_twins(t.movies, t.links)


def title_twins_normalized(spark, root):
    """Titles are normalized once and stored, since the pairing reads them several times."""
    t = _t(spark, root)
    path = store.table_sink(contracts.normalized_titles(t.movies), run_folder(spark, "titles"))
    return contracts.title_twins_normalized(store.read_stored(spark, path), t.links)


def genome_completeness(spark, root):
    t = _t(spark, root)
    return contracts.genome_completeness(t.genome_scores, t.genome_tags)


def parts_vs_whole(spark, root):
    r = _t(spark, root).ratings
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    parts = {
        "rating_histogram": sweeps.value_histogram(r),
        "year_volume": r.groupBy(period_start_epoch("rated_epoch", "year")).agg(
            F.count(F.lit(1)).alias("n")
        ),
        "user_buckets": per_user.groupBy(activity_bucket("n")).agg(F.sum("n").alias("n")),
    }
    return contracts.parts_vs_whole(parts, r)


def contract_audit(spark, root):
    """The verdict table, stored and read back."""
    t = _t(spark, root)
    verdicts = contracts.contract_audit(t.movies, t.links, t.ratings, t.tags)
    target = store.table_sink(verdicts.coalesce(1), run_folder(spark, "contract_audit"))
    return store.read_stored(spark, target)


# Seams


def seam_edges(spark, root):
    return seams.seam_edges(_t(spark, root).ratings)


def era_profile(spark, root):
    return seams.era_profile(_t(spark, root).ratings)


def spanning_users(spark, root):
    return seams.spanning_users(_t(spark, root).ratings)


def cohort_last_day(spark, root):
    return seams.cohort_last_day(_t(spark, root).ratings, k=10)


def cohort_end_share(spark, root):
    return seams.cohort_end_share(_t(spark, root).ratings)


def era_distribution(spark, root):
    return seams.era_distribution(_t(spark, root).ratings)


def era_fingerprint(spark, root):
    return seams.era_fingerprint(_t(spark, root).ratings)


def cutover_shift(spark, root):
    return seams.cutover_shift(_t(spark, root).ratings, "2014-11-01 00:00:00")


def timestamp_bursts(spark, root):
    return seams.timestamp_bursts(_t(spark, root).ratings, 3)


def first_off_grid(spark, root):
    return seams.first_off_grid(_t(spark, root).ratings)


def boundary_mass(spark, root):
    return seams.boundary_mass(_t(spark, root).ratings)


def time_gaps(spark, root):
    return seams.time_gaps(_t(spark, root).ratings, 30)


def missing_periods(spark, root):
    return seams.missing_periods(_t(spark, root).ratings)


def volume_walls(spark, root):
    return seams.volume_walls(_t(spark, root).ratings, 5)


def derived_eras(spark, root):
    ratings = _t(spark, root).ratings
    path = store.table_sink(seams.event_times(ratings), run_folder(spark, "times"))
    return seams.derived_eras(ratings, times=store.read_stored(spark, path))


# Analyses


def perfect_scores(spark, root):
    t = _t(spark, root)
    return analysis.perfect_scores(rated_titles(t.movies, t.ratings))


def activity_buckets(spark, root):
    return analysis.activity_buckets(_t(spark, root).ratings)


def activity_concentration(spark, root):
    return analysis.activity_concentration(_t(spark, root).ratings)


def tagged_vs_untagged(spark, root):
    t = _t(spark, root)
    dim = build_movie_dim(t.movies, None, t.ratings, t.tags, None)
    return analysis.tagged_vs_untagged(dim, 100)


def item_era_means(spark, root):
    t = _t(spark, root)
    return analysis.item_era_means(t.ratings, t.movies, (13, 2, 29, 41))


def era_shift_bands(spark, root):
    return analysis.era_shift_bands(_t(spark, root).ratings, min_n=200)


def band_gradient(spark, root):
    return analysis.band_gradient(_t(spark, root).ratings, min_n=200)


def label_avg_by_rating(spark, root):
    t = _t(spark, root)
    return analysis.label_avg_by_rating(t.ratings, t.movies)


def label_avg_by_item(spark, root):
    t = _t(spark, root)
    return analysis.label_avg_by_item(rated_titles(t.movies, t.ratings), 100)


def grain_rank_shift(spark, root):
    t = _t(spark, root)
    by_rating = analysis.label_avg_by_rating(t.ratings, t.movies)
    by_item = analysis.label_avg_by_item(rated_titles(t.movies, t.ratings), 100)
    return analysis.grain_rank_shift(by_rating, by_item)


def analysis_ready_log(spark, root):
    return build_ready_log(spark, root, run_folder(spark, "ready-log"))


def catalog_dead_weight(spark, root):
    t = _t(spark, root)
    return idle.catalog_dead_weight(t.movies, t.ratings, t.tags)


def scale_remap(spark, root):
    return analysis.scale_remap(_t(spark, root).genome_scores, "relevance", 1, 4)


def join_fanout(spark, root):
    t = _t(spark, root)
    return analysis.join_fanout(t.movies, [t.links, t.ratings, t.tags, t.genome_scores])


# Accounts, tags and approximations


def user_dim(spark, root):
    """The account dimension, stored and read back."""
    t = _t(spark, root)
    target = store.table_sink(users.user_dim(t.ratings, t.tags), run_folder(spark, "user_dim"))
    return store.read_stored(spark, target)


def tag_counts_normalized(spark, root):
    return tag_ops.tag_counts_normalized(_t(spark, root).tags)


def genome_top_tags(spark, root):
    t = _t(spark, root)
    return tag_ops.genome_top_tags(t.genome_scores, t.genome_tags, 3)


def approx_period_profile(spark, root):
    return approx.approx_period_profile(_t(spark, root).ratings)


def approx_rating_median(spark, root):
    return approx.approx_rating_median(_t(spark, root).ratings, 100)


def approx_top_titles(spark, root):
    return approx.approx_top_titles(_t(spark, root).ratings, 0.01)


# Loading, typing and validation


def ingest_ratings(spark, root):
    """The typed rating log, stored and read back."""
    typed = ingest.ingest_ratings(_t(spark, root).ratings)
    return store.read_stored(spark, store.table_sink(typed, run_folder(spark, "ratings")))


def ingest_tags(spark, root):
    """The typed tag log, stored and read back."""
    typed = ingest.ingest_tags(_t(spark, root).tags)
    return store.read_stored(spark, store.table_sink(typed, run_folder(spark, "tags")))


def load_tables(spark, root):
    """Load the six exports into a new stored location."""
    return store.load_tables(spark, root, run_folder(spark, "tables"))


def rating_validation(spark, root):
    """Every rating row with its reason; valid rows and the quarantine are
    stored as two tables and read back together."""
    from starlog.plans.validation import validate_and_store

    t = _t(spark, root)
    return validate_and_store(spark, t.ratings, t.movies, run_folder(spark, "validation"))


def ratings_latest_upsert(spark, root):
    """The latest-rating table after merging the whole log once."""
    from starlog.plans.upsert import merge_latest

    return merge_latest(spark, run_folder(spark, "latest"), _t(spark, root).ratings, "full-log")


def audit_run(spark, root):
    """Run the whole audit into a new folder; one row per written result table."""
    from starlog.plans.audit import run_audit

    return run_audit(spark, root, run_folder(spark, "audit"))


# Further questions about the log


def tag_vocabulary_match(spark, root):
    t = _t(spark, root)
    return tag_ops.tag_vocabulary_match(t.tags, t.genome_tags, t.genome_scores)


def half_star_uptake(spark, root):
    return seams.half_star_uptake(_t(spark, root).ratings)


def era_user_overlap(spark, root):
    return seams.era_user_overlap(_t(spark, root).ratings)


def rerating_drift(spark, root):
    return seams.rerating_drift(_t(spark, root).ratings)


# Taste: titles apart from the people who rated them


def title_quality_adjusted(spark, root):
    """Every title's score as average raters would give it."""
    ratings = on_scale(_t(spark, root).ratings)
    return effects.title_quality(effects.fit_effects(ratings, run_folder(spark, "effects")))


def harshness_mechanism(spark, root):
    """Whether heavy raters pick weaker titles or judge the same ones more harshly."""
    ratings = _t(spark, root).ratings
    fitted = effects.fit_effects(on_scale(ratings), run_folder(spark, "effects"))
    return effects.harshness(fitted, ratings)


def next_rating_forecast(spark, root):
    """Each rater's latest rating beside its forecast from all earlier ones."""
    return forecast.next_rating_forecast(_t(spark, root).ratings, run_folder(spark, "forecast"))


# Movement and fairness


def account_flow(spark, root):
    """How many accounts and ratings come, stay, return and go each month."""
    return movement.account_flow(_t(spark, root).ratings)


def rating_trend_drivers(spark, root):
    """What moved each year's mean rating."""
    return movement.rating_trend_drivers(_t(spark, root).ratings)


def genre_audience(spark, root):
    """Whether genres score high because their fans rate them."""
    t = _t(spark, root)
    return fairness.genre_audience(t.ratings, t.movies)


def common_ruler(spark, root):
    """What older ratings are worth today; the converted log is stored beside the ruler."""
    ratings, target = _t(spark, root).ratings, run_folder(spark, "ruler")
    ruler = store.read_stored(spark, store.table_sink(fairness.common_ruler(ratings), f"{target}/ruler"))
    store.table_sink(fairness.on_common_ruler(ratings, ruler), f"{target}/ratings")
    return ruler


# Features and releases


def point_in_time_features(spark, root):
    """Each rating with what was known of its title and rater before it, stored."""
    ratings, target = _t(spark, root).ratings, run_folder(spark, "features")
    frequent = store.read_stored(spark, store.table_sink(features.frequent_keys(ratings), f"{target}/frequent"))
    rows = features.point_in_time_features(ratings, frequent=frequent)
    return store.read_stored(spark, store.table_sink(rows, f"{target}/ratings"))


def similar_titles(spark, root):
    """Up to ten titles that the same raters like along with each title."""
    t = _t(spark, root)
    return features.similar_titles(t.ratings, t.movies)


def release_build(spark, root):
    """Publish the exports with every promise kept; one row per released table."""
    return build_release(spark, _t(spark, root), run_folder(spark, "release"))
