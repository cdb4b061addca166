"""The title dimension refreshed from batches of new facts, without a rebuild.

The stored state keeps running sums and counts per catalog title (rating
rows, valued ratings, the sum of ratings, tag rows), never only the rounded
mean, so batches add up exactly. Each applied batch writes a new version in
which only the titles the batch touched change, and records the batch's tag:
applying a batch a second time changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.dimension import ITEM, link_ids, rating_facts, rounded_mean, row_counts
from starlog.sources import versions

_SUMS = ("n_ratings", "n_valued", "sum_rating", "n_tags")


def start_state(spark: SparkSession, state_root: str, movies: DataFrame) -> None:
    """Create the state from the catalog with no facts, unless it exists."""
    if versions.latest_version(spark, state_root) is not None:
        return
    empty = movies.select(
        ITEM,
        F.lit(0).cast("long").alias("n_ratings"),
        F.lit(0).cast("long").alias("n_valued"),
        F.lit(0.0).alias("sum_rating"),
        F.lit(0).cast("long").alias("n_tags"),
    )
    versions.write_version(spark, state_root, empty, 0, "catalog")


def batch_deltas(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per title touched by a batch: the batch's contribution to each sum."""
    r = rating_facts(ratings).select(
        ITEM, "n_ratings", "n_valued", F.coalesce("sum_rating", F.lit(0.0)).alias("sum_rating")
    )
    t = row_counts(tags, "n_tags")
    both = r.join(t, ITEM, "full_outer")
    return both.select(ITEM, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in _SUMS])


def apply_batch(
    spark: SparkSession, state_root: str, batch_tag: str, ratings: DataFrame, tags: DataFrame
) -> bool:
    """Add one batch of rating and tag rows to the state; False if already applied.

    Facts of titles missing from the catalog are ignored.
    """
    if versions.has_tag(spark, state_root, batch_tag):
        return False
    last = versions.latest_version(spark, state_root)
    if last is None:
        raise RuntimeError("start_state must run before the first batch")
    prev = versions.read_version(spark, state_root, last)
    deltas = batch_deltas(ratings, tags)
    touched = prev.join(deltas.select(ITEM, *[F.col(c).alias(f"_d_{c}") for c in _SUMS]), ITEM).select(
        ITEM, *[(F.col(c) + F.col(f"_d_{c}")).alias(c) for c in _SUMS]
    )
    untouched = prev.join(deltas.select(ITEM), ITEM, "left_anti")
    versions.write_version(spark, state_root, untouched.unionByName(touched), last + 1, batch_tag)
    return True


def read_dimension(
    spark: SparkSession,
    state_root: str,
    movies: DataFrame,
    links: DataFrame,
    genome_scores: DataFrame,
) -> DataFrame:
    """The refreshed dimension, equal to a full rebuild over the same facts."""
    state = versions.read_latest(spark, state_root)
    dim = (
        movies.select(ITEM, "title", "genres")
        .join(link_ids(links), ITEM, "left")
        .join(state, ITEM, "left")
        .join(row_counts(genome_scores, "n_genome"), ITEM, "left")
    )
    return dim.select(
        ITEM,
        "title",
        "genres",
        "imdb_id",
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        rounded_mean().alias("avg_rating"),
        F.coalesce("n_tags", F.lit(0)).cast("long").alias("n_tags"),
        F.coalesce("n_genome", F.lit(0)).cast("long").alias("n_genome"),
    )
