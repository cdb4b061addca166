"""The rating log as analysts should use it: valid, current and comparable across eras."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.calendar import to_ts
from starlog.functions.eras import HALF_STAR, IMPORTED, NATIVE, era_of
from starlog.operators.dimension import ITEM
from starlog.operators.quality import HALF_STAR_SCALE


def _valid() -> Column:
    return F.coalesce(F.col("rating").isin(*HALF_STAR_SCALE), F.lit(False))


def film_map(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movie_id, film_id: the lowest catalog title that shares the title's external id, or
    the title itself without a link. Merges films that the catalog lists twice."""
    linked = movies.select(ITEM).join(links.select(ITEM, "imdb_id"), ITEM, "left")
    films = linked.where("imdb_id IS NOT NULL").groupBy("imdb_id").agg(F.min(ITEM).alias("film_id"))
    return linked.join(films, "imdb_id", "left").select(
        ITEM, F.coalesce("film_id", ITEM).alias("film_id")
    )


def analysis_ready_log(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """One row per user and film: the current rating, its era and its position there.

    Only half-star values of catalog titles count. The latest rating wins, then the latest
    arrival, then the higher value. era_position is the share of the era's rows with a
    lower rating plus half the share with an equal one, so eras with different scales
    compare; it is NULL outside all eras.
    """
    current = (
        ratings.where(_valid())
        .join(films, ITEM)
        .groupBy("user_id", "film_id")
        .agg(F.max(F.struct("rated_epoch", "received_at", "rating")).alias("last"))
        .select(
            "user_id",
            "film_id",
            F.col("last.rating").alias("rating"),
            to_ts("last.rated_epoch").alias("rated_at"),
            era_of("last.rated_epoch", (IMPORTED, NATIVE, HALF_STAR)).alias("era"),
        )
    )
    upto = Window.partitionBy("era").orderBy("rating")
    n = F.col("n")
    positions = (
        current.where("era IS NOT NULL")
        .groupBy("era", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "era",
            "rating",
            ((F.sum(n).over(upto) - n / 2) / F.sum(n).over(Window.partitionBy("era"))).alias("era_position"),
        )
    )
    return current.join(positions, ["era", "rating"], "left").select(
        "user_id", "film_id", "rating", "rated_at", "era", "era_position"
    )


def row_outcomes(ratings: DataFrame, films: DataFrame, ready: DataFrame) -> DataFrame:
    """outcome, n: input rows that were kept, invalid, of an unknown title or superseded."""
    known = films.select(ITEM, F.lit(True).alias("known"))
    used = (
        F.when(~_valid(), "invalid").when(F.col("known").isNull(), "unknown_title").otherwise("used")
    )
    counts = ratings.groupBy(ITEM, "rating").agg(F.count(F.lit(1)).alias("n"))
    reasons = counts.join(known, ITEM, "left").groupBy(used.alias("outcome")).agg(F.sum("n").alias("n"))
    kept = ready.agg(F.count(F.lit(1)).alias("n"))
    total = kept.scalar()
    return reasons.select(
        F.when(F.col("outcome") == "used", "superseded").otherwise(F.col("outcome")).alias("outcome"),
        F.when(F.col("outcome") == "used", F.col("n") - total).otherwise(F.col("n")).alias("n"),
    ).unionByName(kept.select(F.lit("kept").alias("outcome"), "n"))
