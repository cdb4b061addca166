"""How long titles have been idle, and what the idle ones are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.calendar import SECONDS_PER_DAY, to_ts
from starlog.operators.dimension import ITEM


def catalog_dead_weight(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per catalog title: its activity, and the weight of all titles idle as long or longer.

    Activity is any rating or tag row. idle_days counts whole days from a title's latest
    activity to the latest in either log, and is NULL for titles without any, which count
    as idle the longest. title_pct and rating_pct are the shares of catalog titles and of
    their rating rows held by titles idle at least as long as this one.

    The shares are accumulated over one row per idle day, not over titles.
    """
    rated = ratings.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.max("rated_epoch").alias("rated")
    )
    tagged = tags.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_tags"), F.max("tagged_epoch").alias("tagged")
    )
    end = F.greatest(rated.agg(F.max("rated")).scalar(), tagged.agg(F.max("tagged")).scalar())
    last = F.greatest("rated", "tagged")
    titles = (
        movies.select(ITEM, "title")
        .join(rated, ITEM, "left")
        .join(tagged, ITEM, "left")
        .select(
            ITEM,
            "title",
            F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
            F.coalesce("n_tags", F.lit(0)).alias("n_tags"),
            to_ts(last).alias("last_active_at"),
            F.floor((end - last) / SECONDS_PER_DAY).alias("idle_days"),
        )
    )
    idle_longer = Window.orderBy(F.desc_nulls_first("idle_days"))
    everything = Window.partitionBy()

    def share(column: str) -> F.Column:
        total = F.sum(column).over(everything)
        return F.try_divide(100.0 * F.sum(column).over(idle_longer), total)

    days = (
        titles.groupBy("idle_days")
        .agg(F.count(F.lit(1)).alias("titles"), F.sum("n_ratings").alias("ratings"))
        .select(
            F.col("idle_days").alias("day"),
            share("titles").alias("title_pct"),
            share("ratings").alias("rating_pct"),
        )
    )
    return titles.join(days, F.col("idle_days").eqNullSafe(F.col("day"))).drop("day")
