"""Forecasting how a rater will score the next title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlog.operators.dimension import ITEM
from starlog.operators.quality import on_scale
from starlog.plans.effects import RATER, Effects, fit_effects
from starlog.sources.store import read_stored, stored_path, table_sink

KEY = [RATER, ITEM]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per rater and title: the latest rating on the scale, then the latest
    arrival, then the higher value."""
    last = F.max(F.struct("rated_epoch", "received_at", "rating")).alias("last")
    return on_scale(ratings).groupBy(*KEY).agg(last).select(*KEY, "last.rated_epoch", "last.rating")


def mark_latest(current: DataFrame) -> DataFrame:
    """``current`` with ``is_latest``: the latest rating of every rater of two titles or more;
    on ties the highest title id."""
    rater = Window.partitionBy(RATER)
    place = F.row_number().over(rater.orderBy(F.desc("rated_epoch"), F.desc(ITEM)))
    return current.withColumn("is_latest", (place == 1) & (F.count(F.lit(1)).over(rater) > 1))


def latest_per_rater(current: DataFrame) -> DataFrame:
    """The rows that ``mark_latest`` marks."""
    return mark_latest(current).where("is_latest").select(RATER, ITEM, "rating")


def predict(pairs: DataFrame, effects: Effects) -> DataFrame:
    """``pairs`` with ``predicted``: the mean plus the effects of the title and the rater,
    0 where unknown, kept on the scale from 0.5 to 5."""
    titles = effects.titles.select(ITEM, F.col("effect").alias("of_title"))
    raters = effects.raters.select(RATER, F.col("effect").alias("of_rater"))
    none = F.lit(0.0)
    score = effects.mean + F.coalesce("of_title", none) + F.coalesce("of_rater", none)
    return (
        pairs.join(titles, ITEM, "left")
        .join(raters, RATER, "left")
        .select(*pairs.columns, F.greatest(F.lit(0.5), F.least(F.lit(5.0), score)).alias("predicted"))
    )


def forecast_errors(forecast: DataFrame, effects: Effects) -> DataFrame:
    """One row: the number of forecasts, their root mean square error, and that of
    predicting each title's mean rating instead."""

    def error(of: Column) -> Column:
        return F.sqrt(F.avg(F.pow(of - F.col("rating"), 2)))

    means = effects.titles.select(ITEM, (F.col("total") / F.col("n_used")).alias("title_mean"))
    return forecast.join(means, ITEM, "left").agg(
        F.count(F.lit(1)).alias("n"),
        error(F.col("predicted")).alias("model_error"),
        error(F.coalesce("title_mean", F.lit(effects.mean))).alias("title_mean_error"),
    )


def next_rating_forecast(ratings: DataFrame, target: str) -> DataFrame:
    """Learn from all but each rater's latest rating and forecast that one.

    Stores the model (``model/titles``, ``model/raters``), the forecasts and their
    ``errors`` under ``target``. Returns user_id, movie_id, rating, predicted.
    """
    spark = ratings.sparkSession
    # Dealt by rater before anything is sorted, no task gets more than its share of the log.
    marked = mark_latest(current_ratings(ratings.repartition(RATER)))
    current = read_stored(spark, table_sink(marked, stored_path(target, "current")))
    latest = current.where("is_latest").select(RATER, ITEM, "rating")
    effects = fit_effects(current.where(~F.col("is_latest")), stored_path(target, "model"))
    path = table_sink(predict(latest, effects), stored_path(target, "forecasts"))
    forecast = read_stored(spark, path)
    table_sink(forecast_errors(forecast, effects), stored_path(target, "errors"))
    return forecast
