"""Comparisons that take out who rated, and on which scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.eras import HALF_STAR, IMPORTED, NATIVE, era_of
from starlog.functions.labels import split_tokens
from starlog.functions.rounding import rnd
from starlog.operators.dimension import ITEM
from starlog.operators.quality import on_scale


def genre_audience(ratings: DataFrame, movies: DataFrame, min_n: int = 20) -> DataFrame:
    """Per genre: its mean rating, how much of it comes from fans, and what remains within
    each rater.

    Only raters with ``min_n`` ratings of catalog titles count. Fans of a genre give it a
    larger share of their ratings than all raters together do. ``avg_vs_own`` is the mean
    distance of a genre's ratings from their rater's own mean. Ratings are summed per rater
    and genre before anything is compared.
    """
    genres = movies.select(ITEM, F.array_distinct(split_tokens("genres")).alias("genres"))
    rows = on_scale(ratings).join(genres, ITEM)
    raters = (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("own_n"), F.avg("rating").alias("own_mean"))
        .where(F.col("own_n") >= min_n)
    )
    tastes = (
        rows.select("user_id", "rating", F.explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        .join(raters, "user_id")
    )
    everyone = raters.agg(F.sum("own_n").cast("decimal(19, 0)").alias("all_n"))
    share = tastes.groupBy("genre").agg(F.sum("n").cast("decimal(19, 0)").alias("genre_n"))
    fan = F.col("n") * F.col("all_n") > F.col("genre_n") * F.col("own_n")
    n, total = F.col("n"), F.col("total")

    def mean_where(condition):
        return F.try_divide(F.sum(F.when(condition, total)), F.sum(F.when(condition, n)).cast("double"))

    return (
        tastes.join(share.crossJoin(everyone), "genre")
        .withColumn("fan", fan)
        .groupBy("genre")
        .agg(
            F.sum(n).alias("n_ratings"),
            (F.sum(total) / F.sum(n)).alias("avg_rating"),
            (100 * F.sum(F.when(F.col("fan"), n).otherwise(0)) / F.sum(n)).alias("fan_pct"),
            mean_where(F.col("fan")).alias("avg_fans"),
            mean_where(~F.col("fan")).alias("avg_others"),
            rnd(F.sum(total - n * F.col("own_mean")) / F.sum(n), 9).alias("avg_vs_own"),
        )
    )


def common_ruler(ratings: DataFrame, floor: int = 200, epoch: str = "rated_epoch") -> DataFrame:
    """What each rating of an older era is worth on today's half-star scale.

    Titles with ``floor`` ratings both in the older era and today bridge the two. A rating's
    position in an era is the share of lower ratings plus half its own, averaged over these
    titles; the rating is worth what stands at the same position today, read between the
    neighbouring half stars. The log is reduced to counts per title, era and rating first.
    """
    counts = (
        on_scale(ratings)
        .groupBy(ITEM, era_of(epoch, (IMPORTED, NATIVE, HALF_STAR)).alias("era"), "rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("era IS NOT NULL")
    )
    sized = counts.groupBy(ITEM, "era").agg(F.sum("n").alias("title_n")).where(F.col("title_n") >= floor)
    today = F.col("era") == HALF_STAR.name
    bridges = sized.where(~today).select(ITEM, F.col("era").alias("older")).join(
        sized.where(today).select(ITEM), ITEM
    )
    titles = bridges.groupBy("older").agg(F.count(F.lit(1)).alias("n_titles"))
    own = counts.join(sized, [ITEM, "era"]).join(bridges, ITEM).where(today | (F.col("era") == F.col("older")))
    shares = own.groupBy("older", "era", "rating").agg(F.sum(F.col("n") / F.col("title_n")).alias("share"))
    # Ratings that only other titles got in the older era have no share, but a position.
    listed = counts.where(~today).select(F.col("era").alias("older"), "era", "rating").distinct()
    scale = (
        shares.unionByName(listed.withColumn("share", F.lit(0.0)))
        .groupBy("older", "era", "rating")
        .agg(F.sum("share").alias("share"))
        .join(titles, "older")
    )
    upto = Window.partitionBy("older", "era").orderBy("rating")
    position = (F.sum("share").over(upto) - F.col("share") / 2) / F.col("n_titles")
    placed = scale.select("older", "era", "rating", "n_titles", position.alias("position"))
    points = placed.where(today).select("older", F.struct(F.col("position").alias("at"), "rating").alias("point"))
    below, above = (F.col("below"), F.col("above"))
    between = below["rating"] + (above["rating"] - below["rating"]) * F.try_divide(
        F.col("position") - below["at"], above["at"] - below["at"]
    )
    return (
        placed.where(~today)
        .join(points, "older")
        .groupBy(F.col("older").alias("era"), "rating", "n_titles", "position")
        .agg(
            F.max(F.when(F.col("point.at") <= F.col("position"), F.col("point"))).alias("below"),
            F.min(F.when(F.col("point.at") >= F.col("position"), F.col("point"))).alias("above"),
        )
        .select(
            "era",
            "rating",
            "n_titles",
            "position",
            F.coalesce(between, below["rating"], above["rating"]).alias("half_star_value"),
        )
    )


def on_common_ruler(ratings: DataFrame, ruler: DataFrame, epoch: str = "rated_epoch") -> DataFrame:
    """The usable ratings with their era and their value on today's scale; NULL outside all
    eras and in eras that no title bridges."""
    rows = on_scale(ratings).withColumn("era", era_of(epoch, (IMPORTED, NATIVE, HALF_STAR)))
    value = F.when(F.col("era") == HALF_STAR.name, F.col("rating")).otherwise(F.col("half_star_value"))
    return rows.join(ruler.select("era", "rating", "half_star_value"), ["era", "rating"], "left").withColumn(
        "half_star_value", value
    )


# Reference SQL (DuckDB).

GENRE_AUDIENCE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
     v AS (SELECT r.user_id, r.movie_id, r.rating, count(*) OVER (PARTITION BY user_id) AS n,
                  avg(rating) OVER (PARTITION BY user_id) AS own
           FROM ratings r WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
             AND movie_id IN (SELECT movie_id FROM movies)),
     u AS (SELECT * FROM v WHERE n >= 20),
     x AS (SELECT u.*, genre, count(*) OVER (PARTITION BY user_id, genre) AS mine,
                  count(*) OVER (PARTITION BY genre) AS whole FROM u JOIN g USING (movie_id)),
     f AS (SELECT *, mine / n > whole / (SELECT count(*) FROM u) AS fan FROM x)
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating, 100.0 * count(*) FILTER (WHERE fan) / count(*) AS fan_pct,
       avg(rating) FILTER (WHERE fan) AS avg_fans, avg(rating) FILTER (WHERE NOT fan) AS avg_others,
       round(avg(rating - own), 9) AS avg_vs_own
FROM f GROUP BY genre
"""
