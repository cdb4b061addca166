"""Sweeps: value domains and volume over time of a rating log.

All operators read the raw log (user_id, movie_id, rating, rated_epoch,
received_at). Time filters compare the stored epoch column with constants, so
they reach the Parquet scan as pushed filters; calendar periods are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.calendar import epoch_of, period_start_epoch, to_ts
from starlog.functions.rounding import rnd

EPOCH = "rated_epoch"


def _count(weight: str | None):
    """Row count, or the sum of a count column when rows are pre-counted."""
    return F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))


def _count_if(cond, weight: str | None):
    if weight is None:
        return F.count(F.when(cond, F.lit(1)))
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0))


def _epoch_filter(
    df: DataFrame, start=None, end=None, closed: str = "left", epoch: str = EPOCH
) -> DataFrame:
    """Rows whose epoch lies between start and end; ``closed`` is left, right,
    both or neither."""
    if closed not in ("left", "right", "both", "neither"):
        raise ValueError(f"closed must be left, right, both or neither, got {closed!r}")
    c = F.col(epoch)
    if start is not None:
        lo = F.lit(epoch_of(start))
        df = df.where(c >= lo if closed in ("left", "both") else c > lo)
    if end is not None:
        hi = F.lit(epoch_of(end))
        df = df.where(c <= hi if closed in ("right", "both") else c < hi)
    return df


def time_slice(
    ratings: DataFrame, start=None, end="1996-01-01", closed: str = "left", epoch: str = EPOCH
) -> DataFrame:
    """Whole typed rows (user_id, movie_id, rating, rated_at) inside a time range."""
    return _epoch_filter(ratings, start, end, closed, epoch).select(
        "user_id", "movie_id", "rating", to_ts(epoch).alias("rated_at")
    )


def preview(
    df: DataFrame,
    n: int = 10,
    order_by=("user_id", "movie_id", "rated_epoch", "received_at", "rating"),
) -> DataFrame:
    """The first n rows in a stated order, ascending with NULLs first.

    A per-partition top-n and one merge: the table is never sorted whole.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def value_histogram(ratings: DataFrame, value: str = "rating", weight: str | None = None) -> DataFrame:
    """Rows per distinct value, NULL a value of its own: rating, n.

    ``weight`` names a count column when the input is already counted (for
    example per value and month), so a finer histogram rolls up without
    touching the log.
    """
    return ratings.groupBy(value).agg(_count(weight).cast("long").alias("n"))


def floor_histogram(ratings: DataFrame, value: str = "rating", weight: str | None = None) -> DataFrame:
    """Rows per whole star rounding down (0.5 lands in 0): stars, n."""
    return ratings.groupBy(F.floor(value).cast("long").alias("stars")).agg(
        _count(weight).cast("long").alias("n")
    )


def period_profile(ratings: DataFrame, unit: str = "year", epoch: str = EPOCH) -> DataFrame:
    """Per UTC period: yr, n, raters, per_rater (1 place), distinct_values.

    Both distinct counts are exact. Spark expands each row once per distinct
    aggregate and de-duplicates (period, value) pairs on the map side, so the
    shuffle carries distinct pairs, not rows. Grouping on the period's epoch
    (a long) and converting to a timestamp afterwards keeps the key narrow.
    """
    return (
        ratings.groupBy(period_start_epoch(epoch, unit).alias("_p"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("user_id").alias("raters"),
            F.countDistinct("rating").alias("distinct_values"),
        )
        .select(
            to_ts("_p").alias("yr"),
            "n",
            "raters",
            rnd(F.try_divide(F.col("n").cast("double"), F.col("raters")), 1).alias("per_rater"),
            "distinct_values",
        )
    )


def period_volume(
    ratings: DataFrame,
    unit: str = "month",
    end="2000-01-01",
    epoch: str = EPOCH,
    weight: str | None = None,
) -> DataFrame:
    """Rows per UTC period before ``end``; empty periods are absent: mo, n.

    Pre-counted input (``weight``) whose ``epoch`` is a period start gives the
    same answer when ``end`` is itself a period start.
    """
    df = _epoch_filter(ratings, None, end, "left", epoch)
    per = df.groupBy(period_start_epoch(epoch, unit).alias("_p")).agg(
        _count(weight).cast("long").alias("n")
    )
    return per.select(to_ts("_p").alias("mo"), "n")


def log_profile(ratings: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """One row: n, users, movies, min_rating, max_rating, first_at, last_at."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        to_ts(F.min(epoch)).alias("first_at"),
        to_ts(F.max(epoch)).alias("last_at"),
    )


def log_profile_from_counts(
    values: DataFrame, users: DataFrame, titles: DataFrame, days: DataFrame, item: str = "movie_id"
) -> DataFrame:
    """log_profile from tables already counted from the log: rows per value
    (rating, n), one row per distinct user_id, one per distinct title and one
    per day with its first and last epoch (_lo, _hi)."""
    span = days.agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ).select(
        "n",
        users.agg(F.count("user_id")).scalar().alias("users"),
        titles.agg(F.count(item)).scalar().alias("movies"),
        "min_rating",
        "max_rating",
        to_ts(span.select("_lo").scalar()).alias("first_at"),
        to_ts(span.select("_hi").scalar()).alias("last_at"),
    )


def id_shape(columns: dict[str, DataFrame]) -> DataFrame:
    """How densely id columns fill their range.

    ``columns`` maps a label such as 'ratings.user_id' to a one-column
    DataFrame of ids. One row per label: id_column, min_id, max_id, n_ids,
    n_missing (integers in range that never occur).
    """
    out = None
    for label, df in columns.items():
        col = df.columns[0]
        part = df.agg(
            F.min(col).cast("long").alias("min_id"),
            F.max(col).cast("long").alias("max_id"),
            F.countDistinct(col).cast("long").alias("n_ids"),
        ).select(
            F.lit(label).alias("id_column"),
            "min_id",
            "max_id",
            "n_ids",
            (F.col("max_id") - F.col("min_id") + 1 - F.col("n_ids")).alias("n_missing"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def band_share(
    ratings: DataFrame, lo: int = 3, hi: int = 4, value: str = "rating", weight: str | None = None
) -> DataFrame:
    """Share of valued rows whose whole-star bucket lies in [lo, hi], and the mode.

    Works on the value histogram, so the one-row result costs one small
    aggregation after the scan. mode_rating is the most common value, the
    lowest on ties.
    """
    hist = ratings.where(F.col(value).isNotNull()).groupBy(value).agg(_count(weight).alias("n"))
    stars = F.floor(F.col(value))
    in_band = (stars >= F.lit(lo)) & (stars <= F.lit(hi))
    return hist.agg(
        F.coalesce(F.sum(F.when(in_band, F.col("n"))), F.lit(0)).cast("long").alias("n_in_band"),
        F.sum("n").alias("_total"),
        F.max_by(F.col(value), F.struct(F.col("n"), -F.col(value))).alias("mode_rating"),
    ).select(
        "n_in_band",
        rnd(F.try_divide(F.col("n_in_band") * F.lit(100.0), F.col("_total")), 1).alias("pct"),
        "mode_rating",
    )


def rated_once(ratings: DataFrame, item: str = "movie_id", per_item: DataFrame | None = None) -> DataFrame:
    """One row: the number of titles with exactly one rating row.

    ``per_item`` (item, n) supplies rows per title already counted.
    """
    if per_item is None:
        per_item = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    return per_item.agg(F.count(F.when(F.col("n") == 1, F.lit(1))).alias("movies"))


def monthly_scale_mix(
    ratings: DataFrame, epoch: str = EPOCH, value: str = "rating", weight: str | None = None
) -> DataFrame:
    """Per UTC month: rows on whole stars, on fractions and without a value."""
    v = F.col(value)
    whole = v.isNotNull() & (v == F.floor(v))
    per = ratings.groupBy(period_start_epoch(epoch, "month").alias("_p")).agg(
        _count_if(whole, weight).cast("long").alias("n_whole"),
        _count_if(v.isNotNull() & ~whole, weight).cast("long").alias("n_fraction"),
        _count_if(v.isNull(), weight).cast("long").alias("n_null"),
    )
    return per.select(to_ts("_p").alias("mo"), "n_whole", "n_fraction", "n_null")


def late_arrivals(
    ratings: DataFrame, late_after_seconds: int = 86400, epoch: str = EPOCH
) -> DataFrame:
    """Per UTC year of the event: rows, late rows, the largest delay and rows
    received before they were made. Delay is whole seconds, rounded down."""
    delay = F.floor(
        (F.unix_micros("received_at") - F.col(epoch) * F.lit(1_000_000)) / F.lit(1_000_000)
    ).cast("long")
    return (
        ratings.select(period_start_epoch(epoch, "year").alias("_yr"), delay.alias("_delay"))
        .groupBy("_yr")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("_delay") > F.lit(late_after_seconds), F.lit(1))).alias(
                "late_rows"
            ),
            F.max("_delay").alias("max_delay_seconds"),
            F.count(F.when(F.col("_delay") < 0, F.lit(1))).alias("negative_rows"),
        )
        .select(
            to_ts("_yr").alias("yr"), "n", "late_rows", "max_delay_seconds", "negative_rows"
        )
    )


# Reference SQL (DuckDB) stating each sweep's result over tables registered
# under their export names; the tests compare the operators with it.

VALUE_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

FLOOR_HISTOGRAM_SQL = """
SELECT CAST(floor(rating) AS BIGINT) AS stars, count(*) AS n
FROM ratings GROUP BY 1
"""

PERIOD_PROFILE_SQL = """
SELECT date_trunc('year', make_timestamp(rated_epoch * 1000000)) AS yr,
       count(*) AS n,
       count(DISTINCT user_id) AS raters,
       round(count(*) / count(DISTINCT user_id), 1) AS per_rater,
       count(DISTINCT rating) AS distinct_values
FROM ratings GROUP BY 1
"""

PERIOD_VOLUME_SQL = """
SELECT date_trunc('month', make_timestamp(rated_epoch * 1000000)) AS mo, count(*) AS n
FROM ratings
WHERE make_timestamp(rated_epoch * 1000000) < TIMESTAMP '2000-01-01 00:00:00'
GROUP BY 1
"""

LOG_PROFILE_SQL = """
SELECT count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       min(rating) AS min_rating, max(rating) AS max_rating,
       make_timestamp(min(rated_epoch) * 1000000) AS first_at,
       make_timestamp(max(rated_epoch) * 1000000) AS last_at
FROM ratings
"""

ID_SHAPE_SQL = """
WITH ids AS (
  SELECT 'ratings.user_id' AS id_column, user_id AS id FROM ratings
  UNION ALL SELECT 'ratings.movie_id', movie_id FROM ratings
  UNION ALL SELECT 'movies.movie_id', movie_id FROM movies
  UNION ALL SELECT 'tags.user_id', user_id FROM tags
  UNION ALL SELECT 'tags.movie_id', movie_id FROM tags
)
SELECT id_column, min(id) AS min_id, max(id) AS max_id, count(DISTINCT id) AS n_ids,
       max(id) - min(id) + 1 - count(DISTINCT id) AS n_missing
FROM ids GROUP BY id_column
"""

BAND_SHARE_SQL = """
WITH v AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
     h AS (SELECT rating, count(*) AS n FROM v GROUP BY rating),
     b AS (SELECT count(*) FILTER (WHERE floor(rating) BETWEEN 3 AND 4) AS k, count(*) AS total FROM v)
SELECT k AS n_in_band,
       round(100.0 * k / nullif(total, 0), 1) AS pct,
       (SELECT rating FROM h ORDER BY n DESC, rating ASC LIMIT 1) AS mode_rating
FROM b
"""

RATED_ONCE_SQL = """
SELECT count(*) AS movies
FROM (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) = 1)
"""

TIME_SLICE_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(rated_epoch * 1000000) AS rated_at
FROM ratings
WHERE make_timestamp(rated_epoch * 1000000) < TIMESTAMP '1996-01-01 00:00:00'
"""

PREVIEW_SQL = """
SELECT user_id, movie_id, rating, rated_epoch, received_at FROM ratings
ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, rated_epoch NULLS FIRST,
         received_at NULLS FIRST, rating NULLS FIRST
LIMIT 10
"""

MONTHLY_SCALE_MIX_SQL = """
SELECT date_trunc('month', make_timestamp(rated_epoch * 1000000)) AS mo,
       count(*) FILTER (WHERE rating = floor(rating)) AS n_whole,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating <> floor(rating)) AS n_fraction,
       count(*) FILTER (WHERE rating IS NULL) AS n_null
FROM ratings GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT date_trunc('year', make_timestamp(rated_epoch * 1000000)) AS yr,
         CAST(floor((epoch_us(received_at) - rated_epoch * 1000000) / 1000000) AS BIGINT) AS delay
  FROM ratings
)
SELECT yr, count(*) AS n, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay < 0) AS negative_rows
FROM d GROUP BY yr
"""
