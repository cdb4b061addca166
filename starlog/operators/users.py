"""The one-row-per-account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.functions.buckets import activity_bucket
from starlog.functions.calendar import epoch_of, to_ts
from starlog.functions.eras import SEAM_AFTER, SEAM_BEFORE

EPOCH = "rated_epoch"


def user_dim(
    ratings: DataFrame, tags: DataFrame, before=SEAM_BEFORE, after=SEAM_AFTER, epoch: str = EPOCH
) -> DataFrame:
    """One row per account found in ratings or tags.

    Columns: user_id, n_ratings, first_at, last_at, avg_rating (unrounded),
    bucket, spans_seam (first before ``before`` and last on or after
    ``after``), n_tags. Both logs are reduced to user grain before the full
    outer join.
    """
    r = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_nr"),
        F.min(epoch).alias("_first"),
        F.max(epoch).alias("_last"),
        F.avg("rating").alias("avg_rating"),
    )
    t = tags.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nt"))
    both = r.join(t, "user_id", "full_outer")
    n = F.coalesce(F.col("_nr"), F.lit(0)).cast("long")
    spans = (F.col("_first") < F.lit(epoch_of(before))) & (F.col("_last") >= F.lit(epoch_of(after)))
    return both.select(
        "user_id",
        n.alias("n_ratings"),
        to_ts("_first").alias("first_at"),
        to_ts("_last").alias("last_at"),
        "avg_rating",
        activity_bucket(n).alias("bucket"),
        F.coalesce(spans, F.lit(False)).alias("spans_seam"),
        F.coalesce(F.col("_nt"), F.lit(0)).cast("long").alias("n_tags"),
    )


# Reference SQL (DuckDB) for the account dimension.

USER_DIM_SQL = """
WITH r AS (SELECT user_id, count(*) AS n, min(rated_epoch) AS f, max(rated_epoch) AS l, avg(rating) AS a
           FROM ratings GROUP BY user_id),
     t AS (SELECT user_id, count(*) AS n FROM tags GROUP BY user_id),
     u AS (SELECT user_id FROM r UNION SELECT user_id FROM t)
SELECT u.user_id, coalesce(r.n, 0) AS n_ratings,
       make_timestamp(r.f * 1000000) AS first_at, make_timestamp(r.l * 1000000) AS last_at,
       r.a AS avg_rating,
       CASE WHEN coalesce(r.n, 0) < 50 THEN 'a: 20-49' WHEN r.n < 200 THEN 'b: 50-199'
            WHEN r.n < 1000 THEN 'c: 200-999' ELSE 'd: 1000+' END AS bucket,
       coalesce(make_timestamp(r.f * 1000000) < TIMESTAMP '1997-08-01 00:00:00'
                AND make_timestamp(r.l * 1000000) >= TIMESTAMP '1997-09-01 00:00:00', false) AS spans_seam,
       coalesce(t.n, 0) AS n_tags
FROM u LEFT JOIN r ON r.user_id = u.user_id LEFT JOIN t ON t.user_id = u.user_id
"""
