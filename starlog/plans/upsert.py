"""The latest-rating table, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.calendar import to_ts
from starlog.operators.quality import latest_state
from starlog.sources.parts import PartedTable

_STATE = "user_id long, movie_id long, rating double, rated_epoch long, received_at timestamp"


def merge_latest(
    spark: SparkSession, target: str, batch: DataFrame, batch_tag: str, buckets: int = 128
) -> DataFrame:
    """Merge a batch of raw rating rows into the stored latest-rating table.

    The table is stored in hash buckets of users, and a batch rewrites only the
    buckets of its own users. ``buckets`` must be the same for every batch of a table;
    choose it so that one bucket is quick to rewrite.

    The stored table keeps event and arrival time for later tie-breaks. A
    batch already recorded under ``batch_tag`` is skipped; and since the
    merge keeps the greatest (event time, arrival time, rating) per key,
    replaying any batch, in any split or order, leaves the table unchanged.
    Returns user_id, movie_id, rating, rated_at.
    """
    table = PartedTable(spark, target, _STATE)
    if not table.has_tag(batch_tag):
        rows = batch.where(F.col("rating").isNotNull()).select(
            "user_id", "movie_id", "rating", "rated_epoch", "received_at"
        )
        bucket = F.pmod(F.hash("user_id"), F.lit(buckets))
        table.merge(rows, bucket, latest_state, table.next_version(), batch_tag)
    return current_latest(spark, target)


def current_latest(spark: SparkSession, target: str) -> DataFrame:
    stored = PartedTable(spark, target, _STATE).read()
    return stored.select("user_id", "movie_id", "rating", to_ts("rated_epoch").alias("rated_at"))
