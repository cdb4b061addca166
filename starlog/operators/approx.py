"""Approximate profiles for logs too large for exact answers.

Each keeps a bounded summary per group: HyperLogLog++ sketches for distinct
counts, a quantile digest for medians and a mergeable frequent-items summary
for heavy hitters. All are partial aggregates, combined after the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starlog.functions.calendar import period_start

ITEM = "movie_id"


def approx_period_profile(
    ratings: DataFrame, unit: str = "year", rsd: float = 0.01, epoch: str = "rated_epoch"
) -> DataFrame:
    """Per UTC period: exact rows and HyperLogLog++ estimates of distinct raters
    and titles with relative standard deviation ``rsd``."""
    return ratings.groupBy(period_start(epoch, unit).alias("yr")).agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("user_id", rsd).alias("raters"),
        F.approx_count_distinct(ITEM, rsd).alias("titles"),
    )


def approx_rating_median(
    ratings: DataFrame, floor: int = 100, accuracy: int = 1000, value: str = "rating"
) -> DataFrame:
    """Per title with at least ``floor`` valued rows: n_valued and a median
    whose rank is within n_valued / accuracy of the true median rank."""
    return (
        ratings.where(F.col(value).isNotNull())
        .groupBy(ITEM)
        .agg(
            F.count(F.lit(1)).alias("n_valued"),
            F.percentile_approx(value, 0.5, accuracy).alias("median_rating"),
        )
        .where(F.col("n_valued") >= F.lit(floor))
    )


_SUMMARY = StructType([StructField(ITEM, LongType(), True), StructField("cnt", LongType(), False)])


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep a frequent-items summary within ``capacity`` counters.

    Subtracting the (capacity+1)-th largest count from every counter and
    dropping those left at zero or below is the Misra-Gries reduction: each
    estimate stays at or below the true count and falls short of it by at most
    (rows seen) / (capacity + 1).
    """
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    kept = counts - cut
    return kept[kept > 0]


def _frequent_items(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[ITEM].value_counts(dropna=True).astype("int64")
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame({ITEM: summary.index.astype("int64"), "cnt": summary.to_numpy(dtype="int64")})
        yield out

    return summarize


def approx_top_titles(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all rows, found in one bounded pass.

    Each partition streams its ids through a Misra-Gries summary of 10 / share
    counters (at least 1,000); the summaries are summed per title after one
    shuffle of at most that many rows per partition. Every estimate n_rows is
    at or below the true count and at most N / (counters + 1) under it, so
    keeping estimates of at least share * N less that error returns every
    title at the share and none far below it.
    """
    capacity = max(1_000, math.ceil(10 / share))
    summaries = ratings.select(ITEM).mapInPandas(_frequent_items(capacity), _SUMMARY)
    total = ratings.select(F.count(F.lit(1)).alias("n")).scalar()
    cut = total * F.lit(float(share)) - total / F.lit(float(capacity + 1))
    return (
        summaries.groupBy(ITEM)
        .agg(F.sum("cnt").cast("long").alias("n_rows"))
        .where(F.col("n_rows") >= cut)
    )
