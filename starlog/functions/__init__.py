"""Column expressions shared by the operators."""

from starlog.functions.buckets import ACTIVITY_EDGES, ACTIVITY_LABELS, activity_bucket
from starlog.functions.calendar import (
    SECONDS_PER_DAY,
    epoch_of,
    period_start,
    period_start_epoch,
    to_ts,
)
from starlog.functions.eras import DEFAULT_ERAS, HALF_STAR, IMPORTED, NATIVE, Era, era_of
from starlog.functions.labels import split_tokens
from starlog.functions.rounding import mean_of_rounded, rnd

__all__ = [
    "ACTIVITY_EDGES",
    "ACTIVITY_LABELS",
    "DEFAULT_ERAS",
    "Era",
    "HALF_STAR",
    "IMPORTED",
    "NATIVE",
    "SECONDS_PER_DAY",
    "activity_bucket",
    "epoch_of",
    "era_of",
    "mean_of_rounded",
    "period_start",
    "period_start_epoch",
    "rnd",
    "split_tokens",
    "to_ts",
]
