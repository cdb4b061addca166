"""UTC calendar arithmetic on epoch-second columns.

Logs store event time as whole seconds since 1970-01-01 UTC. Keeping
predicates on the stored long column lets Parquet skip row groups
(the comparison reaches the scan as a pushed filter), and computing calendar
periods with date functions on day numbers keeps results independent of the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

_UNITS = ("year", "quarter", "month", "week", "day")


def epoch_of(value: str | _dt.date | _dt.datetime) -> int:
    """Epoch seconds of a UTC instant given as ISO text, a date or a datetime.

    ``"1997-08-01"`` means midnight UTC; naive datetimes are read as UTC.
    """
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp())
    if isinstance(value, _dt.date):
        return int(
            _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc).timestamp()
        )
    raise TypeError(f"not a time: {value!r}")


def to_ts(epoch: Column | str) -> Column:
    """Epoch seconds as a timestamp instant."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.timestamp_seconds(c)


def ts_to_epoch(ts: Column | str) -> Column:
    """A timestamp instant as whole epoch seconds, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(1_000_000)).cast("long")


def day_number(epoch: Column | str) -> Column:
    """Days since 1970-01-01 of an epoch-second value, rounded down."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.floor(c / F.lit(SECONDS_PER_DAY)).cast("int")


def period_start_epoch(epoch: Column | str, unit: str) -> Column:
    """Epoch seconds of the start of the UTC calendar period holding ``epoch``."""
    unit = unit.lower()
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {_UNITS}, got {unit!r}")
    days = day_number(epoch)
    if unit == "day":
        return (days.cast("long") * F.lit(SECONDS_PER_DAY)).cast("long")
    start = F.trunc(F.date_from_unix_date(days), unit)
    return (F.unix_date(start).cast("long") * F.lit(SECONDS_PER_DAY)).cast("long")


def period_start(epoch: Column | str, unit: str) -> Column:
    """Start instant of the UTC calendar period holding ``epoch``."""
    return F.timestamp_seconds(period_start_epoch(epoch, unit))


def add_months_epoch(epoch: Column, months: Column | int) -> Column:
    """Epoch seconds of a month start moved by a number of months (UTC)."""
    m = F.lit(months) if isinstance(months, int) else months
    d = F.add_months(F.date_from_unix_date(day_number(epoch)), m)
    return (F.unix_date(d).cast("long") * F.lit(SECONDS_PER_DAY)).cast("long")
