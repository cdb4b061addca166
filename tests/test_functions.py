"""Column expressions: rounding, eras, buckets, tokens and calendar periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starlog.functions import activity_bucket, epoch_of, era_of, period_start, rnd, split_tokens
from starlog.functions.rounding import mean_of_rounded
from starlog.functions.text import normalize_key


def test_rnd_rounds_the_stored_double_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.025,), (2.5,), (-2.5,), (4.995,), (0.125,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got == [1.02, 2.5, -2.5, 5.0, 0.13]
    assert [r[0] for r in df.select(rnd("x", 0)).collect()] == [1.0, 3.0, -3.0, 5.0, 0.0]


def test_mean_of_rounded_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)], "x double")
    assert df.agg(mean_of_rounded("x", 2)).first()[0] == 0.2
    empty = spark.createDataFrame([], "x double")
    assert empty.agg(mean_of_rounded("x", 2)).first()[0] is None


def test_era_edges(spark):
    times = [
        ("1997-07-31 23:59:59", "imported"),
        ("1997-08-15 00:00:00", None),
        ("1997-09-01 00:00:00", "native"),
        ("2003-02-18 00:00:00", "native"),
        ("2003-02-18 00:00:01", "half_star"),
        ("1995-10-01 00:00:00", "imported"),
    ]
    df = spark.createDataFrame([(epoch_of(t),) for t, _ in times], "e long")
    assert [r[0] for r in df.select(era_of("e")).collect()] == [e for _, e in times]


def test_activity_bucket_edges(spark):
    df = spark.createDataFrame([(n,) for n in (1, 49, 50, 199, 200, 999, 1000)], "n long")
    got = [r[0][0] for r in df.select(activity_bucket("n")).collect()]
    assert got == ["a", "a", "b", "b", "c", "c", "d"]


def test_split_tokens_keeps_every_piece(spark):
    df = spark.createDataFrame(
        [("Action|Comedy",), ("(no genres listed)",), ("",), (None,), ("Drama|Drama",), ("A||B",)],
        "g string",
    )
    got = [r[0] for r in df.select(split_tokens("g")).collect()]
    assert got == [["Action", "Comedy"], ["(no genres listed)"], [""], None, ["Drama", "Drama"], ["A", "", "B"]]


def test_period_start_is_utc_whatever_the_session_zone(spark):
    e = epoch_of("1999-12-31 23:30:00")
    df = spark.createDataFrame([(e,), (epoch_of("1969-12-31 12:00:00"),)], "e long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [
            r[0]
            for r in df.select(F.unix_seconds(period_start("e", "year"))).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [epoch_of("1999-01-01"), epoch_of("1969-01-01")]


def test_normalize_key():
    assert normalize_key("  Twist\t Ending ") == "twist ending"
    assert normalize_key("ＡＢＣ") == "abc"
    assert normalize_key("Café 🎬") == "café 🎬"
    assert normalize_key(None) is None
    assert normalize_key(" \t ") == ""


def test_epoch_of_reads_utc():
    assert epoch_of("1970-01-02") == 86400
    assert epoch_of(dt.date(1970, 1, 1)) == 0
