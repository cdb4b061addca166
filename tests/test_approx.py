"""Approximate answers against exact ones, within their stated bounds."""

from __future__ import annotations

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from starlog.operators import approx
from starlog.sources.tables import read_table

from tests.conftest import scale_dir


def _exact(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{folder}/ratings.parquet')")
    out = con.execute(sql).df()
    con.close()
    return out


def test_period_profile_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        folder = scale_dir(scale)
        got = approx.approx_period_profile(read_table(spark, folder, "ratings")).toPandas()
        exact = _exact(
            folder,
            "SELECT date_trunc('year', make_timestamp(rated_epoch * 1000000)) AS yr, count(*) AS n, "
            "count(DISTINCT user_id) AS raters, count(DISTINCT movie_id) AS titles FROM ratings GROUP BY 1",
        )
        both = got.merge(exact, on="yr", suffixes=("", "_x"))
        assert len(both) == len(exact) == len(got)
        assert (both["n"] == both["n_x"]).all()
        for c in ("raters", "titles"):
            assert ((both[c] - both[f"{c}_x"]).abs() <= 0.05 * both[f"{c}_x"]).all()


def test_median_rank_within_one_percent(spark):
    folder = scale_dir("sf0.01")
    ratings = read_table(spark, folder, "ratings")
    got = approx.approx_rating_median(ratings, floor=100).toPandas()
    values = ratings.where(F.col("rating").isNotNull()).select("movie_id", "rating").toPandas()
    assert len(got) > 0
    for row in got.itertuples():
        v = values.loc[values.movie_id == row.movie_id, "rating"].sort_values().to_numpy()
        assert len(v) == row.n_valued and row.n_valued >= 100
        lo, hi = (v < row.median_rating).sum(), (v <= row.median_rating).sum()
        target, slack = row.n_valued / 2, 0.01 * row.n_valued
        assert lo - slack <= target <= hi + slack


def _check_heavy_hitters(got: pd.DataFrame, exact: pd.DataFrame, share: float):
    n = exact["n"].sum()
    merged = exact.merge(got, on="movie_id", how="left")
    must = merged[merged["n"] >= share * n]
    assert must["n_rows"].notna().all()
    assert (merged.loc[merged["n_rows"].notna(), "n"] >= 0.9 * share * n).all()
    shown = merged[merged["n_rows"].notna()]
    assert (shown["n_rows"] <= shown["n"]).all()
    assert (shown["n"] - shown["n_rows"] <= 0.001 * n).all()


def test_heavy_hitters_on_the_log(spark):
    for scale in ("sf0.01", "odd"):
        folder = scale_dir(scale)
        got = approx.approx_top_titles(read_table(spark, folder, "ratings"), 0.01).toPandas()
        exact = _exact(folder, "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id")
        _check_heavy_hitters(got, exact, 0.01)


def test_heavy_hitters_with_a_tiny_summary(spark):
    # Many distinct ids spread over partitions force the summary to evict.
    rows = [(i % 5000,) for i in range(60000)] + [(7,)] * 9000 + [(11,)] * 700
    df = spark.createDataFrame(rows, "movie_id long").repartition(6)
    got = approx.approx_top_titles(df, share=0.005).toPandas()
    exact = pd.DataFrame(rows, columns=["movie_id"]).value_counts().rename("n").reset_index()
    n = exact["n"].sum()
    merged = exact.merge(got, on="movie_id", how="left")
    assert merged.loc[merged["n"] >= 0.005 * n, "n_rows"].notna().all()
    shown = merged[merged["n_rows"].notna()]
    assert (shown["n_rows"] <= shown["n"]).all()
    assert (shown["n"] - shown["n_rows"] <= n / 2001).all()
