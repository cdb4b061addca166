"""Small made-up tables of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA)


def clustered(seed: int, groups: int, size: int, spread: float, width: int = 16) -> list[tuple]:
    """Vectors scattered around a few centres, with two labels in turn."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=width)
        for _ in range(size):
            vector = centre + spread * np.linalg.norm(centre) / np.sqrt(width) * rng.normal(size=width)
            rows.append((len(rows), vector.astype(np.float32).tolist(), g % 2))
    return rows


def odd_rows(width: int = 16) -> list[tuple]:
    """Nulls in every column, vectors without direction, other lengths and repeated rows."""
    one = [1.0] * width
    return [
        (900, None, 1), (901, [None, *one[1:]], 1), (902, [NAN, *one[1:]], 1), (903, [INF, *one[1:]], 1),
        (904, [0.0] * width, 1), (905, [], 1), (906, one, None), (None, one, 0), (907, one, 0), (907, one, 0),
        (908, [2.0, 2.0], 0), (909, [1.0, 1.0], 0), (910, [3e38] * width, 0),
    ]


def with_clashing_names(df: DataFrame) -> DataFrame:
    names = "key vector node cell cells links copies component hash_1 table own place n deviation".split()
    return df.withColumns({name: F.lit(f"own {name}") for name in names})
