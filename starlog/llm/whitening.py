"""Whitening embeddings: directions of greatest spread, scaled to a variance of one.

Entries are rounded down to a fixed grid, so their sums and products are whole numbers and
add up exactly, in whatever order tasks finish. The scatter matrix is therefore exact, and
its leading components come from its exact polynomial (see ``exact_spectrum``). Only that
matrix, whose size is the vectors' length, reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.llm.exact_spectrum import (
    characteristic_polynomial,
    eigenvectors,
    leading_roots,
)

COMPONENTS = 8

# Steps of the grid per unit.
GRID = 1024

# Exact totals leave the tasks in digits of this many bits, which Spark can add up.
_DIGIT = 40


def _finite(vector: Column) -> Column:
    """Whether a vector has entries, all of them numbers that the grid can hold."""
    numbers = F.forall(
        vector,
        lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * GRID < float("inf")), F.lit(False)),
    )
    return F.coalesce(numbers & (F.size(vector) > 0), F.lit(False))


def on_grid(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of whole numbers, in doubles."""
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * GRID)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers as Python integers, without any rounding.

    Where a double could not hold a sum, the larger factor is split into high and low parts.
    """
    most = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    if most[0] * most[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64).astype(object)
    if most[0] < most[1]:
        return exact_product(b.T, a.T).T
    half = 1 << (most[0].bit_length() + 1) // 2
    high = a // half
    return exact_product(high, b) * half + exact_product(a - high * half, b)


@dataclass(frozen=True)
class Scatter:
    """Number of vectors, their sums per dimension and the sums of all products."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def centred(self) -> np.ndarray:
        """n^2 times the covariance, in whole numbers."""
        return self.n * self.products - np.outer(self.sums, self.sums)


def measure_scatter(vectors: DataFrame, vector: str) -> Scatter | None:
    """The exact scatter of the vectors of the most frequent length, the greater one if two
    are equally frequent; None without vectors."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, own in batch["vector"].groupby(batch["vector"].map(len)):
                # A leading 1 makes the count and the sums part of the products.
                rows = np.pad(on_grid(own), ((0, 0), (1, 0)), constant_values=1)
                totals[size] = totals.get(size, 0) + exact_product(rows.T, rows)
        for size, total in totals.items():
            rest, digit = total.ravel(), 0
            while rest.any():
                # The highest digit keeps the sign.
                last = max(abs(x) for x in rest) < 1 << _DIGIT
                value = rest if last else rest % (1 << _DIGIT)
                yield pd.DataFrame(
                    {"size": size, "cell": np.arange(len(rest)), "digit": digit, "value": value.astype(np.int64)}
                )
                rest, digit = (rest - value) // (1 << _DIGIT), digit + 1

    cells = (
        vectors.select(F.col(vector).alias("vector"))
        .mapInPandas(add_up, "size int, cell int, digit int, value long")
        .groupBy("size", "cell", "digit")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    if not len(cells):
        return None
    counts = cells[cells["cell"] == 0].groupby("size")["value"].sum()
    size = max(counts.index, key=lambda s: (counts[s], s))
    total = np.zeros((size + 1) ** 2, object)
    for cell, digit, value in cells.loc[cells["size"] == size, ["cell", "digit", "value"]].itertuples(index=False):
        total[cell] += int(value) << _DIGIT * int(digit)
    total = total.reshape(size + 1, size + 1)
    return Scatter(int(total[0, 0]), total[0, 1:], total[1:, 1:])


@dataclass(frozen=True)
class Whitening:
    """What was learned: a row of ``weights`` per component, largest variance first.

    ``explained`` is each component's share of the variance; ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors differs from the
    identity, computed from the exact covariance and the weights as they are stored.
    """

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: list[float]
    identity_error: float

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows, from vectors on the grid."""
        mean = np.array([s / self.n for s in self.sums], np.float64)
        return (rows - mean) @ self.weights.T

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * entry - sum of entries)^2, exactly."""
        if np.abs(rows).max(initial=0) ** 2 * rows.shape[1] < 1 << 53:
            squares = (rows * rows).sum(axis=1).astype(np.int64).tolist()
        else:
            squares = [exact_product(row[None], row[:, None])[0, 0] for row in rows]
        crossed = exact_product(rows, self.sums[:, None])[:, 0]
        own = int(self.sums @ self.sums)
        return [self.n**2 * a - 2 * self.n * b + own for a, b in zip(squares, crossed, strict=True)]


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from all ``vectors``, which must hold finite numbers only.

    There are fewer components where the vectors spread in fewer directions, and none if
    all are equal. None without vectors.
    """
    scatter = measure_scatter(vectors, vector)
    if scatter is None:
        return None
    matrix = scatter.centred()
    trace = int(np.trace(matrix))
    roots = leading_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    found = eigenvectors(matrix, roots)
    with localcontext(prec=60):
        weights = np.array(
            [[float(x * scatter.n / root.sqrt()) for x in v] for v, root in zip(found, roots, strict=True)]
        ).reshape(len(roots), len(matrix))
        exact = np.array([[Decimal(w) for w in row] for row in weights], object).reshape(weights.shape)
        error = exact @ matrix @ exact.T / Decimal(scatter.n**2) - np.eye(len(roots), dtype=int) if roots else exact
        return Whitening(
            scatter.n,
            scatter.sums,
            weights,
            [float(root / trace) for root in roots],
            max((float(abs(x)) for x in error.ravel()), default=0.0),
        )


def whiten_vectors(
    vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, Whitening | None]:
    """The whitened vectors and what was learned from them.

    One row per usable row of ``vectors``: its key, whitened (an array with one number per
    component) and deviation, the exact squared distance from the mean times n^2, as text.
    Rows are dropped if their vector is null, empty, holds null or non-finite entries, or
    has another length than most. Repeated rows all count. Other columns are ignored.
    """
    rows = vectors.where(_finite(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    learned = fit_whitening(rows, "vector", components)
    key_type = vectors.schema[key].dataType.simpleString()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                grid = on_grid(batch["vector"])
                yield pd.DataFrame(
                    {
                        "key": batch["key"],
                        "whitened": list(learned.whiten(grid)),
                        "deviation": [str(d) for d in learned.deviations(grid)],
                    }
                )

    whitened = rows.where(F.size("vector") == (len(learned.sums) if learned else -1)).mapInPandas(
        apply, f"key {key_type}, whitened array<double>, deviation string"
    )
    return whitened.withColumnRenamed("key", key), learned


def whitening_report(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Besides the whitened value: the number of vectors, the component's share of the
    variance, the remaining error of the whole transformation, and the vector's deviation.
    ``deviation`` is null where it exceeds 64 bits; ``deviation_text`` holds it in full.
    """
    whitened, learned = whiten_vectors(vectors, components)
    explained = F.array(*(F.lit(e) for e in learned.explained)) if learned else F.array().cast("array<double>")
    return whitened.select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation"
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(learned.n if learned else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).cast("double").alias("explained"),
        F.lit(learned.identity_error if learned else 0.0).alias("identity_error"),
        F.col("deviation").alias("deviation_text"),
    )
