"""A quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning needs no reliable bad examples. With a class prior p and
a loss, the risk of a scorer is p * (loss of positives as good) plus the loss of bad
texts as bad, and the latter is estimated as (loss of unlabelled texts as bad) minus
p * (loss of positives as bad). That estimate can only be negative by overfitting, so
it is held at zero.

With the squared loss and a scorer that is linear in the features, both terms depend
on the data only through first and second moments. These are summed in one pass over
all documents, so training sees the whole corpus and takes place on a small matrix.

The class prior is estimated from the same moments, so labels of bad texts are never
needed. Where good and bad texts can be told apart, the density of positives over that
of all texts is 1 / p on good texts and 0 on bad ones, and its mean over the positives
is 1 / p. The linear function of the features that comes closest to that ratio follows
from the moments; a poor fit makes p too large, which keeps texts rather than drops them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.llm.tables import store

# A text is predicted to be good from this score on.
THRESHOLD = 0.7

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_RIDGE = 1e-3
_STEPS = 2_000


def text_features(text: str | None) -> np.ndarray:
    """What the scorer sees of a whole text, each number between 0 and 1.

    Shares of capitals among letters, of symbols, exclamation marks and digits per
    word, of words equal to the one before, of distinct words and lines, how far the
    text can be compressed, its length and its mean word length. Ratios in which bad
    texts differ by orders of magnitude also enter as saturating steps.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(_WIDTH)
    n = len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    ratios = np.array(
        [
            capitals / max(1, capitals + small),
            counts[_SYMBOLS].sum() / n,
            counts[33] / n,
            counts[48:58].sum() / n,
            sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines),
        ]
    )
    shape = [
        len(set(words)) / n,
        min(1.0, len(zlib.compress(raw, 1)) / len(raw)),
        min(1.0, np.log1p(n) / 12),
        min(1.0, len(raw) / n / 20),
        min(1.0, 20 / n),
    ]
    return np.concatenate(
        [[1.0], np.minimum(1, ratios), np.minimum(1, 5 * ratios), np.minimum(1, 20 * ratios), shape]
    )


_WIDTH = 1 + 3 * 6 + 5


@dataclass(frozen=True)
class Moments:
    """Mean of the features and of their products over some texts."""

    mean: np.ndarray
    products: np.ndarray

    def risk(self, weights: np.ndarray, target: int) -> float:
        """Mean squared loss of the scores against ``target``, a quarter so that the
        wrong answer costs 1."""
        squares = weights @ self.products @ weights
        return float(squares - 2 * target * (weights @ self.mean) + 1) / 4

    def slope(self, weights: np.ndarray, target: int) -> np.ndarray:
        return (self.products @ weights - target * self.mean) / 2


def estimate_prior(positive: Moments, unlabelled: Moments) -> float:
    """The share of good texts among the unlabelled ones."""
    weighed = unlabelled.products + _RIDGE * np.eye(len(unlabelled.mean))
    ratio = np.linalg.solve(weighed, positive.mean)
    return min(1.0, 1 / float(ratio @ positive.mean))


def fit(positive: Moments, unlabelled: Moments, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk, by gradient descent.

    While the estimated loss on bad texts is negative, only its own slope is
    followed, upwards, as it has been fitted too closely.
    """
    weights = np.zeros(len(positive.mean))
    width = np.linalg.eigvalsh(unlabelled.products + prior * positive.products)[-1]
    momentum = np.zeros_like(weights)
    for _ in range(_STEPS):
        bad = unlabelled.risk(weights, -1) - prior * positive.risk(weights, -1)
        bad_slope = unlabelled.slope(weights, -1) - prior * positive.slope(weights, -1)
        if bad < 0:
            slope = -bad_slope
        else:
            slope = prior * positive.slope(weights, 1) + bad_slope + _RIDGE * weights
        momentum = 0.9 * momentum - slope / width
        weights = weights + momentum
    return weights


def held_out(key: Column) -> Column:
    """A fixed quarter of the documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _features(docs: DataFrame, key: str, text: str) -> DataFrame:
    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).astype(np.float32) for t in texts])

    return docs.select(F.col(key).alias("key"), features(F.col(text)).alias("features"))


def train(rows: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> np.ndarray:
    """Weights learned from (key, features) rows and the labels of some of them.

    Rows labelled 1 are the trusted positives, also if another label of theirs differs;
    all rows that are not held out are the unlabelled texts. Other labels are not used.
    Without any positive all weights are 0.
    """
    trusted = labels.where((F.col(label) == 1) & ~held_out(F.col(key)))
    known = trusted.select(F.col(key).alias("labelled")).distinct()
    seen = rows.where(~held_out(F.col("key"))).join(known, F.col("key") == F.col("labelled"), "left")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, _WIDTH, _WIDTH))
        for batch in batches:
            x = np.stack([*batch["features"], np.zeros(_WIDTH)]).astype(np.float64)
            good = np.append(batch["good"].to_numpy(bool), False)
            sums += [x.T @ x, x[good].T @ x[good]]
        yield pd.DataFrame({"cell": np.arange(sums.size), "total": sums.ravel()})

    totals = (
        seen.select("features", F.col("labelled").isNotNull().alias("good"))
        .mapInPandas(add_up, "cell int, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    sums = np.zeros(2 * _WIDTH * _WIDTH)
    for row in totals:
        sums[row["cell"]] = row["total"]
    unlabelled, positive = sums.reshape(2, _WIDTH, _WIDTH)
    # The first feature is 1 in every text with words, so its products are plain sums.
    if not positive[0, 0]:
        return np.zeros(_WIDTH)
    good, every = (Moments(s[0] / s[0, 0], s / s[0, 0]) for s in (positive, unlabelled))
    return fit(good, every, estimate_prior(good, every))


def _score(features: Column, weights: np.ndarray) -> Column:
    """The scorer's estimate of the chance that a text is good: its output, which is
    trained towards 1 and -1, moved to the range from 0 to 1."""
    output = sum((F.get(features, i) * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (1 + output) / 2))


def score_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its key, whether its label was held out, its score
    (0 to 1, higher is better) and the predicted class.

    Scores depend on the text alone. Null and blank texts score 0.5. Other columns are
    ignored.
    """
    rows = store(_features(docs, key, text), "quality-features")
    score = _score(F.col("features"), train(rows, labels, key=key))
    return rows.select(
        F.col("key").alias(key), held_out(F.col("key")).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the rows whose text is predicted to be bad; all columns stay.

    Without any positive to learn from no text can be called bad, and all rows stay.
    The features are computed a second time where the texts lie, which is cheaper
    than moving the texts to their scores.
    """
    weights = train(store(_features(docs, key, text), "quality-features"), labels, key=key)
    if not weights.any():
        return docs

    @F.pandas_udf("boolean")
    def is_good(texts: pd.Series) -> pd.Series:
        outputs = [text_features(t).astype(np.float32) @ weights for t in texts]
        return pd.Series((1 + np.array(outputs, dtype=float)) / 2 >= THRESHOLD)

    return docs.where(is_good(F.col(text)))
