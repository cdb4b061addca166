"""Title and rater effects: what a rating owes to the title and what to the person.

A rating is taken as the mean of the log plus an effect of its title plus one of its
rater. The effects minimise the squared error plus a penalty on their own squares, so
that titles and raters with few ratings stay near the mean. For given title effects the
best rater effects follow directly, which leaves one linear system over the titles. It is
solved by conjugate gradients: each step passes once over the log's (rater, title) counts
and stores its vectors, so a lost executor costs one step at most. A rater's counts lie in one
row, and the titles' vector is broadcast, so that a step shuffles sums per title only, of which
there is one per title and core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.functions.buckets import activity_bucket
from starlog.operators.dimension import ITEM
from starlog.operators.quality import on_scale
from starlog.sources.store import bucketed, read_stored, stored_path, table_sink

RATER = "user_id"

# Weight of the squared effects against the squared errors.
PENALTY = 5

# The remaining imbalance, against that at the start, at which the solver stops.
PRECISION = 1e-11

# A log that needs more steps than this is refused rather than answered roughly.
MAX_STEPS = 500

# Ratings per bucket, while there are fewer buckets than shuffle partitions.
BUCKET_ROWS = 100_000


@dataclass(frozen=True)
class Effects:
    """``titles`` and ``raters`` hold one row per id: n_used and total of its ratings, and
    its effect; ``raters`` also has titles_total, the sum of its titles' effects over its
    ratings."""

    mean: float
    titles: DataFrame
    raters: DataFrame


def _stored(df: DataFrame, target: str, name: str) -> DataFrame:
    return read_stored(df.sparkSession, table_sink(df, stored_path(target, name)))


def _rater_part(cells: DataFrame, total: Column, penalty: float) -> DataFrame:
    """Per rater ``part``: the sum of ``total`` over its cells, shrunk by the penalty."""
    return cells.groupBy(RATER).agg((F.sum(total) / (F.sum("n") + penalty)).alias("part"))


def _met_raters(cells: DataFrame, raters: DataFrame) -> DataFrame:
    """Per title ``met``: the sum of its raters' parts over its ratings."""
    return cells.join(raters, RATER).groupBy(ITEM).agg(F.sum(F.col("n") * F.col("part")).alias("met"))


def _shares(penalty: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows of user_id, movie_id, n and way, rater after rater, into the title's ``met``:
    n times the rater's part, which is the mean way of their ratings, shrunk by the penalty."""

    def met(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        n, way = rows["n"].to_numpy(), rows["way"].to_numpy()
        part = np.add.reduceat(n * way, starts) / (np.add.reduceat(n, starts) + penalty)
        shares = n * np.repeat(part, np.diff(starts, append=len(n)))
        return pa.record_batch({ITEM: rows[ITEM].combine_chunks(), "met": shares})

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            raters = rows[RATER].to_numpy()
            starts = np.flatnonzero(np.append(True, raters[1:] != raters[:-1])) if len(raters) else []
            # The last rater may go on in the next batch.
            if len(starts) > 1:
                yield met(rows[: starts[-1]], starts[:-1])
                rows = rows[starts[-1] :]
            rest = rows
        if rest is not None and rest.num_rows:
            yield met(rest, np.array([0]))

    return shares


def _met_way(histories: DataFrame, ways: DataFrame, penalty: float) -> DataFrame:
    """Per title ``met`` for the titles' ``way``; ``histories`` has one row per rater."""
    rows = histories.select(RATER, F.inline("cells")).join(F.broadcast(ways), ITEM)
    met = rows.select(RATER, ITEM, "n", "way").mapInArrow(_shares(penalty), f"{ITEM} long, met double")
    # One task per core adds up all it reads before it shuffles anything.
    cores = histories.sparkSession.sparkContext.defaultParallelism
    return met.coalesce(cores).groupBy(ITEM).agg(F.sum("met").alias("met"))


def _solve_titles(cells: DataFrame, target: str, penalty: float, precision: float) -> DataFrame:
    """Per title its effect, by conjugate gradients scaled by the titles' weights."""
    own = cells.groupBy(ITEM).agg(
        (F.sum("n") + penalty).cast("double").alias("weight"), F.sum("excess").alias("excess")
    )
    start = own.join(_met_raters(cells, _rater_part(cells, F.col("excess"), penalty)), ITEM).select(
        ITEM,
        "weight",
        F.lit(0.0).alias("effect"),
        (F.col("excess") - F.col("met")).alias("rest"),
        ((F.col("excess") - F.col("met")) / F.col("weight")).alias("way"),
    )
    histories = cells.groupBy(RATER).agg(F.collect_list(F.struct(ITEM, "n")).alias("cells"))
    histories = _stored(histories, target, "histories")
    state, first = start, None
    for step in range(MAX_STEPS):
        state = _stored(state, target, f"steps/{step}-state")
        met = _met_way(histories, state.select(ITEM, "way"), penalty)
        moved = _stored(
            state.join(met, ITEM).withColumn("turn", F.col("weight") * F.col("way") - F.col("met")),
            target,
            f"steps/{step}-moved",
        )
        rest, turn = F.col("rest"), F.col("turn")
        size, along, cross, square = moved.agg(
            F.sum(rest * rest / F.col("weight")),
            F.sum(F.col("way") * turn),
            F.sum(rest * turn / F.col("weight")),
            F.sum(turn * turn / F.col("weight")),
        ).first()
        first = size if first is None else first
        if not size or size <= precision**2 * first:
            return state.select(ITEM, "effect")
        length = size / along
        left = max(0.0, size - 2 * length * cross + length**2 * square)
        rest = rest - length * turn
        state = moved.select(
            ITEM,
            "weight",
            (F.col("effect") + length * F.col("way")).alias("effect"),
            rest.alias("rest"),
            (rest / F.col("weight") + left / size * F.col("way")).alias("way"),
        )
    raise RuntimeError(f"the effects did not settle within {MAX_STEPS} steps")


def fit_effects(
    log: DataFrame, target: str, penalty: float = PENALTY, precision: float = PRECISION
) -> Effects:
    """Fit the effects of ``log`` (user_id, movie_id, rating without NULLs) and store them
    as ``titles`` and ``raters`` under ``target``. Repeated rows count as often as they occur."""
    mean, size = log.agg(F.avg("rating"), F.count(F.lit(1))).first()
    mean = mean or 0.0
    partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(rows: DataFrame) -> DataFrame:
        counted = rows.groupBy(RATER, ITEM).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        return counted.withColumn("excess", F.col("total") - F.col("n") * mean)

    rows = log.select(RATER, ITEM, "rating")
    with bucketed(rows, target, RATER, min(partitions, 1 + size // BUCKET_ROWS), count) as cells:
        effects = _solve_titles(cells, target, penalty, precision)
        sums = F.sum("n").alias("n_used"), F.sum("total").alias("total")
        titles = _stored(cells.groupBy(ITEM).agg(*sums).join(effects, ITEM), target, "titles")
        met = F.sum(F.col("n") * F.col("effect"))
        raters = cells.join(F.broadcast(titles.select(ITEM, "effect")), ITEM).groupBy(RATER).agg(
            *sums,
            met.alias("titles_total"),
            ((F.sum("excess") - met) / (F.sum("n") + penalty)).alias("effect"),
        )
        return Effects(mean, titles, _stored(raters, target, "raters"))


def title_quality(effects: Effects) -> DataFrame:
    """Per title its number of ratings, their mean, and the mean that average raters
    would give: movie_id, n_used, raw_avg, adjusted_avg."""
    return effects.titles.select(
        ITEM,
        "n_used",
        (F.col("total") / F.col("n_used")).alias("raw_avg"),
        (F.col("effect") + effects.mean).alias("adjusted_avg"),
    )


def harshness(effects: Effects, ratings: DataFrame) -> DataFrame:
    """Per activity bucket, whether its raters pick weaker titles or judge more harshly.

    Raters are bucketed by all their rows in ``ratings``. titles_avg is what average
    raters would give the titles they rated, raters_avg what they would give average
    titles; both are means over the bucket's ratings, like avg_rating.
    """
    activity = ratings.groupBy(RATER).agg(activity_bucket(F.count(F.lit(1))).alias("bucket"))
    n = F.sum("n_used")
    return (
        effects.raters.join(activity, RATER)
        .groupBy("bucket")
        .agg(
            n.alias("n_used"),
            (F.sum("total") / n).alias("avg_rating"),
            (F.sum("titles_total") / n + effects.mean).alias("titles_avg"),
            (F.sum(F.col("n_used") * F.col("effect")) / n + effects.mean).alias("raters_avg"),
        )
    )
