"""Mixing sources to target weights by thresholds on a hash.

Each source has a budget of words. A document takes part when its hash lies under
its source's threshold, so the choice is repeatable and needs no sort. The threshold
is found from histograms of words by source and hash bucket: the budget runs out in
one bucket, only that bucket is divided further, and after a few such steps the cell
in question holds next to nothing. Sources whose budget exceeds their size are taken
whole once or more, and the threshold decides on the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlog.llm.tables import free_name, store
from starlog.llm.text import word_count

# A source may be repeated at most this many times.
MAX_REPEATS = 3

# Weights given to the sources in turn when none are stated.
WEIGHT_CYCLE = (5, 2, 1)

# Three histograms of 4,096 buckets tell 2^36 hash cells apart in every source.
_BITS = 12
_LEVELS = 3


def _cell(place: Column, level: int) -> Column:
    """The leading hash bits that ``level`` histograms have told apart."""
    return F.shiftrightunsigned(place, 64 - _BITS * level)


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Adds ``weight``: ``WEIGHT_CYCLE`` in turn over the sources by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHT_CYCLE)
    return sources.withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in WEIGHT_CYCLE)), turn)
    )


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target``: each source's share of all words, by weight and up to its cap.

    A target stops at ``MAX_REPEATS`` times the source's size, and the excess goes to
    the others by weight until none is above. That leaves min(cap, rate * weight) for
    one common rate: with the sources in order of cap / weight, the rate is what
    remains for the first source whose share stays under its cap.
    """
    cap = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy("reach", F.asc_nulls_last("source"))
    all_sources = Window.partitionBy()
    rate = (F.sum("source_size").over(all_sources) - F.coalesce(
        F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("cap", cap)
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("rate", rate)
        .withColumn(
            "rate",
            F.max(F.when(F.col("rate") <= F.col("reach"), F.col("rate"))).over(all_sources),
        )
        .select(
            *sources.columns,
            F.least(
                F.col("cap").cast("double"),
                F.coalesce(F.col("rate") * F.col("weight"), F.col("cap").cast("double")),
            ).alias("target"),
        )
    )


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source with words: ``threshold``, the hash cell under which documents hold
    ``budget`` words, to within half a cell."""
    r = rows.alias("r")
    reached = budgets.select("source", "budget", F.lit(0).cast("long").alias("cell"))
    for level in range(1, _LEVELS + 1):
        b = reached.alias("b")
        boundary = F.col("r.source").eqNullSafe(F.col("b.source"))
        if level > 1:
            boundary = boundary & (_cell(F.col("r.place"), level - 1) == F.col("b.cell"))
        histogram = (
            r.join(b, boundary)
            .groupBy(
                F.col("r.source").alias("source"), _cell(F.col("r.place"), level).alias("cell")
            )
            .agg(F.sum("r.size").alias("words"), F.max("b.budget").alias("budget"))
        )
        upto = Window.partitionBy("source").orderBy("cell")
        reached = (
            histogram.withColumn("before", F.sum("words").over(upto) - F.col("words"))
            .where(
                (F.col("before") <= F.col("budget"))
                & (F.col("budget") < F.col("before") + F.col("words"))
            )
            .select("source", (F.col("budget") - F.col("before")).alias("budget"), "cell", "words")
        )
    return reached.select(
        "source", (F.col("cell") + (2 * F.col("budget") >= F.col("words")).cast("int")).alias("threshold")
    )


def _sizes(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return store(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            _place(F.col(key), F.col(text)).alias("place"),
        ),
        "mixture-sizes",
    )


def _place(key: Column, text: Column) -> Column:
    return F.xxhash64(key, text)


def _plan(rows: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Per source: source_size, target, ``repeats`` (whole copies) and ``threshold``."""
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(sources)
    else:
        s, w = sources.alias("s"), weights.alias("w")
        weighted = s.join(w, F.col("s.source").eqNullSafe(F.col("w.source"))).select(
            "s.*", F.col("w.weight").cast("double").alias("weight")
        )
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = store(
        source_targets(weighted).withColumn("repeats", F.coalesce(repeats, F.lit(0))),
        "mixture-targets",
    )
    budgets = targets.where("source_size > 0").withColumn(
        "budget", F.col("target") - F.col("repeats") * F.col("source_size")
    )
    t, h = targets.alias("t"), _thresholds(rows, budgets).alias("h")
    return store(
        t.join(h, F.col("t.source").eqNullSafe(F.col("h.source")), "left").select(
            "t.*", F.coalesce("h.threshold", F.lit(0)).alias("threshold")
        ),
        "mixture-plan",
    )


def _copies(place: Column, plan: str) -> Column:
    once_more = _cell(place, _LEVELS) < F.col(f"{plan}.threshold")
    return (F.col(f"{plan}.repeats") + once_more.cast("int")).cast("int")


def measure_mixture(
    docs: DataFrame,
    weights: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How much of every document the mix takes, without the text.

    Returns the key column, size (words), source_size and target of its source, and
    taken: words in the mix, repeats counted. ``weights`` gives (source, weight),
    positive and once per source; sources it lacks are left out. By default
    ``cycled_weights`` apply. The targets share the words of all weighted sources.
    Null texts have no words; a null source is a source of its own. Rows equal in id
    and text are taken together. Other columns are ignored.
    """
    rows = _sizes(docs, key, text, source)
    plan = _plan(rows, weights)
    r, p = rows.alias("r"), plan.alias("p")
    return r.join(p, F.col("r.source").eqNullSafe(F.col("p.source"))).select(
        F.col("r.key").alias(key),
        "r.size",
        "p.source_size",
        "p.target",
        (F.col("r.size") * _copies(F.col("r.place"), "p")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mixed corpus: ``docs`` with every row left out, kept or repeated as the mix
    takes it, as by ``measure_mixture``. All columns are kept."""
    plan = _plan(_sizes(docs, key, text, source), weights)
    d, p = docs.alias("d"), plan.alias("p")
    copy = free_name(docs, "copy")
    place = _place(F.col(f"d.{key}"), F.col(f"d.{text}"))
    return (
        d.join(p, F.col(f"d.{source}").eqNullSafe(F.col("p.source")))
        .select("d.*", F.explode(F.array_repeat(F.lit(0), _copies(place, "p"))).alias(copy))
        .drop(copy)
    )
