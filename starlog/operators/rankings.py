"""Rankings of titles at a stated floor, with deterministic tie-breaks.

Every ordering ends with the title key ascending, so equal means never make a
result depend on partitioning. Top-k is taken on title-grain rows (Spark plans
it as a per-partition top-k followed by one small merge); per-genre top-n is a
window whose rank filter Spark turns into a partial group limit before the
shuffle, so no genre ships all its titles to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.labels import split_tokens
from starlog.operators.dimension import ITEM, rated_titles


def most_rated(
    movies: DataFrame,
    links: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    genome_scores: DataFrame,
    k: int = 20,
    facts: DataFrame | None = None,
) -> DataFrame:
    """The k catalog titles with the most rating rows, with their dimension fields.

    Ties go to the lower movie_id. The ranking needs only the rating counts, so
    it runs first. Its k rows then name the titles whose links, tags and genome
    scores are read, as a filter that reaches the scans, and counted together
    with one shuffle. ``facts`` (see
    rating_facts) may stand in for ``ratings``.
    """
    order = [F.col("n_ratings").desc(), F.col(ITEM).asc()]
    ranked = rated_titles(movies, ratings, facts=facts).orderBy(*order).limit(k)
    rows = ranked.collect()
    top = movies.sparkSession.createDataFrame(rows, ranked.schema)
    chosen = F.col(ITEM).isin([row[ITEM] for row in rows])
    sides = {"imdb_id": links, "n_tags": tags, "n_genome": genome_scores}
    found = None
    for side, df in sides.items():
        own = df.where(chosen).select(
            ITEM,
            F.col("imdb_id") if side == "imdb_id" else F.lit(None).cast("string").alias("imdb_id"),
            *(F.lit(int(name == side)).alias(name) for name in ("n_tags", "n_genome")),
        )
        found = own if found is None else found.unionByName(own)
    details = found.groupBy(ITEM).agg(
        F.max("imdb_id").alias("imdb_id"), F.sum("n_tags").alias("n_tags"), F.sum("n_genome").alias("n_genome")
    )
    return top.join(details, ITEM, "left").select(
        ITEM,
        "title",
        "genres",
        "imdb_id",
        "n_ratings",
        "avg_rating",
        F.coalesce("n_tags", F.lit(0)).cast("long").alias("n_tags"),
        F.coalesce("n_genome", F.lit(0)).cast("long").alias("n_genome"),
    ).orderBy(*order).limit(k)


def most_rated_from_dim(dim: DataFrame, k: int = 20) -> DataFrame:
    """The k dimension rows with the most ratings, ties by lower movie_id."""
    return dim.orderBy(F.col("n_ratings").desc(), F.col(ITEM).asc()).limit(k)


def best_rated(titles: DataFrame, floor: int, k: int) -> DataFrame:
    """Highest rounded mean among titles with at least ``floor`` rating rows.

    ``titles`` carries movie_id, title, avg_rating and n_ratings (see
    rated_titles). Returns run_floor, rank (1..k), movie_id, title,
    avg_rating, n_ratings, best first; ties by lower movie_id.
    """
    order = [F.col("avg_rating").desc(), F.col(ITEM).asc()]
    top = (
        titles.where((F.col("n_ratings") >= F.lit(floor)) & F.col("avg_rating").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    rank = F.row_number().over(Window.partitionBy("run_floor").orderBy(*order))
    return (
        top.withColumn("run_floor", F.lit(floor).cast("long"))
        .select(
            "run_floor",
            rank.cast("int").alias("rank"),
            ITEM,
            "title",
            "avg_rating",
            "n_ratings",
        )
    )


def best_rated_runs(titles: DataFrame, runs: Sequence[tuple[int, int]]) -> DataFrame:
    """best_rated at several (floor, k) pairs, one block of rows per run."""
    out = None
    for floor, k in runs:
        part = best_rated(titles, floor, k)
        out = part if out is None else out.unionByName(part)
    return out


def floor_sensitivity(titles: DataFrame, floors: Sequence[int] = (0, 1000, 10000)) -> DataFrame:
    """The best-rated title at each floor and how many titles share its mean.

    Each title is paired with the floors it meets (at most len(floors) rows per
    title), reduced to one row per (floor, mean) holding the tie count and the
    lowest-id title, and then to the top mean per floor.
    """
    floor_list = F.array(*[F.lit(int(f)).cast("long") for f in floors])
    per_value = (
        titles.where(F.col("avg_rating").isNotNull())
        .select("*", F.explode(floor_list).alias("floor"))
        .where(F.col("n_ratings") >= F.col("floor"))
        .groupBy("floor", "avg_rating")
        .agg(
            F.count(F.lit(1)).alias("n_tied"),
            F.min(F.struct(ITEM, "title", "n_ratings")).alias("first"),
        )
    )
    best = per_value.groupBy("floor").agg(
        F.max_by(F.struct("avg_rating", "n_tied", "first"), F.col("avg_rating")).alias("b")
    )
    return best.select(
        F.col("floor").cast("long").alias("floor"),
        F.col("b.first.movie_id").alias(ITEM),
        F.col("b.first.title").alias("title"),
        F.col("b.avg_rating").alias("avg_rating"),
        F.col("b.first.n_ratings").alias("n_ratings"),
        F.col("b.n_tied").cast("long").alias("n_tied"),
    )


def top_n_per_label(titles: DataFrame, floor: int = 100, n: int = 1, sep: str = "|") -> DataFrame:
    """Best-rated titles of each genre among titles with at least ``floor`` ratings.

    A title counts once per distinct token of its genres. Output: genre, rank,
    movie_id, title, avg_rating, n_ratings for ranks 1..n.
    """
    order = [F.col("avg_rating").desc(), F.col(ITEM).asc()]
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(*order))
    return (
        titles.where((F.col("n_ratings") >= F.lit(floor)) & F.col("avg_rating").isNotNull())
        .select(
            "*", F.explode(F.array_distinct(split_tokens("genres", sep))).alias("genre")
        )
        .withColumn("rank", rank)
        .where(F.col("rank") <= F.lit(n))
        .select("genre", F.col("rank").cast("int").alias("rank"), ITEM, "title", "avg_rating", "n_ratings")
    )
