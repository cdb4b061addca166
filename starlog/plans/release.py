"""Publishing the exports as a dataset that keeps every documented promise."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.operators.dimension import ITEM
from starlog.operators.quality import latest_state, on_scale
from starlog.operators.ready_log import film_map
from starlog.sources.schemas import TABLE_NAMES
from starlog.sources.store import is_complete, read_stored, stored_path, table_sink
from starlog.sources.tables import Tables

# Written last; a release counts only once it is complete.
RELEASE = "release"


def released_ratings(ratings: DataFrame, films: DataFrame, min_films: int) -> DataFrame:
    """One usable rating per rater and film, of raters with at least ``min_films`` films."""
    rows = on_scale(ratings).join(films, ITEM).drop(ITEM).withColumnRenamed("film_id", ITEM)
    current = latest_state(rows)
    active = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_films)
    return current.join(active.select("user_id"), "user_id", "left_semi").select(
        "user_id", ITEM, "rating", "rated_epoch", "received_at"
    )


def released_tags(tags: DataFrame, films: DataFrame, ratings: DataFrame) -> DataFrame:
    """The released raters' tags that hold any text, without exact repeats."""
    return (
        tags.where(F.col("tag").rlike(r"(?U)\S"))
        .join(ratings.select("user_id").distinct(), "user_id", "left_semi")
        .join(films, ITEM)
        .select("user_id", F.col("film_id").alias(ITEM), "tag", "tagged_epoch")
        .distinct()
    )


def released_scores(scores: DataFrame, films: DataFrame, released: DataFrame) -> DataFrame:
    """One relevance per film and vocabulary tag, from the film's lowest title that has it."""
    return (
        scores.join(films, ITEM)
        .groupBy("film_id", "tag_id")
        .agg(F.min(F.struct(ITEM, "relevance")).alias("first"))
        .select(F.col("film_id").alias(ITEM), "tag_id", F.col("first.relevance").alias("relevance"))
        .join(released.select(ITEM), ITEM, "left_semi")
    )


def broken_promises(tables: Mapping[str, DataFrame], min_films: int) -> list[str]:
    """The promises that the tables break, by name."""
    ratings, movies = tables["ratings"], tables["movies"]

    def repeats(df: DataFrame, *key: str) -> DataFrame:
        return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    per_rater = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    offences = {
        "a film is listed twice": repeats(tables["links"].where("imdb_id IS NOT NULL"), "imdb_id"),
        "a title is listed twice": repeats(movies, ITEM),
        "a rater rated a film twice": repeats(ratings, "user_id", ITEM),
        "a rater has too few films": per_rater.where(F.col("n") < min_films),
        "a tag is repeated": repeats(tables["tags"], *tables["tags"].columns),
        "a relevance is repeated": repeats(tables["genome_scores"], ITEM, "tag_id"),
    } | {
        f"{name} holds an unknown title": tables[name].join(movies, ITEM, "left_anti")
        for name in ("ratings", "tags", "links", "genome_scores")
    }
    return [promise for promise, rows in offences.items() if not rows.isEmpty()]


def build_release(spark: SparkSession, source: Tables, target: str, min_films: int = 20) -> DataFrame:
    """Write the six tables under a new folder ``target``, check them and publish them together.

    Titles that share an external id are one film under its lowest id. Returns one row per
    table: rows before and after, raters and titles after (NULL where there is no such
    column). If a promise does not hold in the written tables, none is published and an
    error names it.
    """
    films = read_stored(spark, table_sink(film_map(source.movies, source.links), stored_path(target, "films")))

    def write(name: str, df: DataFrame) -> DataFrame:
        return read_stored(spark, table_sink(df, stored_path(target, name)))

    out = {"ratings": write("ratings", released_ratings(source.ratings, films, min_films))}
    out["tags"] = write("tags", released_tags(source.tags, films, out["ratings"]))
    used = out["ratings"].select(ITEM).unionByName(out["tags"].select(ITEM)).distinct()
    for name in ("movies", "links"):
        out[name] = write(name, source[name].join(used, ITEM, "left_semi"))
    out["genome_scores"] = write("genome_scores", released_scores(source.genome_scores, films, used))
    out["genome_tags"] = write("genome_tags", source.genome_tags)
    broken = broken_promises(out, min_films)
    if broken:
        raise ValueError(f"not released: {'; '.join(broken)}")

    def summary(name: str) -> DataFrame:
        def distinct(column: str):
            return F.countDistinct(column) if column in out[name].columns else F.lit(None).cast("long")

        counted = out[name].agg(
            F.count(F.lit(1)).alias("n_out"), distinct("user_id").alias("n_users"), distinct(ITEM).alias("n_titles")
        )
        before = source[name].agg(F.count(F.lit(1)).alias("n_in"))
        return before.crossJoin(counted).select(F.lit(name).alias("table_name"), "n_in", "n_out", "n_users", "n_titles")

    return write(RELEASE, reduce(DataFrame.unionByName, map(summary, TABLE_NAMES)))


def read_release(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The six tables of a published release."""
    if not is_complete(spark, stored_path(target, RELEASE)):
        raise ValueError(f"no release at {target}")
    return {name: read_stored(spark, stored_path(target, name)) for name in TABLE_NAMES}
