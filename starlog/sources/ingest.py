"""Typing the raw event logs: epoch seconds become timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_ratings(raw: DataFrame, epoch_col: str = "rated_epoch") -> DataFrame:
    """Typed rating log: user_id, movie_id, rating, rated_at.

    Every row is kept as it is (repeats, NULL and off-scale ratings included);
    only the event time changes type. Arrival time is not carried.
    """
    return raw.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("movie_id").cast("long").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
        F.timestamp_seconds(F.col(epoch_col)).alias("rated_at"),
    )


def ingest_tags(raw: DataFrame, epoch_col: str = "tagged_epoch") -> DataFrame:
    """Typed tag log: user_id, movie_id, tag, tagged_at.

    The tag text is kept byte for byte: no trimming, case folding or Unicode
    normalization; NULL and empty tags stay.
    """
    return raw.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("movie_id").cast("long").alias("movie_id"),
        F.col("tag").cast("string").alias("tag"),
        F.timestamp_seconds(F.col(epoch_col)).alias("tagged_at"),
    )


def ingest_event_tables(ratings: DataFrame, tags: DataFrame) -> dict[str, DataFrame]:
    """Both typed event logs by table name."""
    return {"ratings": ingest_ratings(ratings), "tags": ingest_tags(tags)}


def ingest_lookup_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The catalog, links and tag vocabulary tables projected onto their typed
    columns in order (movies, links, genome_tags, genome_scores); unknown
    names are rejected."""
    from starlog.sources.schemas import TYPED_SCHEMAS

    out = {}
    for name, df in raw.items():
        if name not in ("movies", "links", "genome_tags", "genome_scores"):
            raise ValueError(f"not a lookup table: {name}")
        out[name] = df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TYPED_SCHEMAS[name].fields]
        )
    return out


# Reference SQL (DuckDB) for the typed logs.

INGEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(rated_epoch * 1000000) AS rated_at FROM ratings
"""

INGEST_TAGS_SQL = """
SELECT user_id, movie_id, tag, make_timestamp(tagged_epoch * 1000000) AS tagged_at FROM tags
"""
