"""Declared schemas of the raw exports and of the typed, stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw exports as they are delivered (Parquet): event times as epoch seconds.
RAW_SCHEMAS = {
    "ratings": _schema(
        ("user_id", LongType()),
        ("movie_id", LongType()),
        ("rating", DoubleType()),
        ("rated_epoch", LongType()),
        ("received_at", TimestampType()),
    ),
    "movies": _schema(("movie_id", LongType()), ("title", StringType()), ("genres", StringType())),
    "links": _schema(("movie_id", LongType()), ("imdb_id", StringType()), ("tmdb_id", LongType())),
    "tags": _schema(
        ("user_id", LongType()),
        ("movie_id", LongType()),
        ("tag", StringType()),
        ("tagged_epoch", LongType()),
    ),
    "genome_tags": _schema(("tag_id", LongType()), ("tag", StringType())),
    "genome_scores": _schema(
        ("movie_id", LongType()), ("tag_id", LongType()), ("relevance", DoubleType())
    ),
}

# Stored, typed tables: event times as timestamps.
TYPED_SCHEMAS = {
    **RAW_SCHEMAS,
    "ratings": _schema(
        ("user_id", LongType()),
        ("movie_id", LongType()),
        ("rating", DoubleType()),
        ("rated_at", TimestampType()),
    ),
    "tags": _schema(
        ("user_id", LongType()),
        ("movie_id", LongType()),
        ("tag", StringType()),
        ("tagged_at", TimestampType()),
    ),
}

TABLE_NAMES = ("ratings", "movies", "tags", "links", "genome_tags", "genome_scores")

# Header names of the catalog CSV exports and the typed column each one becomes.
CSV_COLUMNS = {
    "movies": (("movieId", "movie_id"), ("title", "title"), ("genres", "genres")),
    "links": (("movieId", "movie_id"), ("imdbId", "imdb_id"), ("tmdbId", "tmdb_id")),
    "ratings": (
        ("userId", "user_id"),
        ("movieId", "movie_id"),
        ("rating", "rating"),
        ("timestamp", "rated_epoch"),
    ),
    "tags": (
        ("userId", "user_id"),
        ("movieId", "movie_id"),
        ("tag", "tag"),
        ("timestamp", "tagged_epoch"),
    ),
    "genome_tags": (("tagId", "tag_id"), ("tag", "tag")),
    "genome_scores": (("movieId", "movie_id"), ("tagId", "tag_id"), ("relevance", "relevance")),
}
