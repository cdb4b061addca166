"""Small hand-built tables for unit tests."""

from __future__ import annotations

import datetime as dt

from starlog.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def epoch(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def arrival(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ratings_df(spark, rows):
    """rows: (user_id, movie_id, rating, rated ISO time[, received ISO time])."""
    full = []
    for r in rows:
        user, movie, rating, rated = r[:4]
        received = r[4] if len(r) > 4 else rated
        full.append((user, movie, rating, epoch(rated), arrival(received)))
    return spark.createDataFrame(full, RAW_SCHEMAS["ratings"])


def movies_df(spark, rows):
    """rows: (movie_id, title, genres)."""
    return spark.createDataFrame(rows, RAW_SCHEMAS["movies"])


def links_df(spark, rows):
    """rows: (movie_id, imdb_id, tmdb_id)."""
    return spark.createDataFrame(rows, RAW_SCHEMAS["links"])


def tags_df(spark, rows):
    """rows: (user_id, movie_id, tag, tagged ISO time)."""
    return spark.createDataFrame(
        [(u, m, t, epoch(when)) for u, m, t, when in rows], RAW_SCHEMAS["tags"]
    )


def genome_df(spark, rows):
    """rows: (movie_id, tag_id, relevance)."""
    return spark.createDataFrame(rows, RAW_SCHEMAS["genome_scores"])


def sorted_rows(df):
    """Collected rows as tuples in a total order that allows NULLs."""
    return sorted(
        (tuple(r) for r in df.collect()),
        key=lambda row: tuple((0,) if v is None else (1, v) for v in row),
    )
