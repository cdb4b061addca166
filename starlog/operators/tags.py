"""Free-text tags and the fixed tag vocabulary with per-title relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.text import normalized

ITEM = "movie_id"


def tag_counts_normalized(tags: DataFrame) -> DataFrame:
    """Per (movie_id, norm_tag): tag rows and distinct users.

    The tag is normalized (NFKC, lower case, blanks folded) once per row by an
    Arrow-batched UDF; grouping and counting stay in built-ins. NULL tags and
    tags empty after normalization are dropped.
    """
    norm = tags.select(ITEM, "user_id", normalized("tag").alias("norm_tag")).where(
        F.col("norm_tag").isNotNull() & (F.col("norm_tag") != "")
    )
    return norm.groupBy(ITEM, "norm_tag").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    )


def genome_top_tags(genome_scores: DataFrame, genome_tags: DataFrame, k: int = 3) -> DataFrame:
    """The k most relevant vocabulary tags of each scored title.

    Ranks within a title (at most one row per vocabulary tag, so every window
    partition is small).
    """
    order = [F.col("relevance").desc(), F.col("tag_id").asc()]
    ranked = genome_scores.withColumn(
        "rank", F.row_number().over(Window.partitionBy(ITEM).orderBy(*order))
    ).where(F.col("rank") <= F.lit(k))
    vocab = genome_tags.select("tag_id", "tag")
    return ranked.join(vocab, "tag_id", "left").select(
        ITEM, F.col("rank").cast("int").alias("rank"), "tag_id", "tag", "relevance"
    )


def tag_vocabulary_match(
    tags: DataFrame, genome_tags: DataFrame, genome_scores: DataFrame
) -> DataFrame:
    """Does the vocabulary's relevance agree with what users write?

    A scored (title, vocabulary tag) pair is *written* when some user tagged
    that title with the vocabulary term as free text, after normalization
    (NFKC, lower case, blanks folded). Per vocabulary tag: tagged_titles and
    their mean relevance, other_titles (scored, never tagged with it) and
    their mean relevance, and lift, the difference of the two means. Only
    distinct (title, normalized tag) pairs of the tag log meet the scores, so
    a tag written many times on a hot title is one row.
    """
    vocab = genome_tags.select("tag_id", F.col("tag").alias("vocab_tag"))
    written = (
        tags.select(ITEM, normalized("tag").alias("norm_tag"))
        .where(F.col("norm_tag").isNotNull() & (F.col("norm_tag") != ""))
        .distinct()
        .join(vocab, F.col("norm_tag") == F.col("vocab_tag"))
        .select(ITEM, "tag_id", F.lit(True).alias("_written"))
    )
    flagged = genome_scores.join(written, [ITEM, "tag_id"], "left")
    w = F.col("_written").isNotNull()
    per_tag = flagged.groupBy("tag_id").agg(
        F.count(F.when(w, F.lit(1))).alias("tagged_titles"),
        F.avg(F.when(w, F.col("relevance"))).alias("tagged_mean_relevance"),
        F.count(F.when(~w, F.lit(1))).alias("other_titles"),
        F.avg(F.when(~w, F.col("relevance"))).alias("other_mean_relevance"),
    )
    return per_tag.join(vocab, "tag_id", "left").select(
        "tag_id",
        F.col("vocab_tag").alias("tag"),
        "tagged_titles",
        "tagged_mean_relevance",
        "other_titles",
        "other_mean_relevance",
        (F.col("tagged_mean_relevance") - F.col("other_mean_relevance")).alias("lift"),
    )


# Reference SQL (DuckDB) for the top vocabulary tags.

GENOME_TOP_TAGS_SQL = """
WITH q AS (SELECT s.movie_id, s.tag_id, s.relevance,
                  row_number() OVER (PARTITION BY s.movie_id ORDER BY s.relevance DESC, s.tag_id ASC) AS rank
           FROM genome_scores s)
SELECT q.movie_id, CAST(q.rank AS INTEGER) AS rank, q.tag_id, t.tag, q.relevance
FROM q LEFT JOIN genome_tags t ON t.tag_id = q.tag_id WHERE q.rank <= 3
"""
