"""Token totals of a changing corpus, kept up to date by signed changes.

Counting all tokens again after every change does not scale. Each batch of changes is
reduced to what it adds to or takes from the totals per source, language and tokenizer
version, and only that small table is stored. Totals are sums over the stored batches,
so the order of the batches does not matter. A batch that was committed before is not
applied again.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.vocabulary import Vocabulary, encode

GROUP = ("source", "lang", "tokenizer")

_STORED = (
    "source string, lang string, tokenizer string, documents long, tokens long, "
    "batch string, attempt string"
)


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Tokens in each whole text; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(encode(vocabulary, t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


class TokenLedger:
    """Totals per source, language and tokenizer version, as a table of committed batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(_STORED).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _STORED)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch of changes once; False if it was committed before.

        ``changes`` has the columns of ``GROUP``, old_tokens and new_tokens. An insert
        has no old count, a delete no new one, and a revised count has both; rows with
        neither change nothing. Null sources and languages are groups of their own.
        Other columns are ignored.

        The batch's totals are written as one file, which appears whole or not at all. It
        holds a row without a group and without counts, so that a batch without changes
        counts as committed too.
        Should two runs commit the same batch at once, only the first by name counts.
        """
        if self._stored().where(F.col("batch") == batch).limit(1).count():
            return False
        old, new = F.col("old_tokens"), F.col("new_tokens")
        totals = changes.groupBy(*GROUP).agg(
            F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
            F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).alias("tokens"),
        )
        mark = self.spark.createDataFrame([(0, 0)], "documents long, tokens long")
        totals.unionByName(mark, allowMissingColumns=True).select(
            "*", F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt")
        ).repartition(1).write.mode("append").parquet(self.path)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per group after all committed batches; empty groups are
        left out."""
        stored = self._stored()
        counted = stored.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (
            stored.join(counted, ["batch", "attempt"])
            .groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0")
        )
