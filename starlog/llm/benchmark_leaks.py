"""Benchmark passages in training documents.

Texts are searched for every benchmark item, verbatim or with a few edits (see
``passage_search``). The items form a query set that every document is held against;
it goes to the executors in blocks of bounded size, with one pass over the documents
for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.llm.passage_search import PassageIndex
from starlog.llm.text import NOT_SPACE

# Characters of benchmark text whose index is sent to the executors at once.
BLOCK_CHARACTERS = 2_000_000


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, PassageIndex]]:
    """Item keys and the index of their texts, block by block."""
    rows = benchmark.where(F.col(text).rlike(NOT_SPACE)).select(
        F.col(item).alias("item"), F.col(text).alias("text")
    )
    items: list = []
    texts: list[str] = []
    size = 0
    for row in rows.toLocalIterator():
        items.append(row["item"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_CHARACTERS:
            yield items, PassageIndex(texts)
            items, texts, size = [], [], 0
    if items:
        yield items, PassageIndex(texts)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    item: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it, none for clean documents.

    Returns the document's key, the item's key, start and end (code points, end
    exclusive) of the closest occurrence and its edits, 0 for a verbatim copy. Letter
    case of A-Z and the kind of white space are ignored. Null and blank texts match
    nothing, on either side; repeated rows are each reported. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type, item_type = docs.schema[key].dataType, benchmark.schema[item].dataType
    schema = (
        f"key {key_type.simpleString()}, item {item_type.simpleString()}, "
        "start long, end long, edits int"
    )

    def search(block):
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items, index = block.value
            for batch in batches:
                keys = batch["key"].tolist()
                yield pd.DataFrame(
                    [
                        (keys[number], items[m.passage], m.start, m.end, m.edits)
                        for number, matches in index.search(batch["text"])
                        for m in matches
                    ],
                    columns=["key", "item", "start", "end", "edits"],
                )

        return rows.mapInPandas(find, schema)

    found = [search(spark.sparkContext.broadcast(b)) for b in _blocks(benchmark, item, text)]
    if not found:
        return spark.createDataFrame([], schema).withColumnsRenamed({"key": key, "item": item})
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"key": key, "item": item})


def drop_leaking(
    docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay."""

    def clean(block):
        @F.pandas_udf("boolean")
        def is_clean(texts: pd.Series) -> pd.Series:
            leaking = [number for number, _ in block.value[1].search(texts)]
            result = pd.Series(True, index=range(len(texts)))
            result[leaking] = False
            return result

        return is_clean

    for block in _blocks(benchmark, item, text):
        docs = docs.where(clean(docs.sparkSession.sparkContext.broadcast(block))(F.col(text)))
    return docs
