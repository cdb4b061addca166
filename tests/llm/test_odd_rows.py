"""Every operator gives a defined result for odd rows, empty tables and clashing columns."""

from __future__ import annotations

import pytest

from starlog.llm import (
    benchmark_leaks,
    mixture,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    secret_scan,
    shards,
)
from tests.llm.rows import SCHEMA, odd_documents, prose


def _labels(spark):
    rows = [(i, 1, 0) for i in range(20)] + [(3, None, 0), (4, 1, 1), (None, 1, 0), (24, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def _benchmark(spark):
    rows = [(1, prose(500, 30)), (2, None), (3, ""), (None, "tiny")]
    return spark.createDataFrame(rows, "item_id long, text string")


PER_ROW = {
    "personal data": lambda s, d: personal_data.personal_data_report(d),
    "secrets": lambda s, d: secret_scan.secret_report(d),
    "quality rules": lambda s, d: quality_rules.quality_report(d),
    "quality scores": lambda s, d: quality_model.score_quality(d, _labels(s)),
    "near-duplicate groups": lambda s, d: near_duplicates.near_duplicate_groups(d),
    "shard assignment": lambda s, d: shards.shard_report(d, 4),
    "sharded documents": lambda s, d: shards.shard_documents(d, 4),
    "mixture": lambda s, d: mixture.measure_mixture(d),
}
KEEPING_COLUMNS = {
    "good texts": lambda s, d: quality_model.keep_good(d, _labels(s)),
    "without near-duplicates": lambda s, d: near_duplicates.drop_near_duplicates(d),
    "without leaks": lambda s, d: benchmark_leaks.drop_leaking(d, _benchmark(s)),
    "mixed": lambda s, d: mixture.mix_documents(d),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(spark, name):
    docs = odd_documents(spark)
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in PER_ROW[name](spark, docs).collect())
    assert got == sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in docs.collect())


@pytest.mark.parametrize("name", KEEPING_COLUMNS)
def test_filters_keep_columns_and_whole_rows(spark, name):
    docs = odd_documents(spark)
    result = KEEPING_COLUMNS[name](spark, docs)
    assert result.columns == docs.columns
    assert {tuple(r) for r in result.collect()} <= {tuple(r) for r in docs.collect()}


@pytest.mark.parametrize("name", [*PER_ROW, *KEEPING_COLUMNS])
def test_empty_table(spark, name):
    empty = spark.createDataFrame([], SCHEMA)
    assert (PER_ROW | KEEPING_COLUMNS)[name](spark, empty).count() == 0


def test_no_benchmark_items_leak_nothing(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = odd_documents(spark)
    assert benchmark_leaks.find_leaks(docs, none).count() == 0
    assert benchmark_leaks.drop_leaking(docs, none).count() == docs.count()
