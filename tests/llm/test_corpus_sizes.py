"""Shards and mixtures: balance, order and repeatability."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from starlog.llm.mixture import measure_mixture, mix_documents
from starlog.llm.shards import assign_shards, shard_documents
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: prose(i, 20 + i % 70) for i in range(900)}
    return documents(spark, texts | {i: "many times the same text" for i in range(900, 1300)})


def test_shards_are_balanced_and_slots_have_no_gaps(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = assign_shards(docs, 8).collect()
    sizes, slots = [0] * 8, [[] for _ in range(8)]
    for row in rows:
        raw = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert len(rows) == len(texts)
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_documents_go_to_their_assigned_shards(docs):
    assigned = {r["doc_id"]: r["shard"] for r in assign_shards(docs, 8).collect()}
    again = docs.repartition(5).orderBy(F.desc("doc_id"))
    assert {r["doc_id"]: r["shard"] for r in shard_documents(again, 8).collect()} == assigned


def _targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Share out by weight, stop at three times the size, share the excess again."""
    total, open_, targets = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        rate = total / sum(weights[i] for i in open_)
        over = {i for i in open_ if rate * weights[i] > 3 * sizes[i]}
        for i in over or open_:
            targets[i] = 3.0 * sizes[i] if over else rate * weights[i]
        total -= sum(targets[i] for i in over)
        open_ = open_ - over if over else set()
    return targets


def test_mixture_comes_near_its_targets(spark):
    counts = [400, 10, 30, 200, 60, 250, 5]
    rows = [(s * 1000 + i, prose(i, 24), "en", f"s{s}", 0) for s, n in enumerate(counts) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    result = measure_mixture(docs).withColumn("s", F.floor(F.col("doc_id") / 1000)).collect()
    expected = _targets([24 * n for n in counts], [5, 2, 1, 5, 2, 1, 5])
    for s, target in enumerate(expected):
        own = [r for r in result if r["s"] == s]
        assert own[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in own) == pytest.approx(target, abs=24)
        assert all(r["taken"] in (0, 24, 48, 72) for r in own)
    mixed = mix_documents(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: 24 * r["count"] for r in mixed} == {r["doc_id"]: r["taken"] for r in result if r["taken"]}


def test_stated_weights_leave_out_other_sources(spark, docs):
    weights = spark.createDataFrame([("s0", 1.0), ("s1", 1.0)], "source string, weight double")
    assert {r["source"] for r in mix_documents(docs, weights).select("source").distinct().collect()} == {"s0", "s1"}


def test_cuts_lie_at_equal_distances_or_at_the_edge_of_equal_texts(docs):
    """The same line of bytes, cut in plain Python from the assigned order."""
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    line = sorted(assign_shards(docs, 8).collect(), key=lambda r: (r["shard"], r["slot"]))
    total = sum(r["size"] for r in line)
    at, cuts, edges = 0, [], [0]
    for before, row in zip([None, *line], line, strict=False):
        if before and before["shard"] != row["shard"]:
            cuts.append(at)
        if before and texts[before["doc_id"]] != texts[row["doc_id"]]:
            edges.append(at)
        at += row["size"]
    largest = max(r["size"] for r in line)
    for number, cut in enumerate(cuts, 1):
        wanted = number * total / 8
        near = min(edges, key=lambda e: abs(e - wanted))
        assert abs(cut - wanted) <= max(largest, 0.01 * total / 8)
        assert cut in edges or abs(near - wanted) > 0.01 * total / 8 - largest
