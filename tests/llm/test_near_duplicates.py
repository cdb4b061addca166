"""Fingerprints, tree search and groups against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import xxhash

from starlog.llm import near_duplicates
from starlog.llm.hamming_tree import components, grow, leaves
from starlog.llm.near_duplicates import (
    drop_near_duplicates,
    fingerprint,
    linked_prints,
    links_by_variants,
    merge_links,
    near_duplicate_groups,
)
from tests.llm.rows import documents, prose


def _labels(points: np.ndarray, bits: int) -> list[int]:
    """Smallest position reachable over links, by repeated comparison of all pairs."""
    near = np.bitwise_count(points[:, None] ^ points) <= bits
    labels = np.arange(len(points))
    while True:
        lower = np.where(near, labels, len(points)).min(axis=1)
        if (lower == labels).all():
            return labels.tolist()
        labels = lower


def _scattered(seed: int, n: int) -> np.ndarray:
    """Random fingerprints, many of them a few bits from another one."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    for i in range(n // 2, n):
        flips = rng.integers(0, 64, rng.integers(1, 4)).astype(np.uint64)
        points[i] = points[rng.integers(0, i)] ^ np.bitwise_xor.reduce(np.uint64(1) << flips)
    return points


def test_fingerprint_follows_its_definition():
    for text in ("One two THREE four\tfive\nfive five", "Ä only", "one", "", prose(4)):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
        assert fingerprint(text) == sum(bit << b for b, bit in enumerate(bits))


def test_every_close_pair_meets_in_a_leaf():
    points = _scattered(1, 1500)
    tree = grow(points[:400], 2, 20)
    met = set()
    for _, at in leaves(tree, points, np.arange(len(points)), 2):
        a, b = np.nonzero(np.bitwise_count(points[at][:, None] ^ points[at]) <= 2)
        met |= set(zip(at[a].tolist(), at[b].tolist(), strict=True))
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 2)
    assert met == set(zip(a.tolist(), b.tolist(), strict=True))


def test_components_equal_brute_force():
    for seed, bits in ((2, 2), (3, 1), (4, 5)):
        points = _scattered(seed, 1200)
        assert components(points, bits, leaf_size=50).tolist() == _labels(points, bits)


def _merged(spark, points: np.ndarray, find_links, bits: int) -> list[int]:
    """Per point, in ascending order, the position of the smallest one it is linked to."""
    ordered = np.sort(points.view(np.int64)).tolist()
    prints = spark.createDataFrame([(p,) for p in ordered], "print long")
    labels = {r["a"]: r["b"] for r in merge_links(find_links(prints, bits)).collect()}
    return [ordered.index(labels.get(p, p)) for p in ordered]


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_variants_link_what_brute_force_links(spark, bits):
    points = np.unique(_scattered(6, 300))
    expected = _labels(np.sort(points.view(np.int64)).view(np.uint64), bits)
    assert _merged(spark, points, links_by_variants, bits) == expected


def test_a_dense_family_is_not_left_to_one_task(spark, monkeypatch):
    def bounded(points, bits):
        assert len(points) <= 200
        return components(points, bits)

    monkeypatch.setattr(near_duplicates, "SHARD_SIZE", 100)
    monkeypatch.setattr(near_duplicates, "components", bounded)
    family = [sum(1 << 2 * b for b in flips) for n in (0, 2, 3) for flips in combinations(range(16), n)]
    points = np.unique(np.concatenate([np.array(family, np.uint64), _scattered(8, 150)]))
    expected = _labels(np.sort(points.view(np.int64)).view(np.uint64), 2)
    assert _merged(spark, points, linked_prints, 2) == expected


def test_long_chains_merge(spark):
    chain = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    assert {tuple(r) for r in merge_links(chain).collect()} == {(i, 0) for i in range(1, 60)}


def test_groups_equal_brute_force_and_one_document_stays(spark):
    base = prose(7, 400)
    texts = {i: prose(i) for i in range(30)} | {40 + i: base for i in range(5)}
    texts |= {60 + i: base.replace("river", f"river{i}", 1) for i in range(20)} | {90: "", 91: None}
    docs = documents(spark, texts)
    keys = sorted(texts)
    labels = _labels(np.array([fingerprint(texts[k]) for k in keys], np.uint64), 2)
    expected = {k: keys[label] for k, label in zip(keys, labels, strict=True)}
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert got == expected
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(expected.values())
