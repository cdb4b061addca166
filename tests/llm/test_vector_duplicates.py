"""Lattice cells and near-duplicate embeddings against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from starlog.llm import vector_duplicates
from starlog.llm.lattice import DIMENSIONS, LatticeHash, decode, neighbours
from starlog.llm.vector_duplicates import near_duplicate_vectors
from tests.llm.vectors import clustered, odd_rows, table, with_clashing_names


def _expected(rows: list[tuple], least: float) -> dict[int, tuple]:
    vectors = np.array([r[1] for r in rows], np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (vectors @ vectors.T >= least) & (labels[:, None] == labels)
    ids = np.array([r[0] for r in rows])
    component = ids
    while True:
        lower = np.where(near, component, len(ids)).min(axis=1)
        if (lower == component).all():
            break
        component = lower
    return {i: (n - 1, c, i == c) for i, n, c in zip(ids.tolist(), near.sum(1).tolist(), component.tolist(), strict=True)}


def _got(df) -> dict:
    return {r["vec_id"]: tuple(r)[1:] for r in df.collect()}


def test_decoding_finds_the_nearest_lattice_point():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, DIMENSIONS))
    whole = np.array([p for p in product((-1, 0, 1), repeat=DIMENSIONS) if sum(p) % 2 == 0], float)
    half = np.array([p for p in product((-1.5, -0.5, 0.5, 1.5), repeat=DIMENSIONS) if sum(p) % 2 == 0])
    near = x.clip(-1, 1)
    for points in (near,):
        best = np.minimum(*(((points[:, None] - part) ** 2).sum(2).min(1) for part in (whole, half[::1])))
        assert np.allclose(((points - decode(points)) ** 2).sum(1), best)
    assert len(np.unique(neighbours(), axis=0)) == 240
    assert np.array_equal(decode(neighbours()), neighbours())


def test_vectors_at_the_threshold_nearly_always_meet():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(3_000, 48))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    off = rng.normal(size=a.shape)
    off -= (off * a).sum(1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    x, y = (LatticeHash(0.2).cells(v, np.zeros(len(v), np.int64)) for v in (a, b))
    met = ((x[:, :, :1] == y) | (y[:, :, :1] == x)).any(axis=(1, 2))
    assert met.mean() > 0.998


@pytest.mark.parametrize("block", [2_048, 7])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_SIZE", block)
    rows = clustered(3, groups=6, size=40, spread=0.14) + [(240 + i, [float(i + 1)] * 16, 0) for i in range(3)]
    rows += [(243 + i, rows[5][1], rows[5][2]) for i in range(30)]
    want = _expected(rows, 0.98)
    assert 500 < sum(n for n, _, _ in want.values())
    assert _got(near_duplicate_vectors(table(spark, rows).repartition(3))) == want


def test_odd_rows(spark):
    df = with_clashing_names(table(spark, odd_rows()))
    got = sorted((tuple(r) for r in near_duplicate_vectors(df).collect()), key=str)
    alone = [(i, 0, i, True) for i in range(900, 907)]
    same = [(907, 3, 907, True)] * 2 + [(None, 3, 907, False), (910, 3, 907, False)]
    pair = [(908, 1, 908, True), (909, 1, 908, False)]
    assert got == sorted(alone + same + pair, key=str)
    assert near_duplicate_vectors(table(spark, [])).count() == 0
