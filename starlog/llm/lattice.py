"""Hashing vectors to cells of the E8 lattice, so that close vectors meet.

Vectors are projected to a few random directions, and every eight coordinates are decoded
to the nearest point of the E8 lattice, whose cells are nearly round and fill eight
dimensions without gaps. Several tables with directions of their own make it unlikely that
two close vectors are always parted, and each vector also looks into the cells next to
its own, those it is closest to first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations, product

import numpy as np

DIMENSIONS = 8

# Factors that turn the numbers of a lattice point into one cell number.
_FACTOR = 0x9E3779B97F4A7C15


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def decode(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: all coordinates whole, or all half-odd,
    with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@cache
def neighbours() -> np.ndarray:
    """The 240 lattice points closest to the origin."""
    pairs = [
        [a * (k == i) + b * (k == j) for k in range(DIMENSIONS)]
        for i, j in combinations(range(DIMENSIONS), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    halves = [s for s in product((0.5, -0.5), repeat=DIMENSIONS) if sum(s) % 2 == 0]
    return np.array(pairs + halves, float)


@dataclass(frozen=True)
class LatticeHash:
    """``tables`` hash tables whose cells are made of ``blocks`` lattice points each.

    ``radius`` is the distance within which unit vectors should meet. ``probes`` counts
    the cells a vector visits beside its own in each table.
    """

    radius: float
    tables: int = 4
    blocks: int = 2
    probes: int = 8

    def _directions(self, size: int) -> np.ndarray:
        """Random directions, at right angles within each table as far as possible.

        They are scaled so that vectors ``radius`` apart are, in each block, typically a
        quarter of the distance between neighbouring lattice points apart.
        """
        scale = np.sqrt(2) / 4 / (self.radius * np.sqrt(DIMENSIONS / size))
        rng = np.random.default_rng(size)
        width = self.blocks * DIMENSIONS
        tables = []
        for _ in range(self.tables):
            directions = np.linalg.qr(rng.normal(size=(max(size, width), width)))[0]
            tables.append(directions[:size] * scale)
        return np.concatenate(tables, axis=1)

    def cells(self, vectors: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """The cells each unit vector visits, as numbers: table by table, its own first.

        Vectors with different ``salt`` never share a cell.
        """
        projected = vectors @ self._directions(vectors.shape[1])
        with np.errstate(over="ignore"):
            tables = [
                self._visited(part) + salt.astype(np.uint64)[:, None] * _odd(-1 - number)
                for number, part in enumerate(np.split(projected, self.tables, axis=1))
            ]
        return np.stack(tables, axis=1).view(np.int64)

    def _visited(self, x: np.ndarray) -> np.ndarray:
        """Own cell and the closest others, where one or more blocks take a neighbour."""
        steps = neighbours()
        near = self.probes
        numbers, extra = np.zeros((len(x), 1), np.uint64), np.zeros((len(x), 1))
        for block, part in enumerate(np.split(x, self.blocks, axis=1)):
            home = decode(part)
            gain = (part - home) @ steps.T
            closest = np.argpartition(-gain, near, axis=1)[:, :near]
            cost = 2 - 2 * np.take_along_axis(gain, closest, axis=1)
            points = np.concatenate([home[:, None], home[:, None] + steps[closest]], axis=1)
            own = (2 * points).astype(np.int64).view(np.uint64) @ _factors(block)
            numbers = (numbers[:, :, None] + own[:, None]).reshape(len(x), -1)
            extra = (extra[:, :, None] + np.pad(cost, ((0, 0), (1, 0)))[:, None]).reshape(len(x), -1)
            best = np.argsort(extra, axis=1, kind="stable")[:, : self.probes + 1]
            numbers, extra = (np.take_along_axis(a, best, axis=1) for a in (numbers, extra))
        return numbers


def _odd(number: int) -> np.uint64:
    """A fixed odd factor for each number."""
    return np.uint64(pow(_FACTOR, 2 * number + 1001, 1 << 64) | 1)


def _factors(block: int) -> np.ndarray:
    return np.array([_odd(block * DIMENSIONS + k) for k in range(DIMENSIONS)], np.uint64)
