"""Exact links between 64-bit fingerprints, by a vantage-point tree.

A node of the tree splits fingerprints by their Hamming distance to its vantage
point: those within the radius go inside, the others outside. By the triangle
inequality, two fingerprints that differ in at most r bits have distances to the
vantage point that differ by at most r. So a pair can only be separated if its outer
member lies within r of the boundary, and sending such fingerprints to both sides
brings every pair together in some leaf. Everything else is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Rows compared with all members of a leaf at once; bounds memory.
_BLOCK = 256

# Vantage points tried per node.
_TRIES = 8


@dataclass(frozen=True)
class Node:
    vantage: np.uint64
    radius: int
    inside: Node | None
    outside: Node | None


def grow(points: np.ndarray, bits: int, leaf_size: int, depth: int = 64) -> Node | None:
    """A tree whose leaves hold about ``leaf_size`` of ``points``; None is a leaf.

    A node stays a leaf when every split would send most points to both sides.
    """
    if len(points) <= leaf_size or depth == 0:
        return None
    best = None
    for vantage in points[:: max(1, len(points) // _TRIES)][:_TRIES]:
        distance = np.bitwise_count(points ^ vantage)
        radius = int(np.median(distance))
        larger = max((distance <= radius + bits).sum(), (distance > radius).sum())
        if best is None or larger < best[0]:
            best = (larger, vantage, radius, distance)
    larger, vantage, radius, distance = best
    if larger > 0.8 * len(points):
        return None
    return Node(
        vantage,
        radius,
        grow(points[distance <= radius + bits], bits, leaf_size, depth - 1),
        grow(points[distance > radius], bits, leaf_size, depth - 1),
    )


def leaves(
    node: Node | None, points: np.ndarray, at: np.ndarray, bits: int, path: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that ``points[at]`` belong to, each with the positions it gets."""
    if not len(at):
        return
    if node is None:
        yield path, at
        return
    distance = np.bitwise_count(points[at] ^ node.vantage)
    yield from leaves(node.inside, points, at[distance <= node.radius + bits], bits, 2 * path)
    yield from leaves(node.outside, points, at[distance > node.radius], bits, 2 * path + 1)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a[i] with b[i]: equal for linked positions."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def components(points: np.ndarray, bits: int, leaf_size: int = 512) -> np.ndarray:
    """For each point the position of its component's first point.

    Points within ``bits`` of each other are linked. Links are merged as they are
    found, so memory does not grow with their number.
    """
    labels = np.arange(len(points))
    tree = grow(points, bits, leaf_size)
    for _, members in leaves(tree, points, labels.copy(), bits):
        own = points[members]
        for start in range(0, len(own), _BLOCK):
            rows = own[start : start + _BLOCK, None]
            near_a, near_b = np.nonzero(np.bitwise_count(rows ^ own[None, start:]) <= bits)
            labels = join_labels(labels, members[start + near_a], members[start + near_b])
    return labels
