"""Leading eigenvalues and eigenvectors of an integer matrix, from its exact polynomial.

For a symmetric matrix of whole numbers without negative eigenvalues. The coefficients of
its characteristic polynomial are found modulo many primes, by reduction to Hessenberg
form, and joined by Chinese remaindering. All roots are real, so the sign changes of the
polynomial shifted by x tell exactly how many roots exceed x; bisection isolates each root
and narrows it down far beyond double precision. Inverse iteration on the matrix less the
root, which is as good as singular, then gives the eigenvector. Close and repeated
eigenvalues need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Bits of a root relative to the trace, and decimal digits of the work on eigenvectors.
ROOT_BITS = 200
_DIGITS = 130

# Primes are under 2^31, so that products of two residues fit 64 bits.
_PRIME_BITS = 31
_PRIMES_AT_ONCE = 64


def primes(product: int) -> list[int]:
    """The largest primes under 2^31 whose product exceeds ``product``."""
    found: list[int] = []
    candidate = (1 << _PRIME_BITS) - 1
    while product:
        if all(_passes(candidate, base) for base in (2, 3, 5, 7)):
            found.append(candidate)
            product //= candidate
        candidate -= 2
    return found


def _passes(n: int, base: int) -> bool:
    """The strong test for primes; with bases 2, 3, 5 and 7 it is exact under 3.2 billion."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    value = pow(base, (n - 1) >> twos, n)
    return value == 1 or any(pow(value, 1 << k, n) == n - 1 for k in range(twos))


def _inverse(values: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Inverses modulo ``p``, as powers with exponent p - 2; 0 for 0."""
    result, power, exponent = np.ones_like(values), values.copy(), p - 2
    for _ in range(_PRIME_BITS):
        result = np.where(exponent & 1, result * power % p, result)
        power, exponent = power * power % p, exponent >> 1
    return result


def polynomial_residues(matrix: np.ndarray, moduli: list[int]) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, highest power first."""
    size, count = len(matrix), len(moduli)
    h = np.stack([(matrix % m).astype(np.int64) for m in moduli])
    each, p = np.arange(count), np.array(moduli, np.int64)
    p1, p2 = p[:, None], p[:, None, None]
    for j in range(size - 2):
        # Bring a row with a non-zero entry in column j below the diagonal.
        pivot = j + 1 + (h[:, j + 1 :, j] != 0).argmax(axis=1)
        h[each, pivot], h[each, j + 1] = h[each, j + 1], h[each, pivot]
        h[each, :, pivot], h[each, :, j + 1] = h[each, :, j + 1], h[each, :, pivot]
        factor = h[:, j + 2 :, j] * _inverse(h[:, j + 1, j], p)[:, None] % p1
        h[:, j + 2 :] = (h[:, j + 2 :] - factor[:, :, None] * h[:, j + 1, None] % p2) % p2
        h[:, :, j + 1] = (h[:, :, j + 1] + (h[:, :, j + 2 :] * factor[:, None] % p2).sum(axis=2)) % p1
    # Polynomials of the leading blocks, lowest power first.
    blocks = np.zeros((size + 1, count, size + 1), np.int64)
    blocks[0, :, 0] = 1
    for m in range(size):
        block = np.roll(blocks[m], 1, axis=1) - h[:, m, m, None] * blocks[m] % p1
        path = np.ones(count, np.int64)
        for i in range(m - 1, -1, -1):
            path = path * h[:, i + 1, i] % p
            block -= (path * h[:, i, m] % p)[:, None] * blocks[i] % p1
        blocks[m + 1] = block % p1
    return blocks[size][:, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), highest power first. Primes are shared out as tasks."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is at most (size over k) * (trace / size)^k; one bit is its sign.
    moduli = primes(2 * (2 + trace // size) ** size)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["id"].tolist()
            for start in range(0, len(at), _PRIMES_AT_ONCE):
                own = at[start : start + _PRIMES_AT_ONCE]
                found = polynomial_residues(matrix, [moduli[i] for i in own])
                yield pd.DataFrame({"id": own, "residues": list(found)})

    rows = spark.range(len(moduli)).mapInPandas(reduce, "id long, residues array<long>").collect()
    product = 1
    for m in moduli:
        product *= m
    coefficients = [0] * (size + 1)
    for row in rows:
        m = moduli[row["id"]]
        others = product // m
        weight = others * pow(others, -1, m)
        for k, residue in enumerate(row["residues"]):
            coefficients[k] += weight * residue
    signed = (c % product for c in coefficients)
    return [c - product if 2 * c > product else c for c in signed]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed x, repeated ones counted as often as they occur."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += x * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _exceeds(polynomial: list[int], x: int) -> bool:
    value = 0
    for c in polynomial:
        value = value * x + c
    return value > 0


def leading_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest ``count`` positive roots, or all if there are fewer, in falling order."""
    trace = -polynomial[1]
    scale = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << scale * k for k, c in enumerate(polynomial)]
    roots = []
    for k in range(1, min(count, roots_above(scaled, 0)) + 1):
        # At least k roots exceed ``low``, fewer exceed ``high``.
        low, high = 0, (trace << scale) + 1
        above_low, above_high = roots_above(scaled, low), 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        # A single root is left: the polynomial has one sign on either side of it.
        rising = above_high % 2 == 0
        while high - low > 1:
            middle = (low + high) // 2
            if _exceeds(scaled, middle) == rising:
                high = middle
            else:
                low = middle
        with localcontext(prec=_DIGITS):
            roots.append(Decimal(high) / (1 << scale))
    return roots


def eigenvectors(matrix: np.ndarray, roots: list[Decimal]) -> list[np.ndarray]:
    """A unit vector of decimals for each root, at right angles to the ones before."""
    size = len(matrix)
    found: list[np.ndarray] = []
    with localcontext(prec=_DIGITS):
        exact = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        for number, root in enumerate(roots):
            solve = _solver(exact - np.diag([root] * size), root.scaleb(-_DIGITS))
            vector = np.array([Decimal(1) / (1 + (i + 7 * number) % size) for i in range(size)], object)
            for _ in range(3):
                vector = solve(vector)
                for earlier in found:
                    vector = vector - (vector @ earlier) * earlier
                vector = vector / (vector @ vector).sqrt()
            largest = max(vector, key=abs)
            found.append(vector if largest > 0 else -vector)
    return found


def _solver(a: np.ndarray, least: Decimal):
    """Solve equations with ``a`` by elimination; pivots of 0 are replaced by ``least``."""
    a, size = a.copy(), len(a)
    steps = []
    for j in range(size):
        pivot = j + max(range(size - j), key=lambda i: abs(a[j + i, j]))
        a[[j, pivot]] = a[[pivot, j]]
        a[j, j] = a[j, j] or least
        factor = a[j + 1 :, j] / a[j, j]
        a[j + 1 :, j:] -= np.outer(factor, a[j, j:])
        steps.append((pivot, factor))

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.copy()
        for j, (pivot, factor) in enumerate(steps):
            x[[j, pivot]] = x[[pivot, j]]
            x[j + 1 :] -= factor * x[j]
        for j in range(size - 1, -1, -1):
            x[j] = (x[j] - a[j, j + 1 :] @ x[j + 1 :]) / a[j, j]
        return x

    return solve
