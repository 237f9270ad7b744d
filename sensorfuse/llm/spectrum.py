"""Exact eigenvalues and high-precision eigenvectors of symmetric matrices of whole numbers.

The characteristic polynomial is found modulo many primes, each in its own task: the matrix is
brought to Hessenberg form, from which the polynomial follows by a recurrence. The Chinese
remainder theorem joins the residues to the exact whole coefficients. All roots are real, so
the number of sign changes among the coefficients, after moving the origin to a place, is
exactly the number of roots above it. Bisection on that count isolates each root, however
close or repeated, and inverse iteration at that precision gives its vectors.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from decimal import Context, Decimal, localcontext
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Binary places to which roots are found.
PLACES = 160
ROUNDS = 3


def _is_prime(n: int) -> bool:
    """Strong probable primes to these four bases are prime below 3.2 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power != 1 and all(pow(power, 1 << i, n) != n - 1 for i in range(twos)):
            return False
    return True


def primes_below(limit: int) -> Iterator[int]:
    """Odd primes under ``limit`` (an even number up to 2^31), from the largest down."""
    return (n for n in count(limit - 1, -2) if _is_prime(n))


def hessenberg(matrix: np.ndarray, p: int) -> np.ndarray:
    """A similar matrix modulo ``p`` without entries below the first subdiagonal."""
    h = matrix.copy()
    for at in range(1, len(h) - 1):
        filled = np.flatnonzero(h[at:, at - 1])
        if not len(filled):
            continue
        row = at + filled[0]
        h[[at, row]] = h[[row, at]]
        h[:, [at, row]] = h[:, [row, at]]
        factors = h[at + 1 :, at - 1] * pow(int(h[at, at - 1]), -1, p) % p
        h[at + 1 :] = (h[at + 1 :] - factors[:, None] * h[at] % p) % p
        h[:, at] = (h[:, at] + (h[:, at + 1 :] * factors % p).sum(1)) % p
    return h


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``p``, from the constant to the leading one."""
    h, size = hessenberg(matrix, p), len(matrix)
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(size):
        # products of the subdiagonal, from each row down to this one
        weights, product = np.zeros(k + 1, np.int64), 1
        for row in range(k, -1, -1):
            weights[row] = int(h[row, k]) * product % p
            product = product * int(h[row, row - 1]) % p if row else 0
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] -= (weights[:, None] * polynomials[: k + 1] % p).sum(0) % p
        polynomials[k + 1] %= p
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients for a matrix without negative eigenvalues, from the constant to the leading one."""
    size, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    # with a given sum, products of non-negative roots are largest when all are equal
    bits = size * (1 + trace // max(size, 1)).bit_length() + size.bit_length() + 2
    primes = list(islice(primes_below(1 << 31), bits // 30 + 1))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(matrix, object).reshape(size, size)
        for batch in batches:
            found = [polynomial_modulo((exact % p).astype(np.int64), p).tolist() for p in batch["p"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array(found, pa.list_(pa.int64()))], names=["p", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks, "p")
    coefficients, modulus = [0] * (size + 1), 1
    for p, found in sorted(dealt.mapInArrow(residues, "p long, residues array<long>").collect()):
        inverse = pow(modulus, -1, p)
        coefficients = [c + modulus * ((r - c) * inverse % p) for c, r in zip(coefficients, found, strict=True)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots of a polynomial with only real roots are greater than ``place``."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += place * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], number: int, limit: int) -> list[int]:
    """The largest positive roots times 2^``PLACES``, rounded up, repeated ones as often as they occur.

    ``limit`` is at least the largest root. All roots must be real.
    """
    degree = len(polynomial) - 1
    fine = [c << PLACES * (degree - i) for i, c in enumerate(polynomial)]
    roots = []
    for rank in range(1, min(number, roots_above(polynomial, 0)) + 1):
        low, high, above_low, above_high = 0, (limit + 1) << PLACES, degree, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # alone between both, so the sign tells its side
                value = 0
                for c in reversed(fine):
                    value = value * middle + c
                right = value == 0 or (value > 0) == (above_high % 2 == 0)
                low, high = (low, middle) if right else (middle, high)
                continue
            above = roots_above(fine, middle)
            if above < rank:
                high, above_high = middle, above
            else:
                low, above_low = middle, above
        roots.append(high)
    return roots


def _eliminated(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors in one matrix, and the order of rows that they belong to."""
    lu, order = matrix.copy(), np.arange(len(matrix))
    for at in range(len(lu)):
        row = at + max(range(len(lu) - at), key=lambda i: abs(lu[at + i, at]))
        lu[[at, row]], order[[at, row]] = lu[[row, at]], order[[row, at]]
        lu[at + 1 :, at] /= lu[at, at]
        lu[at + 1 :, at + 1 :] -= lu[at + 1 :, at, None] * lu[at, at + 1 :]
    return lu, order


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The part of ``vector`` that is orthogonal to the others, with length 1."""
    for other in others:
        vector = vector - (vector @ other) * other
    return vector / (vector @ vector).sqrt()


def unit_vectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """One unit eigenvector per root, orthogonal to each other; rows of the result."""
    vectors: list[np.ndarray] = []
    size, draw = len(matrix), random.Random(0)
    digits = max((len(str(r)) for r in roots), default=0)
    with localcontext(Context(prec=2 * digits + 20)):
        exact = np.array([[Decimal(x) for x in row] for row in matrix], object).reshape(size, size)
        for root in roots:
            # whole matrices have no eigenvalue at half a unit of the last place
            near = exact - np.diag([(Decimal(root) - Decimal("0.5")) / (1 << PLACES)] * size)
            lu, order = _eliminated(near)
            vector = _unit(np.array([Decimal(draw.randint(1, 10**6)) for _ in range(size)], object), vectors)
            for _ in range(ROUNDS):
                vector = vector[order]
                for i in range(1, size):
                    vector[i] -= lu[i, :i] @ vector[:i]
                for i in range(size - 1, -1, -1):
                    vector[i] = (vector[i] - (lu[i, i + 1 :] @ vector[i + 1 :] if i + 1 < size else 0)) / lu[i, i]
                vector = _unit(vector, vectors)
            vectors.append(vector)
    return np.array(vectors, float).reshape(len(vectors), size)
