"""Whitening of integer vectors: principal components of an exact covariance, scaled to variance one.

The scatter matrix of the vectors is summed in integers.  Its characteristic polynomial is
found modulo many primes, by reduction to Hessenberg form, and put together by Chinese
remaindering.  All its roots are real, so sign changes count exactly how many lie above a
number, and halving intervals gives every eigenvalue to high precision.  Inverse iteration
with exact residuals then finds the vectors that the matrix, less the eigenvalue, sends to zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 16
#: Entries of the vectors are at most this large in size, so that sums of products stay exact.
LARGEST = 1 << 26
_LIMB = 31
#: Bits to which the largest eigenvalue is found; smaller ones get as many after the point.
_BITS = 144
_SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def _scatter_sums(vectors: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """How many vectors there are, their sum, and the sum of their outer products, all exact.

    Each task sends one number for each pair of dimensions, in two limbs.
    """
    width = size + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros((width, width), np.int64), np.zeros((width, width), np.int64)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size).astype(float)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            # Products of doubles are exact as long as their sums stay below 2 ** 53.
            step = max(1, int(2**53 // max(1.0, np.abs(rows).max(initial=0) ** 2)))
            for at in range(0, len(rows), step):
                part = (rows[at : at + step].T @ rows[at : at + step]).astype(np.int64)
                high += part >> _LIMB
                low += part & ((1 << _LIMB) - 1)
        place = np.arange(width * width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(high.ravel()), pa.array(low.ravel())], ["place", "high", "low"])

    sums = (
        vectors.mapInArrow(add_up, "place int, high bigint, low bigint")
        .groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
        .collect()  # one row for each pair of dimensions
    )
    flat = [0] * (width * width)
    for row in sums:
        flat[row.place] = (row.high << _LIMB) + row.low
    table = [flat[i * width : (i + 1) * width] for i in range(width)]
    return table[0][0], table[0][1:], [row[1:] for row in table[1:]]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2 ** 31, constant first."""
    h = matrix % prime
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, each from those before it.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for m in range(d):
        weights, chain = np.zeros(m + 1, np.int64), 1
        weights[m] = h[m, m]
        for i in range(m - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % prime
            weights[i] = chain * int(h[i, m]) % prime
        blocks[m + 1, 1:] = blocks[m, :-1]
        blocks[m + 1] = (blocks[m + 1] - (weights[:, None] * blocks[: m + 1] % prime).sum(axis=0)) % prime
    return blocks[d]


def _primes(product_above: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product exceeds a bound."""
    small = np.ones(isqrt(1 << 31) + 1, bool)
    small[:2] = False
    for i in range(2, isqrt(len(small)) + 1):
        small[i * i :: i] = False
    divisors = np.flatnonzero(small)
    found, product, at = [], 1, (1 << 31) - 1
    while product <= product_above:
        if (at % divisors).all():
            found.append(at)
            product *= at
        at -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The characteristic polynomial of a positive semidefinite integer matrix, constant first.

    Primes are worked on in separate tasks; the matrix has one number for each pair of dimensions.
    """
    d = len(matrix)
    # By Maclaurin's inequality no coefficient exceeds this power of one plus the mean eigenvalue.
    bound = (2 + sum(matrix[i][i] for i in range(d)) // d) ** d
    shared = spark.sparkContext.broadcast(np.array(matrix, object))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column(0).to_pylist()
            rows = [polynomial_modulo((shared.value % p).astype(np.int64), p).tolist() for p in primes]
            yield pa.RecordBatch.from_arrays([pa.array(primes, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["prime", "residues"])

    primes = spark.createDataFrame([(p,) for p in _primes(2 * bound)], "prime bigint")
    found = primes.mapInArrow(residues, "prime bigint, residues array<bigint>").collect()
    out, modulus = [0] * (d + 1), 1
    for row in found:
        inverse = pow(modulus, -1, row.prime)
        out = [c + modulus * ((r - c) * inverse % row.prime) for c, r in zip(out, row.residues)]
        modulus *= row.prime
    return [c - modulus if 2 * c > modulus else c for c in out]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, for a polynomial with real roots only."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += at * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], k: int) -> tuple[list[int], int]:
    """The ``k`` largest positive roots, falling, repeated ones as often as they occur.

    Returned as integers, to be divided by two to the power of the second result.  All
    roots of the polynomial must be real and none negative.
    """
    top = max(1, -polynomial[-2])  # the sum of the roots
    shift = max(0, _BITS - top.bit_length())
    degree = len(polynomial) - 1
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial)]
    counts = {0: roots_above(scaled, 0), (top << shift) + 1: 0}

    def positive(at: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * at + c
        return value > 0

    roots = []
    for number in range(1, min(k, counts[0]) + 1):
        low = max(at for at, above in counts.items() if above >= number)
        high = min(at for at, above in counts.items() if above < number)
        while high - low > 1 and counts[low] - counts[high] > 1:
            middle = (low + high) // 2
            counts[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
        if high - low > 1:  # alone in its interval: from here on the sign tells the side
            sign_above = number % 2 == 1
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if positive(middle) == sign_above else (middle, high)
        roots.append(high)
    return roots, shift


def null_vector(matrix: np.ndarray, root: int, shift: int, before: list[np.ndarray]) -> np.ndarray:
    """A unit vector that ``matrix`` (of integers) only stretches, by ``root / 2 ** shift``.

    It is orthogonal to the vectors ``before``, which matters where roots lie close together.
    """
    d = len(matrix)
    value = root / (1 << shift)
    scale = float(max(matrix[i, i] for i in range(d)))
    # Next to the eigenvalue, not on it: the system can still be solved to several digits.
    near = matrix.astype(float) / scale - np.eye(d) * (value * (1 + 2.0**-30) / scale)

    def cleaned(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for other in before:
                v = v - (v @ other) * other
        return v / np.linalg.norm(v)

    vector = cleaned(np.random.default_rng(len(before)).standard_normal(d))
    for _ in range(4):
        vector = cleaned(np.linalg.solve(near, vector))
    for _ in range(3):
        exact = np.array([int(x) for x in np.rint(vector * 2.0**60)], object)
        rest = ((matrix @ exact) * (1 << shift) - root * exact).astype(object)
        residual = np.array([r / (1 << shift + 60) for r in rest]) / scale
        vector = cleaned(vector - np.linalg.solve(near, residual))
    return vector * (1 if vector[np.abs(vector).argmax()] > 0 else -1)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector in whitened coordinates, a row for each of the ``components`` strongest.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long).  The covariance is that of
    the distinct vectors, ``n`` of them.  ``deviation`` is the squared distance of ``n`` times
    the vector from their sum, ``whitened`` the coordinate, ``explained`` the component's share
    of the variance, and ``identity_error`` how far the covariance of the coordinates is from
    the identity.

    Null and empty vectors, those with a null entry or one beyond ``LARGEST`` in size, and those
    of another length than most (the shorter at a tie) are left out.  Repeated rows count once in
    the covariance and each get their result.  Components without variance give no rows, so equal
    vectors, or none, give an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "vector").filter(
        f"size(vector) > 0 and forall(vector, x -> x is not null and x between {-LARGEST} and {LARGEST})"
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    nothing = spark.createDataFrame([], _SCHEMA)
    if sizes is None:
        return nothing
    size = sizes["size"]
    usable = usable.filter(F.size("vector") == size)
    n, total, products = _scatter_sums(usable.select("vector").distinct(), size)
    scatter = np.array([[n * p - a * b for p, b in zip(row, total)] for row, a in zip(products, total)], object)
    trace = sum(scatter[i, i] for i in range(size))
    if not trace:
        return nothing
    roots, shift = largest_roots(characteristic_polynomial(spark, scatter.tolist()), components)
    found: list[np.ndarray] = []
    for root in roots:
        found.append(null_vector(scatter, root, shift, found))
    # Eigenvalues of the scatter matrix are n * n times those of the covariance.
    spread = np.sqrt([root / (1 << shift) for root in roots])
    axes = np.array(found) / spread[:, None]
    error = float(np.abs(axes @ scatter.astype(float) @ axes.T - np.eye(len(axes))).max())
    explained = [root / (trace << shift) for root in roots]
    summed = np.array(total, np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(axes)
        for batch in batches:
            away = n * batch.column(1).flatten().to_numpy().reshape(-1, size) - summed
            if size * float(np.abs(away).max(initial=0)) ** 2 < 2**62:
                deviation = pa.array(np.square(away).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([str(sum(int(x) ** 2 for x in row)) for row in away]).cast(pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(away)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(away))),
                 pa.array(np.full(len(row), n)), deviation.take(row), pa.array((away @ axes.T).ravel()),
                 pa.array(np.tile(explained, len(away))), pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(project, _SCHEMA)
