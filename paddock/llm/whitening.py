"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Vectors are rounded to whole numbers, so their scatter matrix is exact, and so is its
characteristic polynomial: worked out modulo many primes, one Spark row each, and put together by
the Chinese remainder theorem. Its roots are the components' variances. Each component then comes
from inverse iteration beside its root, in long decimals. Neither close nor repeated variances
cost precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import stored

SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")
FINE = 128  # bits after the point to which variances of the scatter matrix are isolated
DIGITS = 120  # of the decimals that components are worked out with
LARGEST = 1 << 40  # of a rounded entry, so that sums of products fit 38 digits


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2**31."""
    small = [n for n in range(3, 46_341, 2) if all(n % f for f in range(3, math.isqrt(n) + 1, 2))]
    found, odd = [], 2 ** 31 - 1
    divisors = np.array(small)
    while len(found) < count:
        if (odd % divisors).all():
            found.append(odd)
        odd -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The characteristic polynomial's coefficients modulo ``prime``, the constant first.

    The matrix is brought to Hessenberg form by similar eliminations; the polynomials of its
    leading blocks follow from each other.
    """
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * product % prime
            product = product * int(h[i, i - 1]) % prime if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] -= (weights[:, None] * blocks[:k + 1] % prime).sum(axis=0)
        blocks[k + 1] %= prime
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, the constant first, for whole numbers without negative roots."""
    size, trace = len(matrix), int(matrix.trace())
    # The coefficient of x^(size - i) is at most trace^i / i! in size, and its sign is (-1)^i.
    bound = max(trace ** i // math.factorial(i) for i in range(size + 1))
    moduli = primes(bound.bit_length() // 30 + 1)

    def residues(number):
        return polynomial_modulo(matrix, moduli[number]).tolist()

    found = spark.range(0, len(moduli), 1, len(moduli)).select(
        "id", F.udf(residues, "array<long>")("id").alias("residues")).collect()
    whole, values = math.prod(moduli), [0] * (size + 1)
    for number, rest in found:
        others = whole // moduli[number]
        part = others * pow(others, -1, moduli[number])
        values = [v + part * r for v, r in zip(values, rest, strict=True)]
    signs = [(-1) ** (size - i) for i in range(size + 1)]
    return [sign * (sign * value % whole) for sign, value in zip(signs, values, strict=True)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, repeated ones as often as they occur.

    With real roots alone, that is how often the signs change in the polynomial moved by ``point``.
    """
    moved = polynomial[:]
    for start in range(len(moved) - 1):
        for i in range(len(moved) - 2, start - 1, -1):
            moved[i] += point * moved[i + 1]
    signs = [value > 0 for value in moved if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots in falling order, times ``2**FINE``, rounded up.

    All roots have to be real and none negative; roots of zero are left out.
    """
    zeros = next(i for i, value in enumerate(polynomial) if value)
    fine = [value << FINE * (len(polynomial) - 1 - i) for i, value in enumerate(polynomial)][zeros:]
    top = -fine[-2] if len(fine) > 1 else 0
    found = []
    for number in range(1, min(count, len(fine) - 1) + 1):
        low, high, from_low, from_high = 0, found[-1] if found else top, len(fine) - 1, 0
        if found:
            from_high = roots_above(fine, high)
        while high - low > 1:
            middle = (low + high) // 2
            if from_low - from_high == 1:  # one root left: the sign tells its side
                value = 0
                for coefficient in reversed(fine):
                    value = value * middle + coefficient
                beyond = from_high + (value != 0 and (value > 0) == bool(from_high % 2))
            else:
                beyond = roots_above(fine, middle)
            if beyond >= number:
                low, from_low = middle, beyond
            else:
                high, from_high = middle, beyond
        found.append(high)
    return found


def unit_components(matrix: np.ndarray, root: int, times: int) -> list[list[float]]:
    """``times`` orthogonal unit vectors that ``matrix`` stretches by ``root / 2**FINE``."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        # Half a step beside the rounded root, where no root of a whole-number matrix lies.
        shift = Decimal(2 * root - 1) / Decimal(2 ** (FINE + 1))
        upper = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        upper[np.diag_indices(size)] -= shift
        draw = np.random.default_rng(0).integers(1, 1000, (size, times))
        right = np.array([[Decimal(int(x)) for x in row] for row in draw], object)
        steps = []
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(upper[k:, k])))
            upper[[k, pivot]] = upper[[pivot, k]]
            factors = upper[k + 1:, k] / upper[k, k]
            upper[k + 1:, k:] -= factors[:, None] * upper[k, k:]
            steps.append((pivot, factors))
        for _ in range(3):
            for k, (pivot, factors) in enumerate(steps):
                right[[k, pivot]] = right[[pivot, k]]
                right[k + 1:] -= factors[:, None] * right[k]
            for k in range(size - 1, -1, -1):
                right[k] = (right[k] - upper[k, k + 1:].dot(right[k + 1:])) / upper[k, k]
            for j in range(times):
                for _ in range(2):
                    for i in range(j):
                        right[:, j] -= right[:, i] * right[:, i].dot(right[:, j])
                    right[:, j] /= right[:, j].dot(right[:, j]).sqrt()
        return right.T.astype(float).tolist()


def components_of(spark: SparkSession, matrix: np.ndarray, count: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The largest roots above zero of a whole-number scatter matrix, and a unit row for each."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), count) if len(matrix) else []
    if not roots:
        return np.zeros(0), np.zeros((0, len(matrix)))
    different = sorted(set(roots), reverse=True)

    def solve(number):
        return unit_components(matrix, different[number], roots.count(different[number]))

    found = dict(spark.range(0, len(different), 1, len(different)).select(
        "id", F.udf(solve, "array<array<double>>")("id")).collect())
    return (np.array([root / 2 ** FINE for root in roots]),
            np.array([row for number in range(len(different)) for row in found[number]]))


def rounded(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, x``: usable vectors with every entry times ``scale``, rounded down."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c)
                      & (F.abs(c) * scale < LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries"))
    return rows.where((F.size("entries") > 0) & usable).select(
        "vec_id", F.transform("entries", lambda c: F.floor(c * scale)).alias("x"))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Exactly: the number ``n`` of rows, their sums S, and n times the sum of x x' less S S'."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows, np.int64), _matrix(batch, size)])
            exact = int(np.abs(x).max(initial=0)) ** 2 * len(x) < 2 ** 53
            own = x.astype(float if exact else object)
            total += (own.T @ own).astype(np.int64 if exact else object).astype(object)
        yield pa.record_batch({"cell": np.arange(total.size, dtype="i4"),
                               "value": pa.array([str(v) for v in total.ravel()])})

    sums = (fit.mapInArrow(add, "cell int, value string").groupBy("cell")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    total = np.zeros((size + 1) ** 2, object)
    for cell, value in sums:  # a row per pair of dimensions
        total[cell] = int(value)
    total = total.reshape(size + 1, size + 1)
    n, sums = total[0, 0], total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.outer(sums, sums)


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """A row per usable vector of ``vectors(vec_id, embedding)`` and component, see ``SCHEMA``.

    Entries are first multiplied by ``scale`` and rounded down. Each distinct rounded vector counts
    once in the ``n`` vectors that means and variances are taken over, so copies have no weight.
    ``whitened`` is the centred vector's part along the component, over the square root of its
    variance; ``explained`` the component's share of all variance; ``deviation`` the squared
    distance from the mean, times n squared, or null beyond the range of a long;
    ``identity_error`` how far the largest entry of the whitened vectors' covariance is from the
    identity.

    Vectors are left out if they are null, hold a null or non-finite entry or one beyond 2**40 after
    scaling, or don't have the commonest number of entries (of equally common ones, the largest).
    Components without variance are left out, so one distinct vector, or none, gives no rows.
    """
    spark = vectors.sparkSession
    rows = stored(rounded(vectors, scale), "rounded-vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = commonest["size"] if commonest else 0
    rows = rows.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, sums, matrix = scatter(fit, size)
    roots, directions = components_of(spark, matrix, components)
    if not len(roots):
        return spark.createDataFrame([], SCHEMA)
    kept = len(roots)
    # The scatter matrix is n squared times the covariance.
    project = (directions / np.sqrt(roots)[:, None]).T * float(n)
    mean = np.array([float(whole := s // n) + float(s - whole * n) / n for s in sums])
    explained = [root / float(matrix.trace()) for root in roots]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept + 1))
        for batch in batches:
            own = (_matrix(batch, size) - mean) @ project
            own = np.column_stack([np.ones(len(own)), own])
            total += own.T @ own
        yield pa.record_batch({"cell": np.arange(total.size, dtype="i4"),
                               "value": total.ravel()})

    found = (fit.mapInArrow(products, "cell int, value double").groupBy("cell")
             .agg(F.sum("value")).collect())
    total = np.array([value for _, value in sorted(found)]).reshape(kept + 1, kept + 1) / n
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    error = float(np.abs(covariance - np.eye(kept)).max())
    squares = int(sums.dot(sums))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            x = _matrix(batch, size)
            whole = x.astype(object)
            far = n * n * (whole * whole).sum(axis=1) - 2 * n * whole.dot(sums) + squares
            far = pa.array([d if d < 2 ** 63 else None for d in far], pa.int64())
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(each)),
                "component": np.tile(np.arange(1, kept + 1, dtype="i4"), len(x)),
                "n": np.full(len(each), n, "i8"), "deviation": far.take(pa.array(each)),
                "whitened": ((x - mean) @ project).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(each), error)})

    return rows.mapInArrow(apply, SCHEMA)
