"""Whitens embeddings with principal components found from an exact characteristic polynomial.

Entries become integers, so that the scatter matrix of all vectors is exact however they are dealt
to tasks. Its characteristic polynomial is worked out modulo many primes, by reduction to
Hessenberg form, and put together by the Chinese remainder theorem. The scatter matrix is
symmetric, so all roots are real; then the sign changes among the coefficients, after a shift by t,
number the roots above t. Bisecting on that isolates each variance to some 120 bits, and one step of
inverse iteration in high precision gives its component, even where variances lie close together.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 1024  # steps per unit that entries are rounded down to
_BITS = 128
_DIGITS = 80


@dataclass
class Whitening:
    """Fitted on `n` vectors with per-dimension `sums`. Column i of `vectors` is a component, `variances`
    are those of n times the entries, and `explained` their shares of the total. `identity_error` is
    how far the covariance of whitened vectors is from the identity matrix at most."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _usable(vector: str, length: int | None = None) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col(vector).isNotNull() & F.forall(vector, finite)
    return usable if length is None else usable & (F.size(vector) == length)


def _steps(column: pa.Array, length: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, length)


def _moments(vectors: DataFrame, length: int) -> np.ndarray:
    """Exact sums of products of all entries and a leading 1, as Python integers."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1), dtype=object)
        for batch in batches:
            steps = _steps(batch.column(0), length)
            steps = np.concatenate([np.ones((len(steps), 1), dtype=np.int64), steps], axis=1)
            if np.abs(steps).max(initial=0) < 1 << 21:
                # Sums of 1024 such products are exact as doubles.
                for low in range(0, len(steps), 1024):
                    part = steps[low : low + 1024].astype(np.float64)
                    total += (part.T @ part).astype(np.int64).astype(object)
            else:
                total += steps.T.astype(object) @ steps.astype(object)
        i, j = np.triu_indices(length + 1)
        sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "total"])

    moments = np.zeros((length + 1, length + 1), dtype=object)
    parts = vectors.mapInArrow(add_up, "i int, j int, total decimal(38, 0)")
    for row in parts.groupBy("i", "j").agg(F.sum("total").cast("decimal(38, 0)").alias("total")).collect():
        moments[row.i, row.j] = moments[row.j, row.i] = int(row.total)
    return moments


def _primes(count: int) -> list[int]:
    """The largest primes below 2**31."""
    width = 64 * count + 1000
    low, composite = 2**31 - width, np.zeros(width, dtype=bool)
    small = np.ones(46342, dtype=bool)
    for p in range(2, 46342):
        if small[p]:
            small[2 * p :: p] = False
            composite[-low % p :: p] = True
    return [low + int(i) for i in np.flatnonzero(~composite)[::-1][:count]]


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant first."""
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    d, each, p = len(matrix), np.arange(len(primes)), primes[:, None]
    for k in range(1, d - 1):
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[each, pivot], h[each, k] = h[each, k].copy(), h[each, pivot].copy()
        h[each, :, pivot], h[each, :, k] = h[each, :, k].copy(), h[each, :, pivot].copy()
        inverse = np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(h[:, k, k - 1], primes)])
        factors = h[:, k + 1 :, k - 1] * inverse[:, None] % p
        h[:, k + 1 :] = (h[:, k + 1 :] - factors[:, :, None] * h[:, k : k + 1] % p[:, None]) % p[:, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factors[:, None] % p[:, None]).sum(axis=2)) % p
    found = np.zeros((d + 1, len(primes), d + 1), dtype=np.int64)
    found[0, :, 0] = 1
    for k in range(1, d + 1):
        found[k, :, 1:] = found[k - 1, :, :-1]
        found[k] -= h[:, k - 1, k - 1, None] * found[k - 1] % p
        below = np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % primes
            found[k] -= (below * h[:, i - 1, k - 1] % primes)[:, None] * found[i - 1] % p
        found[k] %= p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients, constant first, of a symmetric integer matrix without negative eigenvalues.

    No coefficient exceeds (1 + mean eigenvalue) ** size, which says how many primes are needed.
    They are dealt to tasks; the matrix goes along.
    """
    bound = 2 * (2 + int(np.trace(matrix)) // len(matrix)) ** len(matrix)
    primes = _primes(bound.bit_length() // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_numpy()
            rest = polynomials_modulo(matrix, own).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(rest, pa.list_(pa.int64()))], names=["prime", "rest"])

    table = spark.range(len(primes)).select(F.get(F.lit(primes), F.col("id").cast("int")).cast("long").alias("prime"))
    value, modulus = np.zeros(len(matrix) + 1, dtype=object), 1
    for row in table.mapInArrow(reduce, "prime long, rest array<long>").collect():
        value += modulus * ((np.array(row.rest, dtype=object) - value) * pow(modulus, -1, row.prime) % row.prime)
        modulus *= row.prime
    return [int(v) - modulus if 2 * v > modulus else int(v) for v in value]


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """Up to `count` positive roots, with repeats, of a polynomial whose roots are all real and none negative."""
    degree = len(polynomial) - 1
    total = -polynomial[-2]
    shift = max(_BITS - total.bit_length(), 0)
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial)][::-1]

    @lru_cache(None)
    def above(t: int) -> int:
        """Number of roots greater than t."""
        rest, signs = scaled, []
        for _ in range(degree + 1):
            rest = list(accumulate(rest, lambda high, low: high * t + low))
            signs.append(rest.pop())
        signs = [c > 0 for c in signs if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    roots = []
    for k in range(1, min(count, above(0)) + 1):
        low, high = 0, 1 << (total << shift).bit_length()
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= k else (low, middle)
        with localcontext(prec=_DIGITS):
            roots.append((Decimal(low) + Decimal(high)) / 2 / (1 << shift))
    return roots


def null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector that `matrix` stretches by `root`, orthogonal to the `others`."""
    with localcontext(prec=_DIGITS):
        d, chance = len(matrix), random.Random(seed)
        rows = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])(matrix)
        rows[np.arange(d), np.arange(d)] -= root
        start = np.array([Decimal(chance.randrange(1, 10**6)) for _ in range(d)], dtype=object)
        rows = np.concatenate([rows, start[:, None]], axis=1)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            if not rows[k, k]:
                rows[k, k] = root.scaleb(-_DIGITS)
            rows[k + 1 :, k:] -= (rows[k + 1 :, k] / rows[k, k])[:, None] * rows[k, k:]
        vector = np.zeros(d, dtype=object)
        for k in reversed(range(d)):
            vector[k] = (rows[k, d] - rows[k, k + 1 : d] @ vector[k + 1 :]) / rows[k, k]
        vector /= (vector @ vector).sqrt()
        for other in others:
            vector = vector - (vector @ other) * other
        return vector / (vector @ vector).sqrt()


def fit_whitening(embeddings: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit on all vectors of the table; None if it has none that vary.

    Null vectors and those with null or non-finite entries are left out, and so are vectors of
    another length than most have. Directions without variance give no component.
    """
    spark, usable = embeddings.sparkSession, embeddings.filter(_usable(vector)).select(vector)
    common = usable.groupBy(F.size(vector).alias("d")).count().filter("d > 0").orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return None
    moments = _moments(usable.filter(F.size(vector) == common.d), common.d)
    n, sums = int(moments[0, 0]), moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    total = int(np.trace(scatter))
    if not total:
        return None
    roots, vectors = largest_roots(characteristic_polynomial(spark, scatter), components), []
    for seed, root in enumerate(roots):
        vectors.append(null_vector(scatter, root, vectors, seed))
    columns, variances = np.array(vectors, dtype=np.float64).T, np.array(roots, dtype=np.float64)
    covariance = columns.T @ scatter.astype(np.float64) @ columns / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(covariance - np.eye(len(roots))).max())
    return Whitening(n, [int(s) for s in sums], columns, variances, variances / float(total), error)


def whiten(embeddings: DataFrame, fitted: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`key`, `deviation` and `whitened` of each usable vector (see `fit_whitening`).

    `whitened` has one entry per component, each of mean 0 and variance 1 over the vectors fitted
    on. `deviation` is the exact squared distance from the mean of n times the entries, in steps of
    1/1024; null where it is no 64-bit integer. Without a fit there are no rows.
    """
    schema = f"{key} {dict(embeddings.dtypes)[key]}, deviation long, whitened array<double>"
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    length, weights = len(fitted.sums), fitted.vectors / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column(vector), length)
            wide = fitted.n * int(np.abs(steps).max(initial=0)) + max(map(abs, fitted.sums))
            kind = np.int64 if wide**2 * length < 1 << 63 else object
            apart = fitted.n * steps.astype(kind) - np.array(fitted.sums, dtype=kind)
            squares = [v if v < 1 << 63 else None for v in (apart * apart).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(squares, pa.int64()),
                 pa.array(list(apart.astype(np.float64) @ weights), pa.list_(pa.float64()))],
                names=[key, "deviation", "whitened"],
            )

    return embeddings.filter(_usable(vector, length)).select(key, vector).mapInArrow(project, schema)
