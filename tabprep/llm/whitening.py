"""Whiten vectors by principal components that come from exact whole numbers.

Vectors are laid on a grid of whole numbers. The scatter matrix of the distinct grid
vectors is then an exact sum, whatever the order in which tasks add to it, and so are
the coefficients of its characteristic polynomial:

1. Each task reduces the matrix to Hessenberg form modulo some primes and reads the
   polynomial off it. Chinese remaindering joins the remainders.
2. The roots are all real, so the signs of the shifted polynomial count exactly those
   above any point (Descartes). Bisection isolates each and narrows it to 128 bits.
3. Inverse iteration on the null space of matrix minus root gives the components; what
   is left over is computed exactly and solved for again, which mends close roots.

Only sums over pairs of dimensions ever reach the driver, never vectors.

Defined results: vectors that are null, empty, or hold a null, NaN or infinite component
are left out, as are those of another length than most have; components beyond 2**60
steps of the grid count as that many; repeated rows and rows with a null id all get their
result, but equal grid vectors count once in the fit; directions without any variance
have no component, so a table of equal vectors returns no rows. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import comb, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.exact_topk import usable
from tabprep.sources.storage import checkpoint_table

COMPONENTS = 16
# Steps of the grid in one unit of a component.
STEPS = 64
LIMIT = 2.0**60
LIMB = 32
ROOT_BITS = 128
VECTOR_BITS = 100


def on_grid(vectors: pa.Array) -> np.ndarray:
    """The grid vectors, one in each row; all of ``vectors`` have one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * STEPS), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact matrix product of whole numbers."""
    largest = max(1, int(np.abs(left).max(initial=0))) * max(1, int(np.abs(right).max(initial=0)))
    if largest * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left.astype(object) @ right.astype(object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's sum of products of each pair of dimensions, in limbs that can be added up as longs.

    A dimension that is always 1 comes first, so the number of vectors and their sums are products too.
    """
    total = 0
    for batch in batches:
        if batch.num_rows:
            grid = np.frombuffer(b"".join(batch["grid"].to_pylist()), np.int64).reshape(batch.num_rows, -1)
            grid = np.hstack([np.ones((len(grid), 1), np.int64), grid])
            total = total + _product(grid.T, grid).astype(object)
    rows = []
    if isinstance(total, np.ndarray):
        for i, j in zip(*np.triu_indices(len(total)), strict=True):
            left, limb = int(total[i, j]), 0
            while left not in (0, -1):
                rows.append((i, j, limb, left & (2**LIMB - 1)))
                left, limb = left >> LIMB, limb + 1
            rows.append((i, j, limb, left))
    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["i", "j", "limb", "value"]).astype("int64"))


def scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number n of vectors, their sums, and n * n times their covariance, all exact."""
    sums = fit.mapInArrow(_sums, "i long, j long, limb long, value long")
    total = np.zeros((size + 1, size + 1), dtype=object)
    for i, j, limb, value in sums.groupBy("i", "j", "limb").agg(F.sum("value")).collect():
        total[i, j] += value << (LIMB * limb)
    total = np.triu(total) + np.triu(total, 1).T
    n, sums = total[0, 0], total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Exact for odd n below 3 * 10**9."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31 whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime p < 2**31, the constant one first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        if below[0]:
            swap = [m, m + below[0]]
            h[swap] = h[swap[::-1]]
            h[:, swap] = h[:, swap[::-1]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m]) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    # Row k is the polynomial of the leading k rows and columns.
    found = np.zeros((size + 1, size + 1), dtype=np.int64)
    found[0, 0] = 1
    below_diagonal = np.ones(size, dtype=np.int64)
    for k in range(1, size + 1):
        if k > 1:
            below_diagonal[: k - 1] = below_diagonal[: k - 1] * h[k - 1, k - 2] % p
        weights = h[:k, k - 1] * below_diagonal[:k] % p
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - (weights[:, None] * found[:k] % p).sum(axis=0)) % p
    return found[size]


def characteristic_polynomial(fit: DataFrame, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), the constant one first, for a matrix without negative roots."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is largest if all roots are equal.
    bound = max(comb(size, k) * (-(-trace // k)) ** k for k in range(1, size + 1))
    primes = primes_beyond(2 * bound)

    def remainders(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"p": part["p"], "rest": [polynomial_modulo(matrix, p).tolist() for p in part["p"].tolist()]})

    spark = fit.sparkSession
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    product = prod(primes)
    total = np.zeros(size + 1, dtype=object)
    for p, rest in rows.mapInPandas(remainders, "p long, rest array<long>").collect():
        others = product // p
        total = (total + np.array(rest, dtype=object) * (others * pow(others, -1, p))) % product
    return [c - product if 2 * c > product else c for c in total.tolist()]


def _above(polynomial: list[int], point: int) -> int:
    """Number of roots above the point, for a polynomial whose roots are all real."""
    shifted = list(polynomial)
    for low in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, low - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def _narrowed(polynomial: list[int], low: int, high: int, above: int) -> int:
    """The only root in (low, high], rounded up; ``above`` roots are greater."""
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in reversed(polynomial):
            value = value * middle + c
        if value == 0:
            return middle
        if (value > 0) == (above % 2 == 0):
            high = middle
        else:
            low = middle
    return high


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """Up to ``count`` positive roots, greatest first and as often as they occur, times 2**shift; and the shift."""
    trace = -polynomial[-2]
    shift = max(0, ROOT_BITS - trace.bit_length())
    size = len(polynomial) - 1
    scaled = [c << (shift * (size - k)) for k, c in enumerate(polynomial)]
    roots: list[int] = []
    parts = [(0, 1 << (trace.bit_length() + shift), _above(scaled, 0), 0)]
    while parts and len(roots) < count:
        low, high, above_low, above_high = parts.pop()
        if above_low - above_high == 1:
            roots.append(_narrowed(scaled, low, high, above_high))
        elif high - low == 1:
            roots += [high] * (above_low - above_high)
        elif above_low > above_high:
            middle = (low + high) // 2
            above = _above(scaled, middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots[:count], shift


def null_space(matrix: np.ndarray, roots: list[int], shift: int) -> np.ndarray:
    """Unit vectors, one in each column, of roots (times 2**shift) that are equal or too close to tell apart."""
    size, many = len(matrix), len(roots)
    scale = int(np.trace(matrix)) << shift
    less = matrix * (1 << shift) - np.diag([roots[0]] * size).astype(object)
    near = (less / scale).astype(np.float64)
    found = np.linalg.qr(np.random.default_rng(1).normal(size=(size, many)))[0]
    for _ in range(4):
        found = np.linalg.qr(np.linalg.solve(near + np.eye(size) * 2.0**-50, found))[0]
    # What the matrix leaves of the vectors is known exactly, so each round gains digits.
    whole_number = np.vectorize(int, otypes=[object])
    exact = whole_number(found * 2.0**VECTOR_BITS)
    border = np.block([[near, found], [found.T, np.zeros((many, many))]])
    for _ in range(6):
        left = ((less @ exact) / (scale << VECTOR_BITS)).astype(np.float64)
        mend = np.linalg.lstsq(border, np.vstack([-left, np.zeros((many, many))]), rcond=2.0**-50)[0][:size]
        exact = exact + whole_number(mend * 2.0**VECTOR_BITS)
    found = (exact / (1 << VECTOR_BITS)).astype(np.float64)
    return found / np.linalg.norm(found, axis=0) if many == 1 else np.linalg.qr(found)[0]


def principal_components(matrix: np.ndarray, polynomial: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The roots as shares of the trace, greatest first, and their unit vectors, one in each column."""
    roots, shift = largest_roots(polynomial, count + 1)
    scale = int(np.trace(matrix)) << shift
    spaces, start = [], 0
    while start < min(count, len(roots)):
        end = start + 1
        while end < len(roots) and (roots[end - 1] - roots[end]) << 48 < scale:
            end += 1
        spaces.append(null_space(matrix, roots[start:end], shift))
        start = end
    return np.array([r / scale for r in roots[:count]]), np.hstack(spaces)[:, :count]


def _centred(grid: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the vectors' distance from the mean, exact."""
    if n * (int(np.abs(grid).max(initial=0)) + 1) + max(abs(s) for s in sums) < 2**62:
        return grid * n - sums.astype(np.int64)
    return grid.astype(object) * n - sums


def _deviation(centred: np.ndarray) -> pa.Array:
    if centred.dtype == np.int64 and int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2**63:
        return pa.array((centred**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(int(d)) for d in (centred.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row for each vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors fitted), deviation (n * n times
    the grid vector's squared distance from the mean, exact), whitened, explained (the component's share
    of all variance) and identity_error (how far the covariance of the fitted vectors' whitened values is
    from the identity, at most).
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    rows = rows.where(F.size("vector") == size)

    def gridded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([g.tobytes() for g in on_grid(batch["vector"])], pa.binary())], ["grid"])

    schema = (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double"
    )
    spark = vectors.sparkSession
    if not size:
        return spark.createDataFrame([], schema)
    fit = checkpoint_table(rows.select("vector").mapInArrow(gridded, "grid binary").distinct(), "grid-vectors")
    n, sums, matrix = scatter(fit, size)
    if not np.trace(matrix):
        return spark.createDataFrame([], schema)
    explained, axes = principal_components(matrix, characteristic_polynomial(fit, matrix), components)
    # The roots belong to n * n times the covariance.
    spread = np.sqrt(explained * float(np.trace(matrix)))
    count = len(explained)

    def whitened(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = _centred(grid, n, sums)
        return centred, centred.astype(np.float64) @ axes / spread

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            if batch.num_rows:
                grid = np.frombuffer(b"".join(batch["grid"].to_pylist()), np.int64).reshape(batch.num_rows, -1)
                own = whitened(grid)[1]
                total += own.T @ own
        cells = np.arange(count * count)
        yield pa.RecordBatch.from_pydict({"cell": cells, "value": total.ravel()})

    covariance = np.zeros(count * count)
    sums_of_cells = fit.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    for cell, value in sums_of_cells.collect():
        covariance[cell] = value / n
    error = float(np.abs(covariance.reshape(count, count) - np.eye(count)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, values = whitened(on_grid(batch["vector"]))
            many = len(values)
            each = pa.array(np.repeat(np.arange(many), count))
            columns = [
                batch["vec_id"].cast(pa.int64()).take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), many)),
                pa.array(np.full(many * count, n, dtype=np.int64)),
                _deviation(centred).take(each),
                pa.array(values.ravel()),
                pa.array(np.tile(explained, many)),
                pa.array(np.full(many * count, error)),
            ]
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(projected, schema)
