"""Whitening of embeddings: leading components by spectrum slicing, applied to every vector.

Covariances are summed inside tasks, so only a matrix of dimension by dimension reaches the
driver. There, the signs of an LDL' factorisation of the shifted matrix count the eigenvalues
above the shift. Such counts isolate each leading eigenvalue, Rayleigh quotient iteration finds
it, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.storage import stored

COMPONENTS = 16
# Entries become whole numbers: steps of 1/64, moved by an offset.
STEPS, OFFSET = 64, 1_000_000
# Scaled entries beyond this bound count as the bound, so that sums of a batch fit 64 bits.
LARGEST = float(2 ** 45)
# Eigenvalues below this part of the largest one are rounding errors of a flat direction.
FLAT = 1e-12
# Bound on the growth of factors that decides between pivots of one and of two rows.
_PIVOT = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law they are as many as the positive pivots of an LDL' factorisation of the
    shifted matrix. Pivots are chosen over the whole remainder, so small ones do no harm.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        sizes = np.abs(rest)
        i, j = np.unravel_index(sizes.argmax(), sizes.shape)
        if sizes[i, j] == 0:
            break
        k = int(np.diagonal(sizes).argmax())
        pivots = [k] if sizes[k, k] >= _PIVOT * sizes[i, j] else [int(i), int(j)]
        # A pivot of two rows is chosen only where it has one positive and one negative value.
        positive += 1 if len(pivots) == 2 else int(rest[k, k] > 0)
        others = np.setdiff1d(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = (rest[np.ix_(others, others)]
                - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T))
        rest = (rest + rest.T) / 2
    return positive


def _refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray,
            start: np.ndarray) -> tuple[float, np.ndarray] | None:
    """The eigenpair between ``low`` and ``high``, orthogonal to the rows of ``found``.

    None if the iteration leaves the interval.
    """
    vector, shift = start, (low + high) / 2
    best = (np.inf, shift, vector)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += np.finfo(float).eps
            continue
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error < best[0]:
            best = (error, value, vector)
        elif step > 3:
            break
        if step >= 2:
            shift = value
    error, value, vector = best
    slack = 1e-13
    return (value, vector) if error < 1e-11 and low - slack <= value <= high + slack else None


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues in falling order, and their unit vectors as rows.

    Flat directions have no component. Equal eigenvalues share their space in any order.
    """
    size, scale = len(covariance), float(np.trace(covariance))
    values, vectors = np.empty(0), np.empty((0, size))
    if not size or not scale > 0:
        return values, vectors
    matrix = covariance / scale
    counts = {0.0: count_above(matrix, 0.0), 2.0: 0}
    starts = np.random.default_rng(7)
    while len(values) < min(most, size):
        number = len(values) + 1
        pair = None
        while pair is None:
            low = max((s for s, n in counts.items() if n >= number), default=None)
            if low is None:
                return values * scale, vectors
            high = min(s for s, n in counts.items() if n < number)
            if counts[low] - counts[high] == 1 or high - low < 1e-13:
                pair = _refine(matrix, low, high, vectors, starts.standard_normal(size))
                if pair is None and high - low < 1e-13:
                    raise ArithmeticError(f"component {number} doesn't converge")
            if pair is None:
                middle = (low + high) / 2
                counts[middle] = count_above(matrix, middle)
        value, vector = pair
        if value <= FLAT * (values[0] if len(values) else value / FLAT / 2):
            break
        margin = 1e-10 * max(value, 1e-3)
        if not count_above(matrix, value + margin) < number <= count_above(matrix, value - margin):
            raise ArithmeticError(f"component {number} has another number")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values * scale, vectors


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with ``sums`` per dimension."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; whole numbers are taken off first, to lose no digits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole).astype(float) - part

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors.T / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of ``(n * x - sum)`` squared, for each row."""
        largest = float(np.abs(self.centred(x)).max(initial=0)) * self.n + self.n
        exact = np.int64 if largest ** 2 * x.shape[1] < 2.0 ** 62 and largest < 2.0 ** 31 else object
        whole = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([s % self.n for s in self.sums], exact)
        far = (x - whole).astype(exact) * self.n - part
        return (far * far).sum(axis=1).tolist()


def scaled(entry: Column) -> Column:
    steps = F.floor(entry.cast("double") * STEPS)
    return (F.greatest(F.least(steps.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long")
            + F.lit(OFFSET).cast("long"))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` for the vectors that have only finite entries and the commonest length."""
    odd = F.exists("embedding", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    whole = vectors.filter(F.col("embedding").isNotNull() & ~odd & (F.size("embedding") > 0))
    length = (whole.groupBy(F.size("embedding").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    return (whole.filter(F.size("embedding") == (length.length if length else 0))
            .select("vec_id", F.transform("embedding", scaled).alias("x")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _gram(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of products of all pairs of columns of ``of(x)``, over all rows.

    Tasks send one matrix each, by rows; each row of the matrix is summed in a task of its own.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                made = of(_matrix(batch))
                total = total + made.T @ made
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict(
                {"i": pa.array(range(len(total)), pa.int32()),
                 "line": pa.array(list(total), pa.list_(pa.float64()))})

    def summed(group: pa.Table) -> pa.Table:
        lines = group.column("line").combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
        return pa.table({"i": group.column("i")[:1], "line": pa.array([lines.sum(axis=0)],
                                                                      pa.list_(pa.float64()))})

    schema = "i int, line array<double>"
    lines = rows.select("x").mapInArrow(partial, schema).groupBy("i").applyInArrow(summed, schema)
    return np.array([row.line for row in sorted(lines.collect(), key=lambda row: row.i)])


def fit_whitening(x: DataFrame, most: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """Fit on each distinct ``x`` once; also say how far the whitened covariance is from the
    identity. None without any vector."""
    fit = stored(x.select("x").distinct(), "distinct-vectors")
    sums = (fit.select(F.posexplode("x").alias("i", "entry")).groupBy("i")
            .agg(F.sum(F.col("entry").cast("decimal(20,0)")).alias("total"), F.count("*").alias("n"))
            .orderBy("i").collect())
    if not sums:
        return None
    n = sums[0].n
    mean = Whitening(n, [int(row.total) for row in sums], np.empty(0), np.empty((0, len(sums))), 0.0)
    covariance = _gram(fit, mean.centred) / n
    values, vectors = leading_components(covariance, most)
    model = Whitening(n, mean.sums, values, vectors, float(np.trace(covariance)))
    if not len(values):
        return model, 0.0
    # The added column of ones gives the sums beside the products.
    products = _gram(fit, lambda x: np.column_stack([model.whitened(x), np.ones(len(x))])) / n
    whitened = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    return model, float(np.abs(whitened - np.eye(len(values))).max())


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whiten every vector of ``vec_id, embedding``; further columns are ignored.

    Returns a row for each vector and component: ``vec_id, component`` (from 1, by falling
    eigenvalue), ``n`` (distinct vectors fitted), ``deviation decimal(38,0)`` (exact squared
    distance from the mean, times n squared), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error``.

    Vectors that are null or empty, have null, NaN or infinite entries, or another length than
    most, are left out. Repeated rows each get their own result but count once for the fit. Ids
    may be null or repeat. Without variance there is no component, and so no row. The driver holds
    one square matrix of the dimension and needs time by its cube.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    x = usable(vectors)
    fitted = fit_whitening(x, most)
    if fitted is None or not len(fitted[0].values):
        return vectors.sparkSession.createDataFrame([], schema)
    model, error = fitted

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = _matrix(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(map(str, model.deviation(entries)), pa.string()),
                     pa.array(list(model.whitened(entries)), pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"])

    rows = x.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        applied, "vec_id long, deviation string, whitened array<double>")
    shares = F.array(*[F.lit(float(value / model.trace)) for value in model.values])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All stored embeddings; a deviation beyond 64 bits is null."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
