"""Whitening of embeddings along their leading principal components.

The covariance of the distinct vectors is summed on the executors; it has the
size of the vectors, however many there are. Its leading eigenvalues are found
by slicing the spectrum: factoring the shifted covariance C - s as L D L^T
shows, by the signs of D, how many eigenvalues lie above s. Halving intervals
by these counts isolates each leading eigenvalue. Rayleigh quotient iteration,
which converges cubically, then gives it and its vector to full precision, and
counts on both sides of the result certify which eigenvalue it is.

Entries are taken as whole numbers of steps, so that equal vectors can be told
and squared distances summed exactly.
"""

from dataclasses import dataclass
from math import copysign

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from soundstage.session import materialize

STEPS = 256
COMPONENTS = 4
# Whole numbers up to this one are exact as double.
_EXACT = 2.0 ** 53
# As shares of the largest eigenvalue: smaller ones count as zero, and nearer ones as equal.
ZERO = 1e-12
EQUAL = 1e-13


class Spectrum:
    """Counts the eigenvalues of a symmetric matrix on either side of a shift.

    The matrix is brought to tridiagonal form once, which keeps its eigenvalues;
    a factorisation L D L^T of the shifted matrix then takes one pass.
    """

    def __init__(self, matrix: np.ndarray):
        a = matrix.copy()
        for k in range(len(a) - 2):
            v = a[k + 1:, k].copy()
            edge = -copysign(np.linalg.norm(v), v[0])
            v[0] -= edge
            if size := np.linalg.norm(v):
                v /= size
                rest = a[k + 1:, k + 1:]
                w = rest @ v
                w -= (v @ w) * v
                rest -= 2 * (np.outer(v, w) + np.outer(w, v))
                a[k + 1, k] = edge
        self.diagonal, self.beside = np.diagonal(a).tolist(), [0.0, *np.diagonal(a, -1).tolist()]
        self.bound = float(np.abs(matrix).sum(axis=1).max())  # no eigenvalue is larger

    def above(self, shift: float) -> int:
        """How many eigenvalues exceed ``shift``: the positive entries of D."""
        count, d = 0, 1.0
        for on, off in zip(self.diagonal, self.beside):
            d = on - shift - off * off / d
            if d == 0:
                d = -1e-300
            count += d > 0
        return count


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that are zero are left out. Equal ones get perpendicular vectors.
    """
    values, vectors = np.zeros(0), np.zeros((0, len(covariance)))
    if not covariance.any():
        return values, vectors
    spectrum = Spectrum(covariance)
    top = spectrum.bound
    for number in range(1, min(most, spectrum.above(ZERO * top)) + 1):
        low, high = _isolate(spectrum, number)
        value, vector = _refine(covariance, vectors, low, high, EQUAL * top)
        slack = 2 * EQUAL * top
        if not spectrum.above(value + slack) < number <= spectrum.above(value - slack):
            raise ArithmeticError(f"{value} is not eigenvalue number {number}")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _isolate(spectrum: Spectrum, number: int) -> tuple[float, float]:
    """An interval around one eigenvalue, or equal ones, with no other within its own width on either side."""
    low, high = 0.0, spectrum.bound * (1 + EQUAL)
    while high - low > EQUAL * spectrum.bound:
        width = high - low
        if spectrum.above(high + width) == number - 1 and spectrum.above(low - width) == number:
            break
        middle = (low + high) / 2
        if spectrum.above(middle) >= number:
            low = middle
        else:
            high = middle
    return low, high


def _refine(covariance: np.ndarray, known: np.ndarray, low: float, high: float, slack: float):
    """The eigenvalue in an isolating interval and its unit vector, perpendicular to the ``known`` ones."""
    width, shift, size = high - low, (low + high) / 2, len(covariance)
    x, last = _perpendicular(np.random.default_rng(len(known)).standard_normal(size), known), np.inf
    for _ in range(200):
        try:
            x = np.linalg.solve(covariance - shift * np.eye(size), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            x = np.linalg.solve(covariance - (shift + slack / 8) * np.eye(size), x)
        x = _perpendicular(x, known)
        value = float(x @ covariance @ x)
        error = float(np.linalg.norm(covariance @ x - value * x))
        if error <= slack and error >= last / 4:  # as exact as it gets
            return value, x
        last = error
        if low - width < value - error and value + error < high + width:
            shift = value  # only the wanted eigenvalue can be this near: the quotient becomes the shift
    raise ArithmeticError(f"no eigenvector found between {low} and {high}")


def _perpendicular(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x / np.linalg.norm(x)
        x = x - known.T @ (known @ x)
    return x / np.linalg.norm(x)


@dataclass
class Whitening:
    """What the distinct vectors of a table say: their number and sums, and the leading components."""

    n: int
    sums: list              # by dimension, in steps
    values: np.ndarray      # eigenvalues, falling
    vectors: np.ndarray     # their unit vectors, as rows
    explained: np.ndarray   # share of the whole variance
    identity_error: float   # how far the whitened vectors' covariance is from the identity

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def axes(self) -> np.ndarray:
        """What a centred vector is multiplied by."""
        return (self.vectors / np.sqrt(self.values)[:, None]).T


def _in_steps(vector: str) -> Column:
    """A vector as whole numbers of steps; null if an entry is null, not finite or too large to be exact."""
    entries = F.transform(vector, lambda c: c.cast("double") * STEPS)
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < _EXACT, F.lit(False)))
    return F.when(usable, F.transform(entries, lambda e: F.floor(e)))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _room(x: np.ndarray, most: int) -> np.ndarray:
    """``x`` as 64-bit numbers, or as numbers of any size where entries reach ``most``."""
    return x.astype(object) if len(x) and np.abs(x).max() >= most else x


def _sums(steps: DataFrame) -> list:
    """Exact sums of the vectors by dimension."""

    def add(batches):
        total = 0
        for batch in filter(len, batches):
            total = total + _room(_matrix(batch.column("x")), 2 ** 40).sum(axis=0).astype(object)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(total)), pa.int32()), pa.array([str(t) for t in total], pa.string()),
            ], names=["dimension", "total"])

    parts = steps.select("x").mapInArrow(add, "dimension int, total string")
    found = parts.groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(r.total) for r in found.orderBy("dimension").collect()]


def _covariance(steps: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors times ``axes``, from one partial matrix per task."""
    row = "i int, products array<double>"

    def pack(total):
        return pa.RecordBatch.from_arrays([
            pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.list_(pa.float64())),
        ], names=["i", "products"])

    def multiply(batches):
        total = np.zeros((axes.shape[1],) * 2)
        for batch in filter(len, batches):
            centred = (_matrix(batch.column("x")) - mean) @ axes
            total += centred.T @ centred
        yield pack(dict(enumerate(total)))

    def add(batches):
        total = {}
        for batch in filter(len, batches):
            for i, products in zip(batch.column("i").to_pylist(), _matrix(batch.column("products"))):
                total[i] = total.get(i, 0) + products
        yield pack(total)

    rows = steps.select("x").mapInArrow(multiply, row).repartition("i").mapInArrow(add, row).collect()
    return np.array([r.products for r in sorted(rows, key=lambda r: r.i)]) / n


def fit_whitening(steps: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Components of the distinct vectors in the column ``x`` of whole numbers; none without vectors."""
    distinct = materialize(steps.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _sums(distinct)
    fit = Whitening(n, sums, np.zeros(0), np.zeros((0, len(sums))), np.zeros(0), 0.0)
    if not n:
        return fit
    covariance = _covariance(distinct, n, fit.mean, np.eye(len(sums)))
    fit.values, fit.vectors = leading_components(covariance, most)
    fit.explained = fit.values / np.trace(covariance)
    if len(fit.values):
        whitened = _covariance(distinct, n, fit.mean, fit.axes())
        fit.identity_error = float(np.abs(whitened - np.eye(len(fit.values))).max())
    return fit


def _deviations(x: np.ndarray, n: int, sums: list) -> list[int]:
    """Sum of (n * x - sum)^2 over the dimensions of each vector, exactly."""
    x = _room(x, 2 ** 24)
    high, low = (np.array(part).astype(x.dtype) for part in zip(*(divmod(s, 2 ** 31) for s in sums)))
    squares, own = (x * x).sum(axis=1), sum(s * s for s in sums)
    return [
        n * n * int(a) - 2 * n * (int(b) * 2 ** 31 + int(c)) + own for a, b, c in zip(squares, x @ high, x @ low)
    ]


def whiten(vectors: DataFrame, most: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: vec_id, n, deviation, whitened, explained, identity_error.

    ``whitened`` holds up to ``most`` numbers: the vector, less the mean of the ``n``
    distinct vectors, along each leading component, in units of its standard
    deviation. ``explained`` is each component's share of the variance,
    ``deviation`` the exact squared distance from the mean, times n squared, in
    steps of 1/256. Components without variance are left out, so all arrays are
    empty where all vectors are equal.

    A vector that is null, or has an entry that is null, not finite or 2^45 or
    more, gives no row, and neither does one of another length than most vectors
    have (the greater length, if two are as frequent). Repeated rows and null ids
    give rows like others. Other columns are not read.
    """
    steps = vectors.select(F.col(id_col).alias("vec_id"), _in_steps(vector_col).alias("x")).where("size(x) > 0")
    steps = materialize(steps, "vectors-in-steps")
    lengths = steps.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = steps.where(F.size("x") == (lengths.length if lengths else 0))
    fit = fit_whitening(steps, most)

    def apply(batches):
        axes, mean = fit.axes(), fit.mean
        for batch in filter(len, batches):
            x = _matrix(batch.column("x"))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(_deviations(x, fit.n, fit.sums), pa.decimal128(38, 0)),
                pa.array(list((x - mean) @ axes), pa.list_(pa.float64())),
            ], names=["vec_id", "deviation", "whitened"])

    kind = steps.schema["vec_id"].dataType.simpleString()
    return steps.mapInArrow(apply, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>").alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
