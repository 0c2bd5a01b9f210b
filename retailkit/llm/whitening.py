"""Whitening of embeddings by their leading principal components.

The covariance matrix is summed up by Spark; only that matrix, whose size depends
on the number of dimensions and not of vectors, reaches the driver.  There its
leading eigenvalues are found by slicing the spectrum: the signs in an LDLᵀ
factorisation of the shifted matrix tell how many eigenvalues lie above the shift,
so halving intervals isolates each one.  Rayleigh quotient iteration then
converges to it, and two more counts certify that it has the right number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.llm.common import fixed

SCALE = 256  # steps that a unit of a component is divided into
LARGEST = 2.0**62  # scaled components from here on are not representable
EPS = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one, by reflections."""
    a = np.array(matrix, float)
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        size = np.linalg.norm(v)
        if np.linalg.norm(v[1:]) <= EPS * size * EPS:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[i + 1 :, i:] -= 2 * np.outer(v, v @ a[i + 1 :, i:])
        a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix's LDLᵀ factorisation."""
    least = EPS * EPS * (1 + float(np.abs(diagonal).max()))
    pivot, squares, above = 1.0, [0.0, *(side * side).tolist()], 0
    for d, s in zip((diagonal - shift).tolist(), squares):
        pivot = d - s / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _iterate(matrix: np.ndarray, shift: float, found: list[np.ndarray], tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, orthogonal to those ``found`` before."""
    x = np.cos(np.arange(1, len(matrix) + 1.0) * (1 + len(found)))  # any vector that is not orthogonal to the wanted one
    value = shift
    for turn in range(30):
        for nudge in (0.0, tolerance, 3 * tolerance):
            try:
                x = np.linalg.solve(matrix - (value + nudge) * np.eye(len(matrix)), x)
                break
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                continue
        x /= np.abs(x).max()
        for _ in range(2):
            for v in found:
                x -= (v @ x) * v
        x /= np.linalg.norm(x)
        if turn:  # the first two steps keep the shift, which leads to the eigenvalue next to it
            value = float(x @ matrix @ x)
            if np.linalg.norm(matrix @ x - value * x) <= tolerance:
                break
    return value, x


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Directions without variance are left out, so there can be fewer than ``wanted``.
    """
    size = float(np.trace(matrix))
    tolerance = 8 * EPS * size * np.sqrt(len(matrix))
    diagonal, side = tridiagonal(matrix) if size > 0 else (np.zeros(1), np.zeros(0))
    values, vectors = [], []
    for number in range(1, min(wanted, len(matrix)) + 1):
        low, high = len(matrix) * tolerance, size + tolerance
        if size <= 0 or count_above(diagonal, side, low) < number:
            break
        while True:
            # At least ``number`` eigenvalues lie above ``low``, and fewer above ``high``.
            alone = count_above(diagonal, side, low) == number and count_above(diagonal, side, high) == number - 1
            if alone or high - low <= tolerance:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, tolerance)
                certain = count_above(diagonal, side, value + 4 * tolerance) < number <= count_above(diagonal, side, value - 4 * tolerance)
                if certain or high - low <= tolerance:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, side, middle) >= number else (low, middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix)).T


@dataclass
class Space:
    """What is known of the distinct vectors of one length: number, sums, and what whitens them."""

    n: int
    sums: np.ndarray
    whitener: np.ndarray | None = None
    explained: np.ndarray | None = None
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less the mean; whole numbers are subtracted first, so no digits are lost."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum of the squares of ``n * x - sums``, exact; None where it is beyond a long."""
        about = ((self.centred(x) * self.n) ** 2).sum(1)
        if (about < 2.0**62).all():
            return ((x * self.n - self.sums) ** 2).sum(1).tolist()
        exact = [sum((v * self.n - s) ** 2 for v, s in zip(row, self.sums.tolist())) for row in x.tolist()]
        return [v if v < 2**63 else None for v in exact]


def _matrices(batch: pa.RecordBatch):
    """Length and matrix of the vectors of each length in a batch, with their rows."""
    lengths = batch["x"].value_lengths().to_numpy()
    for d in np.unique(lengths):
        rows = np.flatnonzero(lengths == d)
        yield int(d), batch["x"].take(pa.array(rows)).flatten().to_numpy().reshape(-1, d), rows


def _summed(fit: DataFrame, of, spaces: dict[int, Space] | None = None) -> dict[int, np.ndarray]:
    """For each length of vectors the sum of ``of(x, space)``, a matrix; every task adds up its own rows first."""

    def partial(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for d, x, _ in _matrices(batch):
                sums[d] = sums.get(d, 0) + of(x, spaces and spaces[d])
        for d, m in sums.items():
            yield pa.RecordBatch.from_pydict({"d": [d] * len(m), "i": range(len(m)), "row": m.tolist()}, pa.schema([("d", pa.int32()), ("i", pa.int32()), ("row", pa.list_(kind))]))

    whole = spaces is None
    kind = pa.int64() if whole else pa.float64()
    rows = fit.mapInArrow(partial, f"d int, i int, row array<{'long' if whole else 'double'}>")
    total = rows.groupBy("d", "i").applyInPandas(lambda g: g.iloc[:1].assign(row=[np.sum(np.stack(g["row"]), 0)]), rows.schema).toPandas()
    return {int(d): np.stack(g.sort_values("i")["row"]) for d, g in total.groupby("d")}


def fit_spaces(fit: DataFrame, components: int) -> dict[int, Space]:
    """Means and whitening matrices from the distinct vectors ``x``, for each length of vectors."""
    counted = _summed(fit, lambda x, _: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]))
    spaces = {d: Space(int(m[1, 0]), m[0]) for d, m in counted.items()}

    def products(x: np.ndarray, space: Space) -> np.ndarray:
        c = space.centred(x) if space.whitener is None else space.centred(x) @ space.whitener
        return c.T @ c

    for d, m in _summed(fit, products, spaces).items():
        covariance = m / spaces[d].n
        values, vectors = leading_components((covariance + covariance.T) / 2, components)
        spaces[d].whitener = vectors / np.sqrt(values)
        spaces[d].explained = values / np.trace(covariance) if len(values) else values
    for d, m in _summed(fit, products, {d: s for d, s in spaces.items()}).items():
        spaces[d].error = float(np.abs(m / spaces[d].n - np.eye(len(m))).max(initial=0))
    return spaces


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every row of ``vectors`` and leading component.

    Components of ``embedding`` are rounded down to steps of 1/256 first, and every
    distinct vector ``x`` counts once for the covariance.  ``n`` is their number,
    ``deviation`` the sum of squares of ``n * x`` less the sum of all ``x`` (NULL
    if beyond a long), ``whitened`` the place on the component in standard
    deviations, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the whitened vectors' covariance is from the identity.

    Rows whose vector is NULL, empty, or holds a NULL, non-finite or larger than
    representable entry are left out.  Repeated rows and rows without ``vec_id``
    are returned like others.  Vectors of different lengths form spaces of their
    own.  Directions without variance are no components, so a table of equal
    vectors, like an empty one, gives no rows.  Other columns play no part.
    """
    v = F.col("embedding")
    usable = F.forall(v, lambda c: c.isNotNull() & (F.abs(c.cast("double")) * SCALE < LARGEST) & ~F.isnan(c)) & (F.size(v) > 0)
    rows = vectors.where(usable).select("vec_id", F.transform(v, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))
    spaces = fit_spaces(fixed(rows.select("x").distinct()), components)

    def placed(batches):
        for batch in batches:
            for d, x, at in _matrices(batch):
                s = spaces[d]
                k = len(s.explained)
                columns = {
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(at, k))), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(k * len(x), s.n)), "deviation": pa.array(s.deviation(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "whitened": pa.array((s.centred(x) @ s.whitener).ravel()), "explained": pa.array(np.tile(s.explained, len(x))),
                    "identity_error": pa.array(np.full(k * len(x), s.error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(placed, schema)
