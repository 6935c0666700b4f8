"""Whitening of whole-number vectors: uncorrelated components of variance one.

Means and covariances are summed by Spark in whole numbers, so they are exact.  The
eigenvectors are first worked out in single precision and then corrected by the iteration of
Ogita and Aishima, which needs only matrix products in higher precision.  Eigenvalues that lie
too close together for it are separated by small eigenproblems of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.llm.storage import stored

#: Whole numbers below this are exact in double precision.
EXACT_DOUBLES = 2**53
WHITENED = "n long, deviation decimal(38,0), values array<double>, explained array<double>, identity_error double"
NONE_WHITENED = pa.array(
    [],
    pa.struct({"n": pa.int64(), "deviation": pa.decimal128(38, 0), "values": pa.list_(pa.float64()), "explained": pa.list_(pa.float64()), "identity_error": pa.float64()}),
)


def fixed_point(embedding: str, scale: int) -> Column:
    """Components multiplied by ``scale`` and rounded down; null if one is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _groups(eigenvalues: np.ndarray, closest: float) -> list[np.ndarray]:
    """Places of eigenvalues, in groups whose members follow each other within ``closest``."""
    order = np.argsort(eigenvalues)
    return np.split(order, np.flatnonzero(np.diff(eigenvalues[order]) > closest) + 1)


def eigenvectors(symmetric: np.ndarray, most_steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns), both to double precision."""
    a = symmetric.astype(np.longdouble)
    size = float(np.abs(a).max(initial=0)) or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm, before = float(np.linalg.norm(a.astype(float), 2)), np.inf
    for _ in range(most_steps):
        # What the vectors lack to be orthonormal, and to make the matrix diagonal.
        lack, turned = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(lack))
        off = turned - np.diag(values)
        closest = 2 * (float(np.linalg.norm(off.astype(float))) + norm * float(np.linalg.norm(lack.astype(float))))
        gaps = values[None] - values[:, None]
        apart = np.abs(gaps) > closest
        change = np.where(apart, (turned + values * lack) / np.where(apart, gaps, 1), lack / 2)
        x = x + x @ change
        for group in _groups(values, closest):
            if len(group) > 1:
                part = x[:, group]
                inner = part.T @ (a @ part - values[group].mean() * part)
                largest = float(np.abs(inner).max()) or 1.0
                x[:, group] = part @ np.linalg.eigh(((inner + inner.T) / (2 * largest)).astype(float))[1]
        left = float(np.abs(change).max(initial=0))
        if left < 1e-17 or (left < 1e-14 and left >= before):
            break
        before = left
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))


@dataclass
class Whitener:
    """Whitens vectors of one length.

    count: different vectors it was fitted to; near: their mean, rounded; rest: the sum of
    their differences to it; directions: eigenvectors over the roots of their eigenvalues;
    explained: the eigenvalues' shares; identity_error: how far the covariance of the whitened
    vectors is from the identity.
    """

    count: int
    near: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.near) - self.rest.astype(float) / self.count) @ self.directions

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """The exact squared distance of each vector, times count, from the sum of all."""
        away = vectors - self.near
        largest = self.count * int(np.abs(away).max(initial=0)) + int(np.abs(self.rest).max(initial=0))
        if largest**2 * max(1, vectors.shape[1]) < 2**63:
            return pa.array(((self.count * away - self.rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array(((self.count * away.astype(object) - self.rest) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))


def _matrices(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By vector length: the places of such vectors in the array, and the vectors as a matrix."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        places = np.flatnonzero(sizes == size)
        found[size] = places, vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return found


def _whole_products(vectors: np.ndarray) -> np.ndarray:
    """The matrix of inner products of the columns, exact."""
    if float(np.abs(vectors).max(initial=0)) ** 2 * len(vectors) < EXACT_DOUBLES:
        return (vectors.T.astype(float) @ vectors.astype(float)).astype(np.int64).astype(object)
    return vectors.T.astype(object) @ vectors.astype(object)


def _summed_products(fit: DataFrame, products: Callable[[np.ndarray, int], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sum a matrix over all rows, by vector length.  Only the sums come to the driver."""
    arrow = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def multiply(batches):
        for batch in batches:
            for size, (_, vectors) in _matrices(batch["vector"]).items():
                values = products(vectors, size)
                across, down = np.indices(values.shape, np.int32)
                columns = [np.full(values.size, size, np.int32), across.ravel(), down.ravel(), pa.array(values.ravel().tolist(), arrow)]
                yield pa.record_batch(columns, ["size", "i", "j", "value"])

    parts = fit.mapInArrow(multiply, f"size int, i int, j int, value {kind}")
    total = F.sum("value").cast(kind).alias("value")
    found: dict[int, dict[tuple[int, int], object]] = {}
    for size, i, j, value in parts.groupBy("size", "i", "j").agg(total).collect():
        found.setdefault(size, {})[i, j] = value if kind == "double" else int(value)
    dtype = float if kind == "double" else object
    return {size: np.array([v for _, v in sorted(cells.items())], dtype).reshape(1 + max(cells)[0], -1) for size, cells in found.items()}


def train(df: DataFrame, vectors: str, components: int = 16) -> dict[int, Whitener]:
    """Fit a whitener to each vector length of a column of whole-number vectors.

    Each different vector counts once, however many rows repeat it, so a vector shared by many
    rows doesn't bend the result.  Vectors that are null, empty or hold nulls are left out.
    There are at most ``components`` components, and none for directions without variance.
    Memory on the driver depends on the vectors' length alone.
    """
    usable = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    fit = stored(df.select(F.col(vectors).cast("array<long>").alias("vector")).where(usable).distinct(), "different-vectors")
    counts = dict(fit.groupBy(F.size("vector")).count().collect())
    sums = _summed_products(fit, lambda v, _: v.astype(object).sum(axis=0, keepdims=True), "decimal(38,0)")
    near = {size: np.array([(2 * s + counts[size]) // (2 * counts[size]) for s in sums[size][0]], np.int64) for size in counts}
    products = _summed_products(fit, lambda v, size: _whole_products(v - near[size]), "decimal(38,0)")

    whiteners = {}
    for size, count in counts.items():
        rest = np.array([s - count * int(m) for s, m in zip(sums[size][0], near[size], strict=True)], object)
        spread = count * products[size] - np.outer(rest, rest)
        covariance = np.array([np.longdouble(int(x)) for x in spread.ravel()]).reshape(spread.shape) / np.longdouble(count) ** 2
        values, directions = eigenvectors(covariance)
        kept = int((values[:components] > size * 1e-15 * values[0]).sum())
        scaled = (directions[:, :kept] / np.sqrt(values[:kept])).astype(float)
        whiteners[size] = Whitener(count, near[size], rest.astype(np.int64), scaled, (values[:kept] / np.trace(covariance)).astype(float))

    def whitened_products(v: np.ndarray, size: int) -> np.ndarray:
        white = whiteners[size].whiten(v)
        return white.T @ white

    for size, total in _summed_products(fit, whitened_products, "double").items():
        whiteners[size].identity_error = float(np.abs(total / counts[size] - np.eye(len(total))).max())
    return whiteners


def whitened(df: DataFrame, vectors: str, model: dict[int, Whitener]) -> Column:
    """Whiten a column of ``df``: a struct of n, deviation, values, explained and identity_error.

    values are the components by falling variance, and explained their shares of it; n is the
    number of different vectors in the fit; deviation is the exact squared distance of the
    vector, times n, from the sum of those.  Null for vectors that are null, empty, hold nulls or
    have a length that the model never met.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    usable = F.when(F.forall(vectors, lambda x: x.isNotNull()), F.col(vectors).cast("array<long>"))

    @F.arrow_udf(WHITENED)
    def project(column: pa.Array) -> pa.Array:
        places, parts = [np.zeros(0, np.int64)], []
        for size, (rows, held) in _matrices(column).items():
            if size in shared.value:
                known = shared.value[size]
                values = known.whiten(held)
                ends = np.arange(len(held) + 1, dtype=np.int32) * values.shape[1]
                fields = {
                    "n": pa.array(np.full(len(held), known.count)),
                    "deviation": known.deviations(held),
                    "values": pa.ListArray.from_arrays(ends, values.ravel()),
                    "explained": pa.ListArray.from_arrays(ends, np.tile(known.explained, len(held))),
                    "identity_error": pa.array(np.full(len(held), known.identity_error)),
                }
                places.append(rows)
                parts.append(pa.StructArray.from_arrays(list(fields.values()), list(fields)))
        where = np.full(len(column), -1)
        where[np.concatenate(places)] = np.arange(sum(map(len, parts)))
        return pa.concat_arrays([NONE_WHITENED, *parts]).take(pa.array(where, mask=where < 0))

    return project(usable)


def by_component(df: DataFrame, key: str, vectors: str, model: dict[int, Whitener]) -> DataFrame:
    """One row per whitened vector and component, numbered from 1, under the vector's ``key``.

    Repeated keys give repeated rows.  The deviation is an error here if it exceeds 64 bits.
    """
    found = df.select(key, whitened(df, vectors, model).alias("found")).where(F.col("found").isNotNull())
    pairs = F.posexplode(F.arrays_zip("found.values", "found.explained")).alias("place", "pair")
    return found.select(key, "found", pairs).select(
        key,
        (F.col("place") + 1).alias("component"),
        "found.n",
        F.col("found.deviation").cast("long").alias("deviation"),
        F.col("pair.values").alias("whitened"),
        F.col("pair.explained").alias("explained"),
        "found.identity_error",
    )
