"""Whitening of embedding vectors: their leading components, uncorrelated and of equal spread.

The components are eigenvectors of the covariance, found by the Jacobi-Davidson method.
It never forms the covariance: all it asks of the table is the product of the covariance
with a few vectors, which every task works out for its own rows. Within a growing
subspace, the best approximations are read off (Rayleigh-Ritz). For each one that isn't
exact yet, the correction that it lacks is solved for by a few steps of MINRES and joins
the subspace. Components that are as exact as double precision allows are locked.

Vectors hold whole numbers, so that their sums are exact and rows can be centred without
rounding before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.blocks import as_matrix, longest
from propensity.storage import checkpoint

#: Rows that are multiplied at once.
ROWS = 4096
#: MINRES steps for a correction; each one reads the table once.
STEPS = 4
#: A component is exact if what it lacks is no more than this share of the largest variance.
EXACT = 64 * np.finfo(np.float64).eps

#: Multiplies the covariance with vectors, given as columns.
Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """What was learned from ``n`` distinct vectors with the given sum."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # as columns
    variances: np.ndarray  # of the components
    total_variance: float
    identity_error: float


def _new_directions(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``known``."""
    out = known
    for column in block.T:
        length = np.linalg.norm(column)
        for _ in range(3):
            column = column - out @ (out.T @ column)
            left = np.linalg.norm(column)
            if left <= 1e-10 * length or left == 0:
                break
            column, length = column / left, 1.0
        else:
            out = np.column_stack([out, column])
    return out[:, known.shape[1] :]


def _corrections(product: Product, near: np.ndarray, values: np.ndarray, lacking: np.ndarray, out_of: np.ndarray) -> np.ndarray:
    """Solves ``(A - value) t = -lacking`` for each column by MINRES, at right angles to ``out_of``."""

    def project(x: np.ndarray) -> np.ndarray:
        return x - out_of @ (out_of.T @ x)

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(x, axis=0), 1e-300)

    new = project(-lacking)
    length = lengths(new)
    solution, old, now, left = np.zeros_like(new), np.zeros_like(new), new / length, length.copy()
    step, last_step = np.zeros_like(new), np.zeros_like(new)
    cos, last_cos, sin, last_sin = np.ones_like(length), np.ones_like(length), np.zeros_like(length), np.zeros_like(length)
    for _ in range(STEPS):
        moved = project(product(now) - values * now)
        along = (now * moved).sum(0)
        moved -= along * now + length * old
        next_length = lengths(moved)
        turned = cos * along - last_cos * sin * length
        scale = np.hypot(turned, next_length)
        one_back, two_back = sin * along + last_cos * cos * length, last_sin * length
        step, last_step = (now - two_back * last_step - one_back * step) / scale, step
        last_cos, cos, last_sin, sin = cos, turned / scale, sin, next_length / scale
        solution += cos * left * step
        left = -sin * left
        old, now, length = now, moved / next_length, next_length
    return solution


def leading_components(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis, image = np.zeros((size, 0)), np.zeros((size, 0))
    new = np.random.default_rng(0).standard_normal((size, wanted))
    while True:
        new = _new_directions(new, np.column_stack([locked, basis]))
        if new.shape[1]:
            basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])
        inner = basis.T @ image
        found, turn = np.linalg.eigh((inner + inner.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        missing = wanted - len(values)
        lacking = image[:, :missing] - found[:missing] * basis[:, :missing]
        exact = np.linalg.norm(lacking, axis=0) <= EXACT * max([found[0], *values[:1]])
        done = missing if exact.all() or not new.shape[1] else int(exact.argmin())  # nothing new: the space is complete
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, found[:done])
        if len(values) == wanted:
            return values, locked
        near, lacking, found = basis[:, done:missing], lacking[:, done:], found[done:missing]
        basis, image = basis[:, done : 4 * wanted], image[:, done : 4 * wanted]  # the best of a space grown too large
        new = _corrections(product, near, found, lacking, np.column_stack([locked, near]))


def _whole() -> Column:
    return F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())


def _deviations(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times what each vector differs from the mean by, exactly."""
    return n * as_matrix(vectors, len(sums), np.int64) - sums


def _added_up(rows: DataFrame) -> np.ndarray:
    """The sums of ``part`` for each ``at``, in order; there are as many as a block of vectors has numbers."""
    sums = rows.groupBy("at").agg(F.sum("part").alias("sum")).collect()
    return np.array([row["sum"] for row in sorted(sums, key=lambda row: row["at"])])


def _parts(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values.ravel())], names=["at", "part"])


def fit_whitening(vectors: DataFrame, wanted: int = 16) -> Whitening:
    """Learns from the column ``vector`` of whole numbers; each distinct vector counts once.

    Rows whose vector is null or holds a null are left out, and a shorter vector counts as filled
    with zeros. Components without variance are left out too, so there are fewer than ``wanted``
    if the vectors span fewer dimensions, and none for an empty table.
    """
    distinct = checkpoint(vectors.where(_whole()).select(F.col("vector").cast("array<long>")).distinct())
    n, size = distinct.count(), longest(distinct, "vector")
    if not n:
        return Whitening(0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _parts(sum((as_matrix(b["vector"], size, np.int64).sum(0) for b in batches), np.zeros(size, np.int64)))

    sums = _added_up(distinct.mapInArrow(add_up, "at long, part long"))

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = _deviations(batch["vector"].slice(at, ROWS), n, sums) / n
                columns = [pa.array([rows.tobytes()]), pa.array([float((rows * rows).sum())])]
                yield pa.RecordBatch.from_arrays(columns, names=["rows", "squares"])

    centred = checkpoint(distinct.mapInArrow(centre, "rows binary, squares double"))
    total_variance = centred.agg(F.sum("squares")).first()[0] / n

    def product(block: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(block.shape)
            for batch in batches:
                for packed in batch["rows"]:
                    rows = np.frombuffer(packed.as_buffer()).reshape(-1, size)
                    out += rows.T @ (rows @ block)
            yield _parts(out)

        return _added_up(centred.select("rows").mapInArrow(multiply, "at long, part double")).reshape(block.shape) / n

    variances, components = leading_components(product, size, wanted)
    spread = variances > 1e-12 * total_variance
    variances, components = variances[spread], components[:, spread]
    if not len(variances):
        return Whitening(n, sums, components, variances, total_variance, 0.0)
    components = components * np.sign(components[np.abs(components).argmax(0), np.arange(len(variances))])
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max()
    return Whitening(n, sums, components, variances, total_variance, float(error))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every row of ``vectors(vec_id, vector)`` without nulls in its vector.

    ``whitened`` holds a number for each component: over the distinct vectors, these have variance
    1 and are uncorrelated. ``deviation`` is the squared distance from the mean times ``n`` squared,
    exactly; one that doesn't fit into a long is an error. Other columns are ignored.
    """
    n, sums, scaled = fitted.n, fitted.sums, fitted.components / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _deviations(batch["vector"], n, sums)
            small = float(np.abs(apart).max(initial=0)) ** 2 * len(sums) < 2**63
            squares = (apart if small else apart.astype(object)) ** 2
            whitened = (apart / n) @ scaled
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * scaled.shape[1]
            columns = [batch["vec_id"], pa.array(squares.sum(1), pa.int64())]
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())))
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    rows = vectors.where(_whole()).select("vec_id", F.col("vector").cast("array<long>"))
    return rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
