"""Approximate nearest neighbours by a forest of hash prefixes.

A tree turns vectors at random and writes each one down as a string: the axis on
which it is longest, then the second longest, and so on, with their signs. Vectors
with a small angle between them tend to share long prefixes. Each tree is an array of
these strings in order, so all vectors with a given prefix lie side by side.

A search goes down to the longest prefixes that a query shares with anything, and then
up again in all trees at once, one axis at a time, with more candidates at every step.
How likely two vectors share a prefix in some tree depends on their cosine alone. The
search stops as soon as a vector as near as the last one it would return is unlikely to
have been missed. At the top, the empty prefix holds all vectors. Close groups are thus
found deep down and lone vectors far up, with the same recall.

The table is dealt into blocks that hold a forest each; queries visit all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.blocks import Visit, as_matrix, finite, longest, meet

#: Axes in a string, 16 bits each.
AXES = 4
#: Cosines for which the chance of shared prefixes is measured, and pairs for each.
COSINES = np.sin(np.linspace(0, np.pi / 2, 91))
PAIRS = 4000
#: More than single precision can get a cosine wrong, twice.
ROUGH = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)  # keeps squares within range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _strings(turned: np.ndarray) -> np.ndarray:
    """The axes on which each row is longest, from the longest on, as one number."""
    left, rows, out = np.abs(turned), np.arange(len(turned)), np.zeros(len(turned), np.uint64)
    for _ in range(AXES):
        axis = left.argmax(1)
        out = out << np.uint64(16) | (2 * axis + (turned[rows, axis] > 0)).astype(np.uint64)
        left[rows, axis] = -1
    return out


def _below(axes: int) -> np.uint64:
    """The bits of a string behind its first ``axes`` axes."""
    return np.uint64((1 << 16 * (AXES - axes)) - 1)


def prefix_chances(size: int) -> np.ndarray:
    """How often vectors of each of ``COSINES`` share a prefix of 0, 1, ... axes in one tree, from random pairs."""
    rng = np.random.default_rng(0)
    one, other = _unit(rng.standard_normal((PAIRS, size))), rng.standard_normal((PAIRS, size))
    other = _unit(other - (other * one).sum(1, keepdims=True) * one) if size > 1 else one
    own = _strings(one)
    met = [own ^ _strings(c * one + np.sqrt(1 - c * c) * other) for c in COSINES]
    return np.array([[np.mean(x <= _below(axes)) for x in met] for axes in range(AXES + 1)])


class _Forest:
    """The vectors of one block in every tree's order."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, trees: int, chances: np.ndarray, missed: float):
        self.ids, self.units, self.chances, self.missed = ids, units, chances, missed
        self.rough = units.astype(np.float32)
        rng, size = np.random.default_rng(1), units.shape[1]
        self.turns = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(trees)]
        self.order, self.strings = [], []
        for turn in self.turns:
            strings = _strings(units @ turn)
            self.order.append(np.argsort(strings))
            self.strings.append(strings[self.order[-1]])

    def ranges(self, units: np.ndarray) -> np.ndarray:
        """Where each prefix of each query starts and ends in every tree: (axes, query, tree, 2)."""
        out = np.zeros((AXES + 1, len(units), len(self.turns), 2), np.int64)
        for tree, (turn, strings) in enumerate(zip(self.turns, self.strings, strict=True)):
            own = _strings(units @ turn)
            for axes in range(AXES + 1):
                out[axes, :, tree, 0] = np.searchsorted(strings, own & ~_below(axes))
                out[axes, :, tree, 1] = np.searchsorted(strings, own | _below(axes), side="right")
        return out

    def search(self, own_id: int, unit: np.ndarray, ranges: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and cosines of the ``k`` nearest vectors found for one query."""
        for axes in range(AXES, -1, -1):
            candidate = np.zeros(len(self.ids), bool)
            for order, (start, end) in zip(self.order, ranges[axes], strict=True):
                candidate[order[start:end]] = True
            candidate &= self.ids != own_id
            found = np.flatnonzero(candidate)
            rough = self.rough[found] @ unit.astype(np.float32)
            if len(found) > k:
                found = found[rough >= np.partition(rough, -k)[-k] - ROUGH]
            cosines = (self.units[found] * unit).sum(1)  # the same for copies, wherever they lie
            best = np.lexsort((self.ids[found], -cosines))[:k]
            if len(best) == k:
                chance = np.interp(cosines[best[-1]], COSINES, self.chances[axes])
                if (1 - chance) ** len(self.turns) <= self.missed:
                    break
        return self.ids[found[best]], cosines[best]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 48, missed: float = 0.1
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors nearest to each query, by cosine.

    Both tables hold ``vec_id`` and ``embedding``. A vector is no neighbour of a query
    with its own id. Equal cosines rank the smaller id first. ``missed`` is the share of
    neighbours that a search may overlook, on average. Vectors that are null, zero or
    hold null or non-finite numbers take no part, nor do rows without an id. A shorter
    vector counts as filled with zeros. A repeated row of ``vectors`` is found as often as it
    comes, and a repeated query is answered once. Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    vectors, queries = (table.select("vec_id", "embedding").where(usable) for table in (vectors, queries))
    size = max(longest(vectors, "embedding"), longest(queries, "embedding"))
    chances = prefix_chances(size)

    def begin(members: pa.Table) -> Visit:
        units = _unit(as_matrix(members["embedding"].combine_chunks(), size))
        forest = _Forest(members["vec_id"].to_numpy(), units, trees, chances, missed)

        def visit(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids, units = batch["vec_id"].to_numpy(), _unit(as_matrix(batch["embedding"], size))
            ranges = forest.ranges(units)
            found = [forest.search(ids[i], units[i], ranges[:, i], k) for i in range(len(ids))]
            query = np.repeat(ids, [len(near) for near, _ in found])
            near, score = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(near), pa.array(score)], names=["q", "v", "s"])

        return visit

    found = meet(vectors, queries.dropDuplicates(["vec_id"]), begin, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
