"""Near duplicates among embedding vectors, found exactly.

On unit vectors a least cosine is a largest distance r. Some vectors serve as pivots,
and every vector lives in the cell of its nearest pivot. The triangle inequality says
which other cells can hold a vector within r: not one whose pivot is farther than r
plus the cell's radius, nor one whose pivot is farther than the own pivot by more
than 2 r. A vector visits the cells that remain, and each cell is then searched on
its own. Cells with many members are split, and members meet visitors in a stream,
so a task holds one block of members whatever the cell's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.components import connected_components
from propensity.storage import checkpoint

#: Members of a block, about.
BLOCK = 2048
#: Pivots at most; they are held by every task.
MAX_PIVOTS = 256
#: Allowance for rounding when distances decide who visits; cosines decide what is linked.
SLACK = 1e-6


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length 1, in double precision; shorter ones are filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)  # keeps squares within range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _apart(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (units @ pivots.T)))


class _Block:
    """The members of one block, how many vectors each is linked to, and the links that connect them."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, units: np.ndarray, least: float):
        self.ids, self.units, self.least = ids, units, least
        self.links = weights - 1  # copies of the same vector
        self.label = np.arange(len(ids))
        self.a: list[np.ndarray] = []
        self.b: list[np.ndarray] = []
        self.meet(ids, weights, units, own=True)

    def meet(self, ids: np.ndarray, weights: np.ndarray, units: np.ndarray, own: bool = False) -> None:
        for at in range(0, len(ids), 1024):
            near = self.units @ units[at : at + 1024].T >= self.least
            if own:
                some = np.arange(near.shape[1])
                near[some + at, some] = False
            self.links = self.links + near @ weights[at : at + 1024]
            for column in np.flatnonzero(near.any(0)):
                linked = np.flatnonzero(near[:, column])
                sets, first = np.unique(self.label[linked], return_index=True)
                self.a.append(np.full(len(first), ids[at + column]))
                self.b.append(self.ids[linked[first]])
                if len(sets) > 1:
                    self.label[np.isin(self.label, sets)] = sets[0]

    def result(self) -> pa.RecordBatch:
        """Members with their links, then links ``(id, other)`` that connect what is linked."""
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.a, self.b))
        ids = pa.array(np.concatenate([self.ids, a]))
        links = pa.concat_arrays([pa.array(self.links.astype(np.int64)), pa.nulls(len(a), pa.int64())])
        other = pa.concat_arrays([pa.nulls(len(self.ids), pa.int64()), pa.array(b)])
        return pa.RecordBatch.from_arrays([ids, links, other], names=["id", "links", "other"])


def _search(batches: Iterator[pa.RecordBatch], size: int, least: float) -> Iterator[pa.RecordBatch]:
    """Searches blocks that come one after the other, members first."""
    key, members, block = None, [], None

    def begin() -> _Block:
        ids, weights, units = (np.concatenate(x) for x in zip(*members, strict=True))
        return _Block(ids, weights, units, least)

    for batch in batches:
        keys = np.stack([batch["cell"].to_numpy(), batch["block"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False)])
        cuts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0), [True]]))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True) if batch.num_rows else ():
            part, here = batch.slice(a, b - a), tuple(keys[:2, a])
            if here != key:
                if members:
                    yield (block or begin()).result()
                key, members, block = here, [], None
            rows = part["id"].to_numpy(), part["weight"].to_numpy(), _unit(part["embedding"], size)
            if not keys[2, a]:
                members.append(rows)
            elif members:
                block = block or begin()
                block.meet(*rows)
    if members:
        yield (block or begin()).result()


def near_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``embeddings(vec_id, embedding)``.

    Vectors are linked if their cosine is ``least`` or more. ``n_links`` counts the
    other rows that a row is linked to, and ``component_id`` is the smallest id that
    links lead to, its own included. A vector that is null, zero or holds null or
    non-finite numbers has no links and is its own component. A shorter vector
    counts as filled with zeros. Equal vectors are searched once and counted as
    often as they come.
    """
    def number(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = F.col("embedding").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding")
    kinds = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    kinds = checkpoint(kinds.where("id is not null"))
    n, size = kinds.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    chosen = kinds.orderBy(F.xxhash64("embedding"), "id").limit(min(MAX_PIVOTS, max(1, n // BLOCK))).select("embedding")
    pivots = np.zeros((1, size))
    if n:
        kind = pa.list_(pa.float64())
        pivots = _unit(pa.array([r.embedding for r in chosen.collect()], kind), size)  # MAX_PIVOTS rows at most

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _apart(_unit(batch["embedding"], size), pivots)
            yield pa.RecordBatch.from_arrays([pa.array(apart.argmin(1)), pa.array(apart.min(1))], names=["cell", "apart"])

    measured = kinds.select("embedding").mapInArrow(measure, "cell long, apart double").groupBy("cell")
    cells = {r.cell: r for r in measured.agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect()}
    radius = np.array([cells[i].radius if i in cells else -np.inf for i in range(len(pivots))])
    blocks = np.array([-(-cells[i].n // BLOCK) if i in cells else 0 for i in range(len(pivots))])
    first_block = np.cumsum(blocks) - blocks
    reach = np.sqrt(2 - 2 * least) + SLACK

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _apart(_unit(batch["embedding"], size), pivots)
            home, ids = apart.argmin(1), batch["id"].to_numpy()
            own = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks[home]
            visits = (apart <= radius + reach) & (apart <= apart.min(1, keepdims=True) + 2 * reach)
            row, cell = np.nonzero(visits)
            row, cell = np.repeat(row, blocks[cell]), np.repeat(cell, blocks[cell])
            # Numbers the blocks of each visited cell from 0 on.
            new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(cell) != 0)]))
            block = np.arange(len(row)) - np.repeat(new, np.diff(np.append(new, len(row))))
            at_home = (cell == home[row]) & (block == own[row])
            for at in range(0, len(row), 20_000):
                some = slice(at, at + 20_000)
                taken = batch.select(["id", "weight", "embedding"]).take(pa.array(row[some]))
                keys = [pa.array(cell[some]), pa.array(block[some]), pa.array(~at_home[some])]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *taken.columns], names=["cell", "block", "visits", "id", "weight", "embedding"]
                )

    kind = embeddings.schema["embedding"].dataType.simpleString()
    dealt = kinds.select("id", "weight", "embedding").mapInArrow(
        deal, f"cell long, block long, visits boolean, id long, weight long, embedding {kind}"
    )
    found = (
        dealt.repartition("cell", "block")
        .sortWithinPartitions("cell", "block", "visits")
        .mapInArrow(lambda batches: _search(batches, size, least), "id long, links long, other long")
    )
    found = checkpoint(found)
    linked = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (
        kinds.join(found.where("other is null").select("id", "links"), "id", "left")
        .join(linked, F.col("id") == F.col("node"), "left")
        .select("embedding", "links", F.coalesce("component", "id").alias("component"))
    )
    return rows.join(classes, "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
