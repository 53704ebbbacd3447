"""Meetings of two tables of vectors: every visitor sees every member, one block of members at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members of a block, about. A task holds one block and reads its visitors as a stream.
BLOCK = 16_384

#: Takes one batch of visitors to the members it was made for.
Visit = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def finite(vector: str) -> Column:
    """Whether a vector and all its numbers are there, with neither NaN nor infinity among them."""

    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))

    return F.col(vector).isNotNull() & F.forall(vector, number)


def longest(vectors: DataFrame, vector: str) -> int:
    """Numbers in the longest vector, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(vector))).first()[0] or 0)


def as_matrix(vectors: pa.Array, size: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size), kind)
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _stream(batches: Iterator[pa.RecordBatch], begin: Callable[[pa.Table], Visit]) -> Iterator[pa.RecordBatch]:
    """Reads blocks that come one after the other, members first."""
    block, members, visit = None, [], None
    for batch in batches:
        keys = np.stack([batch["block"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True) if batch.num_rows else ():
            part = batch.slice(a, b - a)
            if keys[0, a] != block:
                block, members, visit = keys[0, a], [], None
            if not keys[1, a]:
                members.append(part)
            elif members:
                visit = visit or begin(pa.Table.from_batches(members).combine_chunks())
                yield from visit(part)


def meet(members: DataFrame, visitors: DataFrame, begin: Callable[[pa.Table], Visit], schema: str) -> DataFrame:
    """All that visits return.

    Both tables need a column ``vec_id``, which deals the members evenly whatever
    they hold; a column that only one of them has is null in the other. ``begin``
    gets all members of a block and returns what takes visitors to them. Work is
    split by members, so it grows with the product of both tables and no task does.
    """
    blocks = max(1, -(-members.count() // BLOCK))
    at_home = members.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long")), "visits": F.lit(False)})
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    there = visitors.withColumn("block", every).withColumn("visits", F.lit(True))
    dealt = at_home.unionByName(there, allowMissingColumns=True).repartition(blocks, "block")
    return dealt.sortWithinPartitions("block", "visits").mapInArrow(lambda batches: _stream(batches, begin), schema)
