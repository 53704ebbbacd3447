"""Hard negatives for contrastive training, mined exactly.

For an anchor, the nearest vectors of its own label are its positives. A hard negative
has another label and a score within a window below that of a positive: near enough to
teach something, and not so near that its label may be wrong.

Blocks of vectors first report each anchor's best positives. Knowing these, they report
what can be among the first negatives of a window, and nothing else has to travel. Pairs
are then sorted by anchor, falling score and id while they are shuffled, so one pass over
the stream opens a window at every positive and hands out the negatives that follow. It
holds the open windows of one anchor and never an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.blocks import Visit, as_matrix, longest, meet
from propensity.storage import checkpoint

#: Anchors that are compared with a block at once.
TOGETHER = 64


def _products(members: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Takes other vectors to their inner products with ``members``, exactly."""
    real, largest = members.astype(np.float64), np.abs(members).max(initial=0)

    def products(others: np.ndarray) -> np.ndarray:
        if float(largest) * float(np.abs(others).max(initial=0)) * members.shape[1] < 2**53:
            return (others.astype(np.float64) @ real.T).astype(np.int64)
        return others @ members.T

    return products


def _first(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` highest allowed scores are, the smaller id first among equal ones."""
    at = np.flatnonzero(allowed)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], -n)[-n]]
    return at[np.lexsort((ids[at], -scores[at]))[:n]]


def _compare(members: pa.Table, size: int, choose: Callable[..., np.ndarray]) -> Visit:
    """A visit that returns, for each anchor, the members that ``choose`` picks by their scores."""
    ids, labels = members["vec_id"].to_numpy(), members["label"].to_numpy()
    products = _products(as_matrix(members["embedding"].combine_chunks(), size, np.int64))

    def visit(anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, anchors.num_rows, TOGETHER):
            some = anchors.slice(at, TOGETHER)
            scores = products(as_matrix(some["embedding"], size, np.int64))
            for i, anchor in enumerate(some.select(["vec_id", "label", "bests"]).to_pylist()):
                picked = choose(scores[i], ids, labels, anchor)
                columns = np.full(len(picked), anchor["vec_id"]), scores[i][picked], ids[picked]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "score", "vec_id"])

    return visit


def _hand_out(batches: Iterator[pa.RecordBatch], n: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Reads pairs in order and gives every positive the first ``n`` negatives within its window."""
    anchor, windows = None, []
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for batch in batches:
        out = []
        for anchor_id, score, vec_id, positive in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if positive:
                windows.append([vec_id, score, 0])
                continue
            for window in windows:
                positive_id, best, given = window
                if given < n and low * best <= 100 * score <= high * best:
                    window[2] += 1
                    out.append((anchor_id, positive_id, given + 1, vec_id, best, score))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=names)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables hold ``vec_id``, ``label`` and ``embedding``, a vector of whole numbers;
    scores are inner products and have to fit into a long. Each anchor takes the ``positives``
    best other vectors of its label. Each of these takes the ``negatives`` best vectors of
    other labels that score ``low`` to ``high`` per cent of what it does; a positive with a score
    below zero has none. Equal scores rank the smaller id first.

    Rows take no part if the id, the label, the vector or a number in it is null. A shorter
    vector counts as filled with zeros. A repeated row of ``vectors`` counts as often as it comes;
    a repeated anchor is taken once. Other columns are ignored.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    vectors, anchors = (
        table.where(whole).select("vec_id", F.col("label").cast("long"), F.col("embedding").cast("array<long>"))
        for table in (vectors, anchors)
    )
    anchors = anchors.dropDuplicates(["vec_id"])
    size = max(longest(vectors, "embedding"), longest(anchors, "embedding"))
    pairs = "anchor_id long, score long, vec_id long"

    def best_positives(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> np.ndarray:
        return _first(scores, ids, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)

    def possible_negatives(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> np.ndarray:
        others = labels != anchor["label"]
        windows = [others & (scores >= -(-low * s // 100)) & (scores <= high * s // 100) for s in set(anchor["bests"])]
        return np.unique(np.concatenate([_first(scores, ids, window, negatives) for window in windows]))

    no_bests = anchors.withColumn("bests", F.array().cast("array<long>"))
    found = meet(vectors, no_bests, lambda block: _compare(block, size, best_positives), pairs)
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    found = checkpoint(found.withColumn("rank", rank).where(F.col("rank") <= positives).drop("rank"))
    bests = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("bests"))
    near = meet(vectors, anchors.join(bests, "vec_id"), lambda block: _compare(block, size, possible_negatives), pairs)
    return (
        found.withColumn("positive", F.lit(True))
        .union(near.withColumn("positive", F.lit(False)))
        .repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "vec_id")
        .mapInArrow(
            lambda batches: _hand_out(batches, negatives, low, high),
            "anchor_id long, positive_id long, rank long, negative_id long, positive_score long, negative_score long",
        )
        .withColumn("rank", F.col("rank").cast("int"))
    )
