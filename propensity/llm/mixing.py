"""Mixing sources so that every stretch of the result holds them in their target weights.

Each source is cut into blocks of equally many documents. Its weight gives every
block a window: the k-th block of a source with share w may start at slot
``floor(k / w)`` and is due by slot ``ceil((k + 1) / w)``. Serving the released block
that is due first never misses a window, so at any slot a source has been served
within one block of its share (proportionate-fair scheduling). Weights are whole
numbers, so the schedule repeats after as many slots as they sum up to: one such
frame is worked out, and the slot of every block follows by arithmetic.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents in a block.
BLOCK_ROWS = 100
#: Documents that one window task ranks, about.
RANKED_ROWS = 1000
#: Slots of a frame that tempered weights share out.
FRAME = 1000

PLAN = (
    "mix_source string, first_block long, end_block long, per_frame long, first_slot long, frame long, offsets array<int>"
)


def frame_schedule(weights: dict[str | None, int]) -> dict[str | None, list[int]]:
    """The slots, within one frame, of each source's blocks."""
    frame = sum(weights.values())
    released: dict[int, list] = {}
    for rank, (source, weight) in enumerate(weights.items()):
        for k in range(weight):
            due = -(-(k + 1) * frame // weight)
            released.setdefault(k * frame // weight, []).append((due, rank, source))
    slots: dict[str | None, list[int]] = {source: [] for source in weights}
    waiting: list = []
    for slot in range(frame):
        for block in released.get(slot, []):
            heapq.heappush(waiting, block)
        slots[heapq.heappop(waiting)[2]].append(slot)
    return slots


def tempered_weights(counts: dict[str | None, int], exponent: float = 0.5, frame: int = FRAME) -> dict[str | None, int]:
    """Whole-number weights that follow ``count ** exponent``: small sources get more than their share."""
    powers = {source: n**exponent for source, n in counts.items()}
    total = sum(powers.values())
    return {source: max(1, round(frame * p / total)) for source, p in powers.items()}


def plan_mix(blocks: dict[str | None, int], weights: dict[str | None, int]) -> list[tuple]:
    """Rows of ``PLAN``: where the blocks of each source go.

    When a source has no blocks left, the others go on in their weights to each
    other. So there is a stretch of the plan for each source that ends.
    """
    left, done, first_slot, rows = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while left:
        active = {source: weights[source] for source in left}
        slots, frame = frame_schedule(active), sum(active.values())
        frames = min(-(-left[source] // weight) for source, weight in active.items())
        for source, weight in active.items():
            end = done[source] + min(left[source], frames * weight)
            rows.append((source, done[source], end, weight, first_slot, frame, slots[source]))
            left[source] -= end - done[source]
            done[source] = end
        first_slot += frames * frame
        left = {source: n for source, n in left.items() if n}
    return rows


def mix_sources(
    documents: DataFrame, weights: dict[str | None, int] | None = None, source: str = "source", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Every row of ``documents`` with its place in the mix: ``mix_slot``, then ``mix_place`` within the slot's block.

    ``weights`` gives whole numbers per source; a source that isn't named gets 1.
    Without them, weights follow the square root of the sources' sizes. A null
    source is a source of its own. Within a source, documents come in the order of
    a hash of their ids; rows that repeat an id follow each other. No row is lost
    or repeated. The number of sources must fit on one machine; the number of
    documents need not, also not those of one source.
    """
    spark = documents.sparkSession
    counts = {r[0]: r[1] for r in documents.groupBy(F.col(source).cast("string")).count().collect()}
    targets = tempered_weights(counts) if weights is None else {s: weights.get(s, 1) for s in counts}
    if any(w < 1 for w in targets.values()):
        raise ValueError("weights must be whole numbers of 1 or more")
    order = sorted(counts, key=lambda s: (s is None, s))
    plan = plan_mix({s: -(-counts[s] // block_rows) for s in order}, {s: targets[s] for s in order})

    # The rank of each row in its source, from ranks within ranges of the hash and what lies before each range.
    sizes = spark.createDataFrame([(s, -(-counts[s] // RANKED_ROWS)) for s in order], "mix_source string, ranges long")
    # Each row travels as one column, so that its columns may have any names.
    whole = F.struct(*documents.columns).alias("document")
    rows = documents.select(whole, "doc_id", F.col(source).cast("string").alias("mix_key"), F.xxhash64("doc_id").alias("mix_hash"))
    rows = rows.join(F.broadcast(sizes), F.col("mix_key").eqNullSafe(F.col("mix_source"))).drop("mix_source")
    share = F.shiftrightunsigned("mix_hash", 32) * F.col("ranges")
    rows = rows.withColumn("mix_range", F.shiftrightunsigned(share, 32)).drop("ranges")
    ranges = rows.groupBy("mix_key", "mix_range").count()
    before = F.sum("count").over(Window.partitionBy("mix_key").orderBy("mix_range")) - F.col("count")
    ranges = ranges.select(F.col("mix_key").alias("range_key"), F.col("mix_range").alias("range_no"), before.alias("before"))
    unsigned = F.col("mix_hash").bitwiseXOR(F.lit(-(1 << 63)))
    within = F.row_number().over(Window.partitionBy("mix_key", "mix_range").orderBy(unsigned, "doc_id")) - 1
    ranked = (
        rows.withColumn("mix_within", within)
        .join(ranges, F.col("mix_key").eqNullSafe(F.col("range_key")) & (F.col("mix_range") == F.col("range_no")))
        .withColumn("mix_rank", F.col("before") + F.col("mix_within"))
        .withColumn("mix_block", F.floor(F.col("mix_rank") / block_rows))
    )
    planned = F.broadcast(spark.createDataFrame(plan, PLAN))
    slot = (
        F.col("first_slot")
        + F.floor((F.col("mix_block") - F.col("first_block")) / F.col("per_frame")) * F.col("frame")
        + F.get("offsets", ((F.col("mix_block") - F.col("first_block")) % F.col("per_frame")).cast("int"))
    )
    here = (
        F.col("mix_key").eqNullSafe(F.col("mix_source"))
        & (F.col("mix_block") >= F.col("first_block"))
        & (F.col("mix_block") < F.col("end_block"))
    )
    kept = [F.col("document").getField(c).alias(c) for c in documents.columns if c not in ("mix_slot", "mix_place")]
    return ranked.join(planned, here).select(*kept, slot.alias("mix_slot"), (F.col("mix_rank") % block_rows).alias("mix_place"))


def in_mix_order(documents: DataFrame, weights: dict[str | None, int] | None = None) -> DataFrame:
    """``documents`` sorted into the mix: part files, read by name, hold the sources interleaved."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "source")
    return mix_sources(rows, weights).orderBy("mix_slot", "mix_place").select("row.*")
