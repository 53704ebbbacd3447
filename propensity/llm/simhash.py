"""Near duplicates by SimHash: fingerprints that differ in few bits.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints within a
distance are found by the generalised pigeonhole principle: cut the bits into
parts and give part ``i`` a threshold ``t_i`` such that the sum of ``t_i + 1`` is the
distance plus 1. Two fingerprints within the distance then differ by at most
``t_i`` bits in at least one part. Bits that go together share a part, so that the
other parts tell fingerprints apart better, and thresholds may be unequal: a
dynamic program picks those for which all fingerprints together promise the
fewest candidates. Every candidate is checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm import words
from propensity.llm.components import connected_components
from propensity.storage import checkpoint

BITS = 64
#: Rows of one key that are compared in one block; larger groups are split.
BLOCK = 2048
#: Bits of a part that its histogram tells apart.
CELL_BITS = 12
#: Numbers of parts that are weighed against each other.
PART_COUNTS = (2, 3, 4)


def fingerprint_texts(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text as an unsigned 64-bit number."""
    data, offsets = words.flat(texts)
    found = words.find(words.LOWER[data], offsets)
    joined, begins, ends = words.join(found)
    until = found.text_ends()
    at = np.arange(len(begins))
    whole = at + shingle <= until
    short = np.diff(found.first) < shingle
    use = np.flatnonzero(whole | (short[found.texts()] & (at == found.first[found.texts()])))
    last = np.minimum(use + shingle, until[use]) - 1
    digest = xxhash.xxh64_intdigest
    hashed = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(begins[use].tolist(), ends[last].tolist(), strict=True)),
        np.uint64,
        len(use),
    )
    first = np.searchsorted(use, found.first)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        bits = np.unpackbits(hashed.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, first[full], axis=0, dtype=np.int32)
        most = 2 * ones > np.diff(first)[full, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return out


def add_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, version, fingerprint)`` of every text: a hash of the text and its SimHash, a signed 64-bit number.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A text of fewer
    words than a shingle is one shingle; an empty or null text gets 0. A bit is
    1 if it is set in more than half of the shingles' hashes, repeats included.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                marks = pa.array(fingerprint_texts(part["text"], shingle).view(np.int64))
                names = ["doc_id", "version", "fingerprint"]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["version"], marks], names=names)

    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(mark, "doc_id long, version long, fingerprint long")


def _bits(marks: np.ndarray) -> np.ndarray:
    return np.unpackbits(marks.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _sum_cells(marks: DataFrame, count) -> dict[int, int]:
    """Sums, over all fingerprints, of the cells that ``count`` gives for an array of them."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            new = count(batch["fingerprint"].to_numpy())
            total = new if total is None else total + new
        if total is not None:
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(np.int64))], names=["cell", "n"])

    summed = marks.select("fingerprint").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return {r.cell: r.n for r in summed.collect()}  # as many rows as cells, whatever the input


def correlated_parts(marks: DataFrame, n: int) -> list[list[list[int]]]:
    """For each number of parts, the bits of each part; bits that go together share one."""

    def together(found: np.ndarray) -> np.ndarray:
        bits = _bits(found).astype(np.float32)
        return (bits.T @ bits).astype(np.int64).ravel()

    sums = _sum_cells(marks, together)
    both = np.array([sums.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS) / max(1, n)
    one = both.diagonal()
    spread = np.sqrt(one * (1 - one)) + 1e-9
    strength = np.abs(both - np.outer(one, one)) / np.outer(spread, spread)
    out = []
    for parts in PART_COUNTS:
        left, cut = list(range(BITS)), []
        for i in range(parts):
            size = len(left) // (parts - i)
            part = [left.pop(0)]
            while len(part) < size:
                part.append(left.pop(int(np.argmax(strength[np.ix_(left, part)].sum(1)))))
            cut.append(sorted(part))
        out.append(cut)
    return out


def allocate(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """The cheapest way to deal ``units`` to the parts; ``costs[i][u]`` is what part i costs with u units."""
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * units
    for part in costs:
        best = [
            min((best[total - u][0] + part[u], [*best[total - u][1], u]) for u in range(min(total, len(part) - 1) + 1))
            for total in range(units + 1)
        ]
    return best[units]


def choose_masks(marks: DataFrame, n: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under one of them at least.

    A part with threshold t gives a mask for each way to leave t of its bits out.
    Cost counts one for each row to send and for each pair that is to be checked.
    """
    layouts = correlated_parts(marks, n)
    parts = [part for layout in layouts for part in layout]

    def spread(found: np.ndarray) -> np.ndarray:
        bits = _bits(found).astype(np.int64)
        cells = [bits[:, part[:CELL_BITS]] @ (1 << np.arange(CELL_BITS)) for part in parts]
        return np.concatenate([np.bincount(c, minlength=1 << CELL_BITS) for c in cells])

    sums = _sum_cells(marks, spread)
    pairs = [sum(sums.get((i << CELL_BITS) + c, 0) ** 2 for c in range(1 << CELL_BITS)) / 2 for i in range(len(parts))]
    plans, at = [], 0
    for layout in layouts:
        costs = []
        for part in layout:
            ways = [1, len(part), len(part) * (len(part) - 1) // 2]  # for thresholds 0, 1, 2
            rest = max(0, len(part) - CELL_BITS)  # bits that the histogram doesn't tell apart
            costs.append([0.0] + [w * (n + pairs[at] * 2.0 ** (t - rest)) for t, w in enumerate(ways)])
            at += 1
        cost, units = allocate(costs, distance + 1)
        plans.append((cost, layout, units))
    _, layout, units = min(plans, key=lambda p: p[0])
    return [
        sum(1 << b for b in part if b not in left_out)
        for part, unit in zip(layout, units, strict=True)
        if unit
        for left_out in combinations(part, unit - 1)
    ]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _tree(ids: np.ndarray, marks: np.ndarray, other_ids: np.ndarray, other_marks: np.ndarray, distance: int):
    """Links that connect what the links between the two sides connect; seldom more than there are rows."""
    label = np.arange(len(ids))
    for i, (other, mark) in enumerate(zip(other_ids, other_marks, strict=True)):
        near = np.flatnonzero(np.bitwise_count(marks ^ mark) <= distance)
        if other_ids is ids:
            near = near[near > i]
            near = np.append(near, i)
        sets, first = np.unique(label[near], return_index=True)
        for at in near[first]:
            if ids[at] != other:
                yield other, ids[at]
        if len(sets) > 1:
            label[np.isin(label, sets)] = sets[0]


def _link_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows that share (mask, part, block, against); rows come sorted by these."""
    held: list[pa.Table] = []

    def links(table: pa.Table) -> pa.RecordBatch:
        keys = np.stack([table[c].to_numpy() for c in ("mask", "value", "block", "against")])
        ids, marks, own = (table[c].to_numpy() for c in ("id", "fingerprint", "own"))
        marks = marks.view(np.uint64)  # bits of a negative number would be those of its absolute value
        cuts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0), [True]]))
        sizes = np.diff(cuts)
        two = cuts[:-1][sizes == 2]
        two = two[np.bitwise_count(marks[two] ^ marks[two + 1]) <= distance]
        a, b = [ids[two]], [ids[two + 1]]
        for i in np.flatnonzero(sizes > 2):
            group = slice(cuts[i], cuts[i + 1])
            g, m, o = ids[group], marks[group], own[group]
            if o.all():
                found = list(_tree(g, m, g, m, distance))
            else:
                found = list(_tree(g[o], m[o], g[~o], m[~o], distance))
            if found:
                a.append(np.array([x[0] for x in found]))
                b.append(np.array([x[1] for x in found]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch[c][-1].as_py() for c in ("mask", "value", "block", "against")]
        same = np.logical_and.reduce(
            [batch[c].to_numpy() == x for c, x in zip(("mask", "value", "block", "against"), last, strict=True)]
        )
        cut = int(np.argmax(same))  # the last group may go on in the next batch
        if cut or held and [held[0][c][-1].as_py() for c in ("mask", "value", "block", "against")] != last:
            yield links(pa.concat_tables([*held, pa.Table.from_batches([batch.slice(0, cut)])]))
            held = []
        held.append(pa.Table.from_batches([batch.slice(cut)]))
    if held:
        yield links(pa.concat_tables(held))


def near_links(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``marks(id, fingerprint)`` within ``distance`` bits of each other.

    ``fingerprint`` must not repeat. What is connected is exact, but a large group
    gives a tree of links and not all its pairs. A group of more than ``BLOCK``
    rows is split into blocks, and each pair of blocks is a task's work of its own.
    """
    masks = choose_masks(marks, marks.count(), distance)
    keys = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("value"))
                for i, m in enumerate(masks)
            ]
        )
    )
    rows = marks.select("id", "fingerprint", keys.alias("key")).select("id", "fingerprint", "key.*")
    large = (
        rows.groupBy("mask", "value").count().where(F.col("count") > BLOCK)
        .select("mask", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = rows.join(large, ["mask", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("home", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Block x meets itself and every later block y; there, rows of x are the group's own.
    dealt = dealt.withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "mask",
        "value",
        F.least("home", "meets").alias("block"),
        F.greatest("home", "meets").alias("against"),
        (F.col("home") <= F.col("meets")).alias("own"),
        "id",
        "fingerprint",
    )
    group = ["mask", "value", "block", "against"]
    return (
        dealt.repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(lambda batches: _link_groups(batches, distance), "a long, b long")
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, version, fingerprint, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in
    at most ``distance`` bits. Equal texts have equal fingerprints and so are
    linked, as are all texts without words. A row without an id stays, takes the
    component of its fingerprint and never names one, unless no row of it has an id.
    """
    marked = checkpoint(add_fingerprints(documents, shingle))
    kinds = checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    linked = connected_components(near_links(kinds.where("id is not null"), distance))
    classes = kinds.join(linked, kinds.id == linked.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(classes, "fingerprint", "left").select("doc_id", "version", "fingerprint", "component_id")


def keep_one_each(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of every group of near copies: the one with the smallest id.

    Rows that repeat count as copies too. Documents without an id yield to those with one.
    """
    found = near_duplicates(documents, shingle, distance)
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("first")
    kept = found.groupBy("component_id", alone.alias("alone")).agg(first)
    kept = kept.select(F.struct("first.doc_id", "first.version").alias("kept"))
    # The whole row travels as one column, so that its columns may have any names.
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"))
    return rows.join(kept, F.col("key").eqNullSafe(F.col("kept")), "left_semi").dropDuplicates(["key"]).select("document.*")
