"""Removal of long passages that repeat across documents.

Every window of 50 words is compared with every other one without sending windows
one by one. The smallest hash of three words in a row, a window's minimiser, says
where the window goes. Windows that follow each other mostly share it, so they
travel as one string of words to the bucket of that minimiser. There all equal
windows meet, and sorting them finds the first document of each, exactly.

Passages that very many documents hold would crowd one bucket. Word triples that
are that frequent are therefore taken for minimisers only in windows without any
other triple. Stretches of such windows are mostly alike, so they are first grouped by
their text, which combines on the way, and only different ones are compared window
by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm import words
from propensity.storage import checkpoint

#: Words whose hash makes a minimiser.
GRAM = 3
#: Windows that a bucket gets, about.
BUCKET_WINDOWS = 400_000
#: Only this many of a window's triples, about, can be its minimiser, those with the smallest hashes.
#: One window in 20,000 has none of them and is treated like one of frequent triples only.
CANDIDATES = 9
#: Bytes of text for each cell that counts triples, the least and largest number of cells as powers of
#: two, and how far over the mean a cell is called frequent. So a bucket's size does not grow with the input.
CELL_BYTES, CELL_BITS, FREQUENT = 1 << 15, (14, 24), 8
FREQUENT_BIT = np.uint64(1 << 63)
CODEC = "zstd"


def _grams(found: words.Words) -> np.ndarray:
    """A hash of each word and the two after it; those that reach into the next text are never looked at."""
    one = words.hashes(found)
    padded = np.concatenate([one, np.zeros(GRAM - 1, np.uint64)])
    out = np.zeros(len(one), np.uint64)
    for i in range(GRAM):
        out = words.mix(out * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(one)])
    return out


def _rank(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which triples become minimisers, and which of them can."""
    rank = words.mix(grams) >> np.uint64(1)
    return rank, rank < np.uint64(min(1, CANDIDATES / (window - GRAM + 1)) * (1 << 63))


def _cells(grams: np.ndarray, cells: int) -> np.ndarray:
    return (grams >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def frequent_cells(documents: DataFrame, window: int) -> tuple[np.ndarray, int]:
    """Which cells hold very frequent word triples, and about how many triples there are; counted over all texts."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = 1 << min(CELL_BITS[1], max(CELL_BITS[0], (size // CELL_BYTES).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for part in words.slices(batch):
                found = words.find(*words.flat(part["text"]))
                full = np.arange(len(found.starts)) + GRAM <= found.text_ends()
                grams = _grams(found)[full]
                np.add.at(total, _cells(grams[_rank(grams, window)[1]], cells), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["cell", "n"])

    counted = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counted = checkpoint(counted)
    total = counted.agg(F.sum("n")).first()[0] or 0
    above = counted.where(F.col("n") > FREQUENT * total / cells + 100).select("cell").toArrow()  # an eighth of the cells at most
    frequent = np.zeros(cells, bool)
    frequent[above["cell"].to_numpy()] = True
    return frequent, total * max(1, (window - GRAM + 1) // CANDIDATES)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width - 1`` after it."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _runs(found: words.Words, window: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first window, window after the last, and minimiser.

    Windows of frequent triples only form runs whatever their minimisers.
    """
    none = np.zeros(0, np.int64)
    if len(found.starts) < window:
        return none, none, none.astype(np.uint64)
    grams = _grams(found)
    rank, able = _rank(grams, window)
    rank[~able | frequent[_cells(grams, len(frequent))]] = FREQUENT_BIT
    least = _smallest(rank, window - GRAM + 1)[: len(grams) - window + 1]
    valid = np.arange(len(least)) + window <= found.text_ends()[: len(least)]
    texts = found.texts()[: len(least)]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (texts[1:] != texts[:-1]) | ~valid[:-1]
    new |= ~valid
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(least))
    real = valid[begin]
    return begin[real], end[real], least[begin[real]]


def _pack(documents: DataFrame, window: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Runs of windows, packed by bucket into compressed strings; of each run its document and first word."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                found = words.find(*words.flat(part["text"]))
                begin, end, least = _runs(found, window, frequent)
                cold = least < FREQUENT_BIT
                begin, end, bucket = begin[cold], end[cold], (least[cold] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                begin, end, bucket = begin[order], end[order], bucket[order]
                joined, starts, ends = words.join(found)
                text = found.texts()[begin]
                ids, versions = part["doc_id"].to_numpy()[text], part["version"].to_numpy()[text]
                first = begin - found.first[text]
                cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else []
                rows = []
                spans = list(zip(starts[begin].tolist(), ends[end + window - 2].tolist(), strict=True))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    packed = b"\n".join([joined[x:y] for x, y in spans[a:b]])
                    size, packed = len(packed), pa.compress(packed, CODEC, asbytes=True)
                    rows.append((bucket[a], ids[a:b], versions[a:b], first[a:b], size, packed))
                if rows:
                    columns = zip(zip(*rows, strict=True), packed_types, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in columns], names=names)

    names = ["bucket", "doc_ids", "versions", "first_words", "size", "packed"]
    packed_types = [pa.int64(), *[pa.list_(pa.int64())] * 3, pa.int64(), pa.binary()]
    return documents.mapInArrow(
        pack,
        "bucket long, doc_ids array<long>, versions array<long>, first_words array<long>, size long, packed binary",
    )


def _repeated(found: words.Words, ids: np.ndarray, window: int) -> np.ndarray:
    """Which windows, by first word, also start in a text with a smaller id."""
    n = len(found.starts)
    starts = np.flatnonzero(np.arange(n) + window <= found.text_ends())
    hashed = words.hashes(found)
    factor = np.uint64(0xD6E8FEB86659FD93)
    powers = np.cumprod(np.full(n + 1, factor, np.uint64))
    inverse = np.cumprod(np.full(n + 1, pow(int(factor), -1, 1 << 64), np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashed * powers[:-1])])
    digest = (sums[starts + window] - sums[starts]) * inverse[starts]
    owner = ids[found.texts()[starts]]
    order = np.lexsort((owner, digest))
    new = np.concatenate([[True], digest[order][1:] != digest[order][:-1]]) if len(order) else np.zeros(0, bool)
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    late = owner[order] > owner[first]
    late_at, like = starts[order[late]], starts[first[late]]
    # Equal digests are checked word by word; neighbours that match neighbours are compared as one stretch.
    by = np.argsort(late_at)
    late_at, like = late_at[by], like[by]
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(late_at) != 1) | (np.diff(like) != 1), [True]]))
    joined, begins, ends = words.join(found)
    for a, b in zip(cut[:-1], cut[1:], strict=True) if len(late_at) else ():
        x, y, last = late_at[a], like[a], late_at[b - 1] - late_at[a] + window - 1
        if joined[begins[x] : ends[x + last]] != joined[begins[y] : ends[y + last]]:
            return _repeated_by_text(joined, begins, ends, starts, owner, window)
    out = np.zeros(n, bool)
    out[late_at] = True
    return out


def _repeated_by_text(joined, begins, ends, starts, owner, window: int) -> np.ndarray:
    """What ``_repeated`` finds, for the rare case that two different windows share a digest."""
    text = [joined[begins[s] : ends[s + window - 1]] for s in starts]
    least: dict[bytes, int] = {}
    for t, o in zip(text, owner, strict=True):
        least[t] = min(o, least.get(t, o))
    out = np.zeros(len(begins), bool)
    out[starts] = [o > least[t] for t, o in zip(text, owner, strict=True)]
    return out


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _search_buckets(packed: DataFrame, window: int) -> DataFrame:
    """Ranges of words ``(doc_id, version, from_word, to_word)`` covered by repeated windows, per bucket."""

    def search(table: pa.Table) -> pa.Table:
        parts = zip(table["packed"].to_pylist(), table["size"].to_pylist(), strict=True)
        text = b"\n".join([pa.decompress(p, size, CODEC, asbytes=True) for p, size in parts])
        ids, versions, firsts = (
            table[c].combine_chunks().flatten().to_numpy() for c in ("doc_ids", "versions", "first_words")
        )
        data = np.frombuffer(text, np.uint8)
        offsets = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1, [len(data)]])
        found = words.find(data, offsets)
        flags = _repeated(found, ids, window)
        texts = found.texts()
        # A run's last windows and the next run's first ones are apart, as each run ends with window - 1 more words.
        begin, end = _ranges(flags)
        run = texts[begin]
        at = firsts[run] - found.first[run]
        return pa.table(
            {"doc_id": ids[run], "version": versions[run], "from_word": begin + at, "to_word": end - 1 + window + at}
        )

    ranges = "doc_id long, version long, from_word long, to_word long"
    return packed.groupBy("bucket").applyInArrow(search, ranges)


def _frequent_stretches(documents: DataFrame, window: int, frequent: np.ndarray) -> DataFrame:
    """Ranges covered by repeated windows that hold frequent word triples only."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                found = words.find(*words.flat(part["text"]))
                begin, end, least = _runs(found, window, frequent)
                hot = least == FREQUENT_BIT
                begin, end = begin[hot], end[hot]
                if len(begin):
                    joined, starts, ends = words.join(found)
                    text = found.texts()[begin]
                    first = begin - found.first[text]
                    spans = zip(starts[begin].tolist(), ends[end + window - 2].tolist(), strict=True)
                    columns = [
                        pa.array(part["doc_id"].to_numpy()[text]),
                        pa.array(part["version"].to_numpy()[text]),
                        pa.array(first),
                        pa.array(first + (end - begin) - 1 + window),
                        pa.array([joined[a:b] for a, b in spans], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        columns, names=["doc_id", "version", "from_word", "to_word", "words"]
                    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, owner, text in zip(batch["key"], batch["first"], batch["words"], strict=True):
                found = words.find(*words.flat(pa.array([text.as_py()])))
                joined, starts, ends = words.join(found)
                spans = zip(starts[: len(starts) - window + 1].tolist(), ends[window - 1 :].tolist(), strict=True)
                at: dict[bytes, list[int]] = {}
                for i, (a, b) in enumerate(spans):
                    at.setdefault(joined[a:b], []).append(i)
                columns = [[key.as_py()] * len(at), [owner.as_py()] * len(at), list(at), list(at.values())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["key", "first", "window", "at"]
                )

    types = [pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    rows = documents.mapInArrow(
        stretches, "doc_id long, version long, from_word long, to_word long, words binary"
    ).withColumn("key", F.md5("words"))
    rows = checkpoint(rows)
    kinds = checkpoint(rows.groupBy("key", "words").agg(F.min("doc_id").alias("first")))
    # A stretch that an earlier document holds as a whole goes as a whole.
    owned = rows.drop("words").join(kinds.select("key", "first"), "key")
    whole = owned.where("doc_id > first").select("doc_id", "version", "from_word", "to_word")
    # In the first document with a stretch, parts of it may come from other stretches.
    single = kinds.mapInArrow(windows, "key string, first long, window binary, at array<long>")
    least = single.groupBy("window").agg(F.min("first").alias("least"), F.max("first").alias("most"))
    later = single.join(least.where("most > least"), "window").where("first > least")
    later = later.groupBy("key").agg(F.flatten(F.collect_list("at")).alias("at"))
    partly = owned.where("doc_id = first").join(later, "key").select("doc_id", "version", "from_word", F.explode("at").alias("at"))
    start = F.col("from_word") + F.col("at")
    return whole.union(partly.select("doc_id", "version", start.alias("from_word"), (start + window).alias("to_word")))


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` for every row, without passages that an earlier document holds.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts in a document with a smaller id. Repeats are looked for in the texts as
    they came, whole. What is left is joined by single spaces. Words are runs of
    anything but ASCII white space. A null text has no words. A row without an id is
    compared with nothing and keeps its words; rows that share an id keep what they
    share. Repeated rows stay repeated.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    named = rows.where("doc_id is not null")
    frequent, grams = frequent_cells(named, window)
    spread = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = _search_buckets(_pack(named, window, frequent, max(spread, grams // BUCKET_WINDOWS)), window)
    found = found.union(_frequent_stretches(named, window, frequent))
    cuts = found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("from_word", "to_word")).alias("cuts"))
    cuts = cuts.withColumnsRenamed({"doc_id": "cut_id", "version": "cut_version"})
    joined = rows.join(cuts.hint("shuffle_hash"), (F.col("doc_id") == F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                texts, before, after = [], [], []
                for text, ranges in zip(part["text"], part["cuts"], strict=True):
                    kept = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                    before.append(len(kept))
                    if ranges.is_valid:
                        gone = np.zeros(len(kept), bool)
                        for r in ranges.as_py():
                            gone[r["from_word"] : r["to_word"]] = True
                        kept = [w for w, g in zip(kept, gone.tolist(), strict=True) if not g]
                    after.append(len(kept))
                    texts.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(texts, pa.binary()).cast(pa.string()),
                        pa.array(before, pa.int64()),
                        pa.array(np.array(before, np.int64) - np.array(after, np.int64)),
                    ],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    return joined.select("doc_id", "text", "cuts").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
