"""Token files: the ids of many documents in few bytes, in the order of the documents.

Ids are packed into 64-bit words. The top four bits of a word, its selector, say
how many ids the other sixty hold and how wide each one is (Simple-8b). An id of
more than 20 bits would widen its neighbours, so a 0 escapes it and the id stands
in a list beside the words. Every 1,024 ids a new word begins, and the place of that
word is kept, so that a reader unpacks all blocks at once and can start at any.

A file is a Parquet part file whose rows hold some documents each. Part files, read
by name, and their rows, read in order, hold the documents by ascending id.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from propensity.llm import words
from propensity.llm.pieces import Remembered

#: How many ids a word holds and how many bits each has, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20])
#: Ids in a block, and cells that its row has while packing: a word may reach past the end.
BLOCK = 1024
ROW = BLOCK + 60
#: Bits that each id of up to 20 bits needs.
BITS = np.frexp(np.arange(1 << 20))[1].astype(np.uint8)

FILE = (
    "part int, row int, doc_ids array<long>, lengths array<long>, words binary, blocks array<long>, "
    "escaped_at array<long>, escaped array<long>"
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the places and values of escaped ids."""
    escaped_at = np.flatnonzero(ids >> 20)
    escaped = ids[escaped_at]
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    padded[escaped_at] = 0
    table = np.zeros((blocks, ROW), np.uint64)
    table[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    inner, flat = BITS[table], table.ravel()
    choice = np.full((blocks, BLOCK), 255, np.uint8)
    widest, reach = {1: inner}, 1
    while reach < 32:
        wide = widest[reach]
        widest[2 * reach] = np.maximum(wide[:, :-reach], wide[:, reach:])
        reach *= 2
    for selector in range(len(COUNTS) - 1, -1, -1):
        n = int(COUNTS[selector])
        half = 1 << (n.bit_length() - 1)
        wide = widest[half]
        most = np.maximum(wide[:, :BLOCK], wide[:, n - half : n - half + BLOCK])
        choice[most <= WIDTHS[selector]] = selector
    at, rows, steps = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        chosen = choice[rows, at]
        steps.append((rows, at, chosen))
        at = at + COUNTS[chosen]
        rows, at = rows[at < BLOCK], at[at < BLOCK]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), escaped_at, escaped
    row, at, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(row.astype(np.uint16) if blocks < 1 << 16 else row, kind="stable")  # places come in order
    row, at, chosen = row[order], at[order], chosen[order]
    out = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (n, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        here = np.flatnonzero(chosen == selector)
        place, packed = row[here] * ROW + at[here], out[here]
        for lane in range(n) if len(here) else ():
            packed |= flat[place + lane] << np.uint64(lane * width)
        out[here] = packed
    return out, np.searchsorted(row, np.arange(blocks)), escaped_at, escaped


def unpack(packed: np.ndarray, blocks: np.ndarray, escaped_at: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    table = np.zeros(len(blocks) * ROW, np.uint32)
    chosen = (packed >> np.uint64(60)).astype(np.int64)
    sizes = COUNTS[chosen]
    before = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(packed))))
    at = of * ROW + before - before[blocks][of] if len(blocks) else before
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        here = np.flatnonzero(chosen == selector)
        place, words_here, mask = at[here], packed[here], np.uint64((1 << width) - 1)
        for lane in range(count) if len(here) else ():
            table[place + lane] = (words_here >> np.uint64(lane * width)) & mask
    out = table.reshape(-1, ROW)[:, :BLOCK].ravel().astype(np.uint64)
    out[escaped_at] = escaped
    return out[:n]


@lru_cache(1)
def word_ids(tokenizer: str) -> Remembered:
    """Ids of words, remembered by all tasks that a Python process runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)

    def encode(texts: list[bytes], by: Tokenizer = model) -> list[bytes]:
        found = by.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    suffix = getattr(model.model, "end_of_word_suffix", None)
    stops = [bytes([b]) for b in string.punctuation.encode()]
    word, *probe = encode([b"word", *stops, *[b"Word" + s for s in stops]])
    alone, behind = probe[: len(stops)], probe[len(stops) :]
    parted = b"".join(s for s, a, b in zip(stops, alone, behind, strict=True) if b == word + a)
    if not suffix or not parted:
        return Remembered(encode)

    # The model lower-cases, parts letters from stops, and marks each part's last id. So one call can take many
    # words, and words that differ in case or in the stops behind them share their letters' ids.
    last = np.zeros(model.get_vocab_size(), bool)
    last[[i for piece, i in model.get_vocab().items() if piece.endswith(suffix)]] = True

    # Small ASCII letters need no normal form if the model's pieces spell them as they are.
    simple = Tokenizer(model.model)
    simple.pre_tokenizer = WhitespaceSplit()
    pairs = " ".join(map("".join, product(string.ascii_lowercase, repeat=2)))
    if simple.encode(pairs).ids != model.encode(pairs, add_special_tokens=False).ids:
        simple = model

    def encode_letters(texts: list[bytes]) -> list[bytes]:
        found = {}
        for by, some in ((simple, [t for t in texts if t.isascii()]), (model, [t for t in texts if not t.isascii()])):
            joined = b"".join(encode([b" ".join(some[at : at + 500]) for at in range(0, len(some), 500)], by))
            ends = 4 * (np.flatnonzero(last[np.frombuffer(joined, np.uint32)]) + 1)
            if len(ends) != len(some):  # some letter became several parts
                return encode(texts)
            found |= zip(some, [joined[a:b] for a, b in pairwise([0, *ends.tolist()])], strict=True)
        return [found[t] for t in texts]

    letters, others = Remembered(encode_letters), Remembered(encode)
    normal = model.normalizer.normalize_str if model.normalizer else str

    def encode_words(texts: list[bytes]) -> list[bytes]:
        stems = [t.lower().rstrip(parted) for t in texts]
        spelt = [s.decode() for s in stems]
        used = set().union(*(s for s in spelt if not s.isascii()))
        marked = {c for c in used if c.isalpha() and not normal(c).isalpha()}  # marks may join the stop behind them
        plain = [s.isalpha() and (s.isascii() or marked.isdisjoint(s)) for s in spelt]
        begins = iter(letters.look_up([s for s, p in zip(stems, plain, strict=True) if p]))
        rest = others.look_up([t[len(s) :] if p else t for t, s, p in zip(texts, stems, plain, strict=True)])
        return [next(begins) + r if p else r for r, p in zip(rest, plain, strict=True)]

    return Remembered(encode_words)


def encode_texts(texts: pa.Array, known: Remembered, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each with the end id behind it, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    found = known.look_up(coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    codes = coded.indices.to_numpy()
    each = sizes[codes]
    ends = np.append(0, np.cumsum(each))
    place = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], each) + np.arange(ends[-1])
    ids = np.frombuffer(b"".join(found), np.uint32)[place]
    offsets = split.offsets.to_numpy()
    cuts = ends[offsets - offsets[0]]
    return np.insert(ids, cuts[1:], end_id), np.diff(cuts) + 1


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encodes every text, adds ``end_id`` to each, and writes token files below ``path``.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space, so
    its words can be encoded on their own. A null or empty text has the end id
    only. Rows without an id come first; those that share one follow each other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = word_ids(shared.value), 0
        for batch in batches:
            for part in words.slices(batch):
                ids, lengths = encode_texts(part["text"], known, end_id)
                packed, blocks, at, escaped = pack(ids.astype(np.uint64))
                lists = [part["doc_id"].to_pylist(), lengths]
                columns = [[TaskContext.get().partitionId()], [row], *[[x] for x in lists], [packed.tobytes()]]
                columns += [[blocks], [at], [escaped.astype(np.int64)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
                row += 1

    long = pa.list_(pa.int64())
    names = ["part", "row", "doc_ids", "lengths", "words", "blocks", "escaped_at", "escaped"]
    types = [pa.int32(), pa.int32(), long, long, pa.binary(), long, long, long]
    documents.select("doc_id", "text").orderBy("doc_id").mapInArrow(encode, FILE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, summarise=None, result: str = "token_ids array<long>") -> DataFrame:
    """``(doc_id, start, n_tokens)`` of every document in token files, and what ``summarise`` makes of its ids.

    ``start`` counts the ids of all documents before it. ``summarise`` takes an array
    of ids and gives the value of the one column that ``result`` names; without it,
    the ids themselves are returned.
    """
    files = spark.read.parquet(path)
    name, kind = result.split(" ", 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                numbers = (np.array(row[c], np.int64) for c in ("blocks", "escaped_at"))
                escaped = np.array(row["escaped"], np.uint64)
                ids = unpack(np.frombuffer(row["words"], np.uint64), *numbers, escaped, int(ends[-1]))
                each = [ids[a:b] for a, b in zip(ends - lengths, ends, strict=True)]
                values = [x.astype(np.int64) if summarise is None else summarise(x) for x in each]
                n = len(each)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * n, pa.int32()),
                        "row": pa.array([row["row"]] * n, pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "before": pa.array(ends - lengths),
                        "n_tokens": pa.array(lengths),
                        name: pa.array(values, pa.list_(pa.int64()) if summarise is None else None),
                    }
                )

    found = files.mapInArrow(read, f"part int, row int, doc_id long, before long, n_tokens long, {name} {kind}")
    sizes = files.select("part", "row", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    in_part = F.sum("n").over(Window.partitionBy("part").orderBy("row")) - F.col("n")
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = sizes.withColumn("row_start", in_part).join(parts, "part")
    starts = starts.select("part", "row", (F.col("part_start") + F.col("row_start")).alias("offset"))
    return found.join(starts, ["part", "row"]).select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", name
    )


def crc32(ids: np.ndarray) -> int:
    """The checksum of ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
