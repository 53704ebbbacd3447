"""SentencePiece encoding and decoding, with very long texts split among tasks.

A text's encoding is the one way to cut it into pieces in which every two
neighbours stay as they are when encoded together. Scored 0 for such a pair and
minus infinity for any other, it is the best path through all pieces, and paths
can be searched in parallel (a max-plus scan):

1. A long text is cut into chunks, wherever that falls. The state at a cut is the
   piece that reaches it. For each chunk a matrix says which states at its end can
   follow which states at its begin. Only finite entries are kept.
2. The matrices of a text are multiplied. Products can be taken in any grouping, so
   tasks first multiply stretches of chunks, and one multiplies their results. That
   gives the state on the best path at the ends of each stretch, and then at each cut.
3. With its two states known, each chunk finds its pieces on its own.

Short texts are a single chunk with a single state on either side. Pieces never
cross from a word into the space that follows, so most of a chunk is encoded word
by word, and words are remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from propensity.llm import words
from propensity.storage import checkpoint

#: Texts of more characters are split into chunks of this size.
CHUNK_CHARS = 1 << 16
#: Words whose ids a task remembers at most.
REMEMBERED = 600_000

SPACE = "▁"
#: The state before the first piece of a text.
START = (0, 0)


class Remembered(dict):
    """Results of ``make``, which takes and gives lists. The first ``most`` keys stay, others until ``learn`` is called again."""

    def __init__(self, make, most: int = REMEMBERED):
        super().__init__()
        self.make, self.most, self.others = make, most, {}

    def __missing__(self, key):
        return self.others[key]

    def learn(self, keys: Iterable) -> None:
        new = [k for k in set(keys) if k not in self]
        if not new:
            return
        made = dict(zip(new, self.make(new), strict=True))
        if len(self) + len(made) <= self.most:
            self.update(made)
        else:
            self.others = made

    def look_up(self, keys: list) -> list:
        """The results of all ``keys``, made where they are new."""
        found = list(map(self.get, keys))
        missing = [i for i, value in enumerate(found) if value is None]
        self.learn([keys[i] for i in missing])
        for i in missing:
            found[i] = self[keys[i]]
        return found


class PieceCoder:
    """Encodes and decodes with a SentencePiece BPE model that takes texts as they are."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(self.model.get_piece_size())
        plain = [i for i in size if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.longest = max(map(len, self.ids))
        if any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) or self.model.encode("  \n ")[:1] != [
            self.ids.get(SPACE * 3)
        ]:
            raise ValueError("the model must keep texts as they are and begin pieces at spaces")
        # No piece crosses from one fragment into the next.
        self.fragments = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+").findall
        self.cuts = re.compile(f"(?<=[^{SPACE}])(?={SPACE})|(?<=\n)|(?=\n)")
        self.known = Remembered(self._encode_fragments)
        self.words = Remembered(lambda new: self._encode_fragments([w if w[:1] == "\n" else SPACE + w for w in new]))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.bytes = [
            bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
            else b"" if self.model.is_control(i)
            else self.model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in size
        ]
        self.table = pa.array(self.bytes, pa.large_binary())
        self.spaced = np.array([self.model.id_to_piece(i).startswith(SPACE) for i in size])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of prepared texts. A line break in front keeps the model from adding a space; the ids of both are dropped."""
        return [ids[2:] for ids in self.model.encode(["\n" + t.replace(SPACE, " ") for t in texts])]

    def _encode_fragments(self, texts: list[str]) -> list[bytes]:
        """Ids of each fragment. Words behind one space go many at a time: each has one piece that begins with a space."""
        plain = [len(t) > 1 and t[0] == SPACE and t[1] != SPACE for t in texts]
        joined = [t for t, p in zip(texts, plain, strict=True) if p]
        lines = ["".join(joined[at : at + 200]).replace(SPACE, " ")[1:] for at in range(0, len(joined), 200)]
        ids = np.fromiter(chain.from_iterable(self.model.encode(lines)), np.int32)
        begins = np.flatnonzero(self.spaced[ids]) * 4
        if len(begins) != len(joined):
            return [np.array(i, np.int32).tobytes() for i in self._encode(texts)]
        data, cuts = ids.tobytes(), [*begins.tolist(), 4 * len(ids)]
        words_ids = (data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        others = iter(self._encode([t for t, p in zip(texts, plain, strict=True) if not p]))
        return [next(words_ids) if p else np.array(next(others), np.int32).tobytes() for p in plain]

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as 32-bit integers."""
        # Where spaces stand alone between words, splitting at them gives the fragments.
        odd = [not t or SPACE in t or "  " in t or " \n" in t or t[0] == " " or t[-1] == " " for t in texts]
        split = [[] if o else t.replace("\n", " \n").split(" ") for t, o in zip(texts, odd, strict=True)]
        self.words.learn(chain.from_iterable(split))
        return [
            self.encode_prepared(self.prepare(t)) if o else b"".join(map(self.words.__getitem__, s))
            for t, o, s in zip(texts, odd, split, strict=True)
        ]

    @staticmethod
    def prepare(text: str) -> str:
        return SPACE + text.replace(" ", SPACE) if text else ""

    def encode_prepared(self, text: str) -> bytes:
        """Ids of a text that begins and ends where no piece crosses, as 32-bit integers."""
        found = self.fragments(text)
        self.known.learn(found)
        return b"".join(map(self.known.__getitem__, found))

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def decode_whole(self, ids: pa.ListArray) -> pa.Array:
        """What ``decode`` gives for each list, for all at once; null counts as empty."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        joined = self.table.take(ids.flatten())
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[np.concatenate([[0], ends])]
        data, full = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[: offsets[-1]], np.diff(offsets) > 0
        begins = offsets[:-1][full]
        if (data[begins] == 0x20).all():
            offsets = offsets - np.concatenate([[0], np.cumsum(full)])
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(data, begins))]
            try:
                return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.string())
            except pa.ArrowInvalid:  # some bytes are no UTF-8
                pass
        return pa.array([self.decode(i or ()) for i in ids.to_pylist()], pa.string())

    # Long texts. Positions are relative to the chunk's own string.

    def _follows(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when encoded together."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            both, one, two = self._encode([left + right, left, right])
            self.pairs[key] = both == one + two
        return self.pairs[key]

    def _is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self.ids and self._encode([text]) == [[self.ids[text]]]

    def states(self, text: str, at: int) -> list[tuple[int, int]]:
        """Pieces that begin before ``at`` and end there or later."""
        return [
            (a, e)
            for a in range(max(0, at - self.longest), at)
            for e in range(at, min(len(text), a + self.longest) + 1)
            if self._is_piece(text[a:e])
        ]

    def paths(self, text: str, state: tuple[int, int], stop: int) -> dict[int, tuple[int, int]]:
        """The last piece of the path from ``state`` to each end that can be reached by pieces that begin before ``stop``."""
        last, ends = {state[1]: state}, [state[1]]
        for begin in range(state[1], stop):
            if begin not in last:
                continue
            a, e = last[begin]
            for end in range(begin + 1, min(len(text), begin + self.longest) + 1):
                piece = text[begin:end]
                if end not in last and self._is_piece(piece) and (a == e or self._follows(text[a:e], piece)):
                    last[end] = (begin, end)
                    ends.append(end)
        return last

    def inner(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """The first and last place within a chunk where no piece crosses, if there are two."""
        found = [m.start() + begin for m in self.cuts.finditer(text[max(0, begin - 1) : end + 1], begin > 0)]
        shift = -1 if begin > 0 else 0
        found = [c + shift for c in found if begin <= c + shift < end]
        return (found[0], found[-1]) if found else None

    def transfers(self, text: str, begin: int, end: int) -> list[tuple[tuple[int, int], tuple[int, int]]]:
        """Pairs of a state at ``begin`` and one at ``end`` between which there is a path; positions count from either."""
        entries = self.states(text, begin) if begin else [START]
        at = self.inner(text, begin, end)

        def out(state: tuple[int, int], stop: int) -> list[tuple[int, int]]:
            return [p for e, p in self.paths(text, state, stop).items() if e >= stop and p[0] < stop and p != state]

        def near(state: tuple[int, int], place: int) -> tuple[int, int]:
            return (state[0] - place, state[1] - place)

        if at is None:
            return [
                (near(s, begin), near(x, end))
                for s in entries
                for x in ([s] if s[1] >= end > begin else out(s, end))
            ]
        heads = [s for s in entries if s[1] == at[0] or at[0] in self.paths(text, s, at[0])]
        tails = out((at[1], at[1]), end)
        return [(near(s, begin), near(x, end)) for s in heads for x in tails]

    def trace(self, text: str, begin: int, end: int, entry: tuple[int, int], leave: tuple[int, int]) -> bytes:
        """Ids of the pieces that begin within the chunk, on the path between two states."""
        entry, leave = (entry[0] + begin, entry[1] + begin), (leave[0] + end, leave[1] + end)
        if entry == leave:  # one piece spans the whole chunk
            return b""

        def back(state: tuple[int, int], stop: int, piece: tuple[int, int] | None) -> list[str]:
            last, found = self.paths(text, state, stop), []
            piece = piece or last[stop]
            while piece != state:
                found.append(text[piece[0] : piece[1]])
                piece = last[piece[0]]
            return found[::-1]

        at = self.inner(text, begin, end)
        if at is None:
            pieces, middle, tail = back(entry, end, leave), b"", []
        else:
            pieces = back(entry, at[0], None) if entry[1] < at[0] else []
            middle, tail = self.encode_prepared(text[at[0] : at[1]]), back((at[1], at[1]), end, leave)
        ids = [np.array([i for x in self._encode(p) for i in x], np.int32).tobytes() if p else b"" for p in (pieces, tail)]
        return ids[0] + middle + ids[1]


@lru_cache(1)
def coder(model: bytes) -> PieceCoder:
    """One coder per Python process, so that the tasks it runs share what is remembered."""
    return PieceCoder(model)


def multiply(matrices: list[list[tuple]]) -> list[tuple]:
    """The matrix of several chunks in a row: the states at their begin and end between which there is a path."""
    product = matrices[0]
    for pairs in matrices[1:]:
        after: dict = {}
        for before, state in pairs:
            after.setdefault(before, []).append(state)
        product = list({(before, end): None for before, state in product for end in after.get(state, ())})
    return product


def best_states(
    matrices: list[list[tuple]], begin: tuple[int, int] = START, end: tuple[int, int] | None = None
) -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """The states before and after each matrix on the one path from ``begin`` to ``end``, or to the end of the text."""
    alive = [{begin}]
    for pairs in matrices:
        alive.append({after for before, after in pairs if before in alive[-1]})
    state = end or next(s for s in alive[-1] if s[1] == 0)
    out = []
    for pairs, known in zip(matrices[::-1], alive[-2::-1], strict=True):
        before = next(b for b, a in pairs if a == state and b in known)
        out.append((before, state))
        state = before
    return out[::-1]


def _int_lists(parts: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_texts(documents: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, version, token_ids)`` for every row; ``version`` is a hash of the text.

    The ids are those that the SentencePiece library gives for the whole text. A
    null or empty text has none. Rows that repeat stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(shared.value)
        for batch in batches:
            for part in words.slices(batch):
                ids = pieces.encode_whole(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["version"], _int_lists(ids)], names=["doc_id", "version", "token_ids"]
                )

    result = "doc_id long, version long, token_ids array<int>"
    short = rows.where(F.length("text") <= chunk_chars).mapInArrow(whole, result)

    long = rows.where(F.length("text") > chunk_chars)
    margin = 64  # longer than any piece of the model

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                text = PieceCoder.prepare(row.text)
                for at in range(0, len(text), chunk_chars):
                    lead, end = min(at, margin), min(len(text), at + chunk_chars)
                    part = text[at - lead : end + margin]
                    yield pd.DataFrame(
                        [(row.doc_id, row.version, at // chunk_chars, part, lead, lead + end - at)],
                        columns=["doc_id", "version", "chunk", "part", "first", "until"],
                    ).astype({"doc_id": "Int64"})

    piece = "doc_id long, version long, chunk int, part string, first int, until int"
    chunks = long.mapInPandas(cut, piece).repartition("doc_id", "version", "chunk")
    key = ["doc_id", "version", "chunk"]
    # No string has more than 2^31 characters, so this many stretches of this many chunks are enough for any.
    stretch = math.isqrt((1 << 31) // chunk_chars) + 1

    def matrix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = coder(shared.value)
        for batch in batches:
            pairs = [pieces.transfers(*x) for x in zip(batch.part, batch["first"], batch.until, strict=True)]
            yield batch[key].assign(stretch=batch.chunk // stretch, pairs=[[[*a, *b] for a, b in p] for p in pairs])

    def in_order(group: pd.DataFrame, by: str) -> tuple[pd.DataFrame, list[list[tuple]]]:
        group = group.drop_duplicates(by).sort_values(by)  # rows that repeat give equal matrices
        return group, [[((p[0], p[1]), (p[2], p[3])) for p in pairs] for pairs in group.pairs]

    def multiply_stretch(group: pd.DataFrame) -> pd.DataFrame:
        group, matrices = in_order(group, "chunk")
        return group[of_stretch].head(1).assign(pairs=[[[*a, *b] for a, b in multiply(matrices)]])

    def find_ends(group: pd.DataFrame) -> pd.DataFrame:
        group, matrices = in_order(group, "stretch")
        return group[of_stretch].assign(states=[[*a, *b] for a, b in best_states(matrices)])

    def find_states(group: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        group, matrices = in_order(group, "chunk")
        a, b, c, d = map(int, ends.states.iloc[0])
        return group[key].assign(states=[[*x, *y] for x, y in best_states(matrices, (a, b), (c, d))])

    of_stretch = ["doc_id", "version", "stretch"]
    stretched = "doc_id long, version long, stretch int"
    matrices = checkpoint(chunks.mapInPandas(matrix, "doc_id long, version long, chunk int, stretch int, pairs array<array<int>>"))
    products = matrices.groupBy(*of_stretch).applyInPandas(multiply_stretch, f"{stretched}, pairs array<array<int>>")
    ends = products.groupBy("doc_id", "version").applyInPandas(find_ends, f"{stretched}, states array<int>")
    states = matrices.groupBy(*of_stretch).cogroup(ends.groupBy(*of_stretch))
    states = states.applyInPandas(find_states, "doc_id long, version long, chunk int, states array<int>")
    states = states.select(F.struct("doc_id", "version", "chunk").alias("of"), "states")

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = coder(shared.value)
        for batch in batches:
            inputs = zip(batch.part, batch["first"], batch.until, batch.states, strict=True)
            ids = [pieces.trace(p, a, b, (s[0], s[1]), (s[2], s[3])) for p, a, b, s in inputs]
            yield batch[key].assign(ids=[np.frombuffer(i, np.int32) for i in ids])

    traced = (
        chunks.join(states, F.struct(*key).eqNullSafe(F.col("of")))
        .mapInPandas(trace, "doc_id long, version long, chunk int, ids array<int>")
        .dropDuplicates(key)
        .groupBy("doc_id", "version")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"))
        .select(F.struct("doc_id", "version").alias("of"), F.col("ids").alias("token_ids"))
    )
    named = long.select("doc_id", "version").join(traced, F.struct("doc_id", "version").eqNullSafe(F.col("of")))
    return short.union(named.select("doc_id", "version", "token_ids"))


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``token_ids`` stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kept = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pieces.decode_whole(part["token_ids"])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "text"])

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField("text", StringType())]))
