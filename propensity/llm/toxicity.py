"""Toxicity scores from the nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF
vectors over all words. Words that toxic examples hold far more, or far less, often
than others weigh more. The nearest examples vote, and near ones count more.
How often examples with such votes turned out toxic makes the votes a chance.

The index deals similar examples into blocks. For every word it knows the largest
weight in each block, so the sum of these bounds all cosines in the block, and blocks
that cannot hold one of the nearest examples are skipped. The neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propensity.llm import words

#: Labelled rows that the index is made of at most. They are taken by a hash of their id.
MAX_EXAMPLES = 16_000
#: Terms in the dense tables; the others have posting lists.
COMMON = 512
#: Documents compared at once and terms that they hold in all, which bounds memory; a longer document is alone.
TOGETHER = 64
TERMS_TOGETHER = 8192
#: Examples in a block, groups of similar ones by which they are dealt into blocks, and blocks compared in any case.
BLOCK = 64
GROUPS = 32
FIRST_BLOCKS = 3
#: Examples that calibrate scores at most.
MAX_JUDGED = 2000
#: Examples that vote.
NEIGHBOURS = 15
#: Documents that score this much or more are called toxic.
CUT = 0.3
#: Weight of the overall toxic share beside the votes; keeps far neighbours from deciding.
PRIOR_WEIGHT = 1.0

EXAMPLE = "doc_id long, toxic int, terms array<long>, counts array<int>"


def _terms(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the distinct lower-cased letter runs of each text, in order, and how often each occurs."""
    data, offsets = words.flat(texts)
    found = words.find(words.LOWER[data], offsets, words.LETTER)
    hashed = words.hashes(found).view(np.int64)
    return [np.unique(hashed[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            rows = _terms(part["text"])
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["toxic"],
                    pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                ],
                names=["doc_id", "toxic", "terms", "counts"],
            )


def term_weights(held: np.ndarray, toxic: np.ndarray, n_examples: int, n_toxic: int) -> np.ndarray:
    """Weight of terms that ``held`` examples hold, ``toxic`` of them toxic ones.

    It is the inverse document frequency, raised for terms whose presence tells much about the label.
    """
    expected = held * (n_toxic / max(1, n_examples))
    # How far the toxic count lies from what chance gives, in standard deviations.
    surprise = np.abs(toxic - expected) / np.sqrt(expected + 0.5)
    return (np.log((1 + n_examples) / (1 + held)) + 1) * np.maximum(1, surprise) ** 1.5


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[0]`` numbers from ``starts[0]`` on, then ``sizes[1]`` from ``starts[1]`` on, and so forth."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _rising(values: np.ndarray) -> np.ndarray:
    """The values that never fall and lie nearest to the given ones (pools neighbours that are out of order)."""
    pools: list[list[float]] = []
    for value in values.tolist():
        pools.append([value, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m), (b, n) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n]]
    return np.repeat([p[0] for p in pools], [int(p[1]) for p in pools])


class ExampleIndex:
    """The unit vectors of all examples by term, in blocks of similar examples.

    An example holds each of its terms (a number into ``terms``) with a weight; ``weights`` is that of one
    occurrence of each term in a document. ``shares`` says how many of the examples with votes up to
    ``votes`` are toxic.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        example: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
    ):
        n = len(ids)
        self.terms, self.weights = terms, weights
        self.unseen = float(np.log(1 + n) + 1)  # weight of a term that no example holds
        self.share = float(labels.mean()) if n else 0.0
        self.votes = self.shares = np.array([0.0, 1.0])
        weight = (weight / np.sqrt(np.bincount(example, weight**2, n)).astype(np.float32)[example]).astype(np.float32)
        order = self._similar_together(labels, len(terms), example, term, weight)
        self.ids, self.labels = ids[order], labels[order].astype(float)
        # The small types keep what every executor gets small.
        place = np.argsort(order).astype(np.min_scalar_type(n))[example]
        by_term = np.argsort(term.astype(np.int64) * n + place)
        self.posted, self.posted_weight = place[by_term], weight[by_term]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(terms)))])

    @staticmethod
    def _similar_together(labels: np.ndarray, n_terms: int, example: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """An order in which the examples nearest to the same one of a few others follow each other, by length."""
        n, held = len(labels), np.bincount(term, minlength=n_terms)
        column = np.full(n_terms, -1)
        common = np.argsort(-held, kind="stable")[:COMMON]
        column[common] = np.arange(len(common))
        some = column[term] >= 0
        table = np.zeros((n, len(common)), np.float32)
        table[example[some], column[term[some]]] = weight[some]
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
        groups = (table @ table[:: max(1, n // GROUPS)].T).argmax(1) if n else np.zeros(0, int)
        return np.lexsort((np.bincount(example, minlength=n), labels, groups))

    @cached_property
    def common(self) -> tuple[np.ndarray, ...]:
        """Which terms lie in dense tables (-1: none), the table of each block, and its largest weights; made where used."""
        chosen = np.argsort(-np.diff(self.bounds), kind="stable")[:COMMON]
        place, table = np.full(len(self.terms), -1), np.zeros((-(-len(self.ids) // BLOCK), len(chosen), BLOCK), np.float32)
        place[chosen] = np.arange(len(chosen))
        for row, term in enumerate(chosen):
            listed = slice(self.bounds[term], self.bounds[term + 1])
            table[self.posted[listed] // BLOCK, row, self.posted[listed] % BLOCK] = self.posted_weight[listed]
        return place, table, table.max(2).T.copy()

    @cached_property
    def blocks(self) -> tuple[np.ndarray, ...]:
        """Where each term's blocks start in the lists of blocks, of their largest weights and of their first postings."""
        block = (self.posted // BLOCK).astype(np.int16 if len(self.ids) < BLOCK << 15 else np.int32)
        new = np.ones(len(block), bool)
        new[1:] = block[1:] != block[:-1]
        new[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        first = np.flatnonzero(new).astype(np.int32)
        largest = np.maximum.reduceat(self.posted_weight, first) if len(first) else np.zeros(0, np.float32)
        return np.searchsorted(first, self.bounds), block[first], largest, np.append(first, np.int32(len(block)))

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms and their weights in the text's unit vector, to which unknown ones count too."""
        column = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = self.terms[column] == terms if len(self.terms) else np.zeros(len(terms), bool)
        weight = 1 + np.log(counts)
        weight[known] *= self.weights[column[known]]
        weight[~known] *= self.unseen
        return column[known], weight[known] / (np.sqrt(weight @ weight) or 1.0)

    def cosines(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The cosine of every query, given as term numbers and weights, with the examples of the blocks compared.

        No cosine in a block exceeds the sum of its largest weights times the query's. The blocks with the
        greatest bounds are compared first, then those whose bound reaches the ``k``-th best cosine found; the
        rest is 0. The second result says which blocks were compared with which query.
        """
        row = np.repeat(np.arange(len(queries)), [len(q[0]) for q in queries])
        column, weight = (np.concatenate(x) for x in zip(*queries, strict=True))
        places, common, largest_common = self.common
        starts, block, largest, first = self.blocks
        n_blocks = len(common)
        place = places[column]
        dense = place >= 0
        table = np.zeros((len(queries), len(largest_common)), np.float32)
        table[row[dense], place[dense]] = weight[dense]
        row, column, weight = row[~dense], column[~dense], weight[~dense]
        size = starts[column + 1] - starts[column]
        entry, row, weight = _ranges(starts[column], size), np.repeat(row, size), np.repeat(weight, size)
        pair = row * n_blocks + block[entry]
        bound = np.bincount(pair, largest[entry] * weight, len(queries) * n_blocks)
        bound = table @ largest_common + bound.reshape(len(queries), n_blocks)
        near = np.zeros((len(queries), n_blocks, BLOCK))

        def compare(wanted: np.ndarray) -> None:
            some = np.flatnonzero(wanted.ravel()[pair])
            begin = first[entry[some]]
            size = first[entry[some] + 1] - begin
            post = _ranges(begin, size)
            at = self.posted[post] + np.repeat(row[some] * n_blocks * BLOCK, size)
            near.ravel()[:] += np.bincount(at, self.posted_weight[post] * np.repeat(weight[some], size), near.size)
            for number in np.flatnonzero(wanted.any(0)):
                rows = np.flatnonzero(wanted[:, number])
                near[rows, number] += table[rows] @ common[number]

        best = np.argsort(-bound, axis=1)[:, : FIRST_BLOCKS + k // BLOCK]
        compared = np.zeros(bound.shape, bool)
        np.put_along_axis(compared, best, True, axis=1)
        compare(compared)
        found = np.take_along_axis(near, best[:, :, None], 1).reshape(len(queries), -1)
        least = np.partition(found, -min(k, found.shape[1]), axis=1)[:, -min(k, found.shape[1])]
        others = ~compared & (bound >= np.maximum(least - 1e-5, 1e-9)[:, None])
        compare(others)
        return near.reshape(len(queries), -1)[:, : len(self.ids)], compared | others

    def search(
        self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, own: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and cosines of the ``k`` nearest examples that share a term; ties go to the smaller id.

        ``own`` says which example each query is itself; it is left out.
        """
        held, start = np.cumsum([len(q[0]) for q in queries]), 0
        while len(self.ids) and start < len(queries):
            most = np.searchsorted(held, (held[start - 1] if start else 0) + TERMS_TOGETHER, side="right")
            some = slice(start, max(start + 1, min(start + TOGETHER, int(most))))
            start = some.stop
            near, _ = self.cosines(queries[some], k + (own is not None))
            if own is not None:
                near[np.arange(len(near)), own[some]] = 0
            least = np.partition(near, -min(k, near.shape[1]), axis=1)[:, -min(k, near.shape[1])]
            for cosine, bound in zip(near, least, strict=True):
                at = np.flatnonzero(cosine >= max(bound - 1e-6, 1e-6))
                found = cosine[at].round(6)
                best = np.lexsort((self.ids[at], -found))[:k]
                yield at[best], found[best]
        if not len(self.ids):
            yield from ((np.zeros(0, int), np.zeros(0)) for _ in queries)

    def vote(self, at: np.ndarray, near: np.ndarray) -> float:
        """Share of toxic votes, each weighed by its squared cosine."""
        weight = near**2
        return float((weight @ self.labels[at] + PRIOR_WEIGHT * self.share) / (weight.sum() + PRIOR_WEIGHT))

    def calibrate(self, most: int) -> None:
        """Learns how often examples are toxic whose neighbours vote in a given way.

        Up to ``most`` examples, evenly chosen, are scored by all others.
        """
        chosen = np.sort(np.argsort(self.ids * np.int64(0x9E3779B97F4A7C15 >> 1), kind="stable")[:most])
        mine = np.flatnonzero(np.isin(np.arange(len(self.ids)), chosen)[self.posted])
        mine = mine[np.argsort(self.posted[mine], kind="stable")]
        term = np.searchsorted(self.bounds, mine, side="right") - 1
        cuts = np.cumsum(np.bincount(self.posted[mine], minlength=len(self.ids))[chosen])[:-1]
        queries = list(zip(np.split(term, cuts), np.split(self.posted_weight[mine].astype(float), cuts), strict=True))
        votes = np.array([self.vote(*found) for found in self.search(queries, NEIGHBOURS, chosen)])
        for made in ("common", "blocks"):  # every executor makes its own
            self.__dict__.pop(made, None)
        order = np.argsort(votes, kind="stable")
        groups = [g for g in np.array_split(order, max(1, min(len(order) // 20, 200))) if len(g)]
        if len(groups) > 1:
            self.votes = np.array([votes[g].mean() for g in groups])
            self.shares = _rising(np.array([(self.labels[chosen[g]].sum() + self.share) / (len(g) + 1) for g in groups]))

    def score(self, at: np.ndarray, near: np.ndarray) -> tuple[float, list[int]]:
        """The chance that a document with these neighbours is toxic, and their ids as evidence."""
        return float(np.interp(self.vote(at, near), self.votes, self.shares)), self.ids[at].tolist()


def _flat(lists: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[c.flatten().to_numpy() for c in lists.chunks]])


def make_index(examples: pa.Table) -> ExampleIndex:
    """An index of examples ``(doc_id, toxic, terms, counts)``.

    Arrays are as small as can be, since all examples are in the driver's memory here.
    """
    ids, labels = (examples[name].to_numpy().astype(np.int64) for name in ("doc_id", "toxic"))
    sizes = np.concatenate([np.zeros(0, int), *[c.value_lengths().to_numpy() for c in examples["terms"].chunks]])
    example = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    flat = _flat(examples["terms"], np.int64)
    weight = (1 + np.log(_flat(examples["counts"], np.int32), dtype=np.float32)).astype(np.float32)
    terms = np.unique(flat)
    column = np.concatenate([np.zeros(0, np.int32), *[np.searchsorted(terms, part).astype(np.int32) for part in np.array_split(flat, 50)]])
    del flat
    toxic = np.bincount(column[labels[example] > 0], minlength=len(terms))
    weights = term_weights(np.bincount(column, minlength=len(terms)), toxic, len(ids), int(labels.sum()))
    weight *= weights.astype(np.float32)[column]
    index = ExampleIndex(ids, labels, terms, weights, example, column, weight)
    index.calibrate(MAX_JUDGED)
    return index


def fit_index(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """An index of the documents ``(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    At most ``max_examples`` labels are used, so the index has a fixed largest size.
    Rows whose id or label is null are left out; of labels that repeat an id, the
    larger one counts. Without any example every score is 0.
    """
    taken = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("doc_id", "toxic", "text")
    counted = examples.mapInArrow(_count_terms, EXAMPLE).dropDuplicates(["doc_id"])
    return make_index(counted.toArrow())  # max_examples rows


def score_toxicity(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``toxic_evidence`` (ids of the voting examples).

    Only the column ``text`` is looked at, whole. A null or empty text, or one
    that shares no word with an example, has no neighbours and gets a low score that follows
    from the toxic share of the examples. Equal texts get equal scores, up to rounding.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)
    added = pa.schema([("toxicity", pa.float64()), ("toxic_evidence", pa.list_(pa.int64()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in words.slices(batch):
                queries = [index.weigh(*found) for found in _terms(part["text"])]
                scores = [index.score(*found) for found in index.search(queries, NEIGHBOURS)]
                extra = [pa.array(x, t) for x, t in zip(zip(*scores, strict=True), added.types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *extra], names=[*part.schema.names, *added.names])

    kept = documents.drop(*added.names)
    schema = StructType([*kept.schema, *StructType.fromDDL("toxicity double, toxic_evidence array<bigint>")])
    return kept.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all ids, by a checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
