"""Words of a batch of texts as flat numpy arrays.

Tasks get texts as Arrow batches. These helpers look at the bytes of many texts
at once, so no Python code runs per character, and rarely any per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4 << 20

#: True for bytes that belong to a word: all but the space and 0x09 to 0x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: True for ASCII letters and for every byte of a non-ASCII character.
LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])

#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Words:
    """Words of several texts; the words of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_ends(self) -> np.ndarray:
        """For every word, the number of the word after its text's last one."""
        return np.repeat(self.first[1:], np.diff(self.first))

    def texts(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``SLICE_BYTES``; a longer text is alone in its part."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        until = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield batch.slice(at, until - at)
        at = until


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Longest runs of the bytes marked in ``inside``; none crosses from one text into the next."""
    mark = inside[data]
    begin, last = mark.copy(), mark.copy()
    begin[1:] &= ~mark[:-1]
    last[:-1] &= ~mark[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begin[cuts] = mark[cuts]
    last[cuts - 1] = mark[cuts - 1]
    starts = np.flatnonzero(begin)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def join(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by single spaces, and where each begins and ends there.

    A slice from one word's begin to a later word's end, both of one text, is
    those words joined by one space. Texts may follow each other without one.
    """
    length = words.ends - words.starts
    keep = np.zeros(len(words.data) + 1, np.int8)
    keep[words.starts] += 1
    keep[words.ends] -= 1
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    gap = np.zeros(len(words.ends), bool)
    inner = words.ends < len(words.data)
    gap[inner] = ~keep[words.ends[inner]]
    keep[words.ends[gap]] = True
    data = words.data.copy()
    data[words.ends[gap]] = 0x20
    ends = np.cumsum(length + gap) - gap
    return data[keep].tobytes(), ends - length, ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (a finaliser for hashes)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, which depends on nothing but its bytes."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from each position on
    length = words.ends - words.starts
    out = length.astype(np.uint64)
    for at in range(0, min(64, int(length.max(initial=0))), 8):
        live = np.flatnonzero(length > at) if at else slice(None)
        rest = np.minimum(length[live] - at, 8).astype(np.uint64)
        mask = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - rest * np.uint64(8))
        out[live] = mix(out[live] * np.uint64(0x9E3779B97F4A7C15) + (eight[words.starts[live] + at] & mask))
    for i in np.flatnonzero(length > 64):
        out[i] = xxhash.xxh3_64_intdigest(words.data[words.starts[i] : words.ends[i]].tobytes())
    return out
