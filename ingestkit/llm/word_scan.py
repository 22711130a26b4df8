"""Words of many texts at once, as arrays: where they stand, and a 64-bit code of each.

Codes are polynomials over the bytes, so whole batches are coded without a loop over words. Equal words have
equal codes; two of a billion different words share one with a chance of a few in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ingestkit.llm.tables import utf8_texts

WINDOW = 1 << 20   # bytes coded at once
CHUNK = 4 << 20    # bytes of texts handed on together; a longer text comes alone
FACTOR = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(64).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread each code over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(32))


@dataclass
class Words:
    """Lower-cased bytes of some texts and, for each word in them, its place, code and text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    texts: np.ndarray  # number of each word's text

    def strings(self, chosen: np.ndarray) -> pa.Array:
        """The chosen words as text."""
        sizes = self.ends[chosen] - self.starts[chosen]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(ends[-1]) + np.repeat(self.starts[chosen] - ends[:-1], sizes)
        return pa.Array.from_buffers(pa.string(), len(chosen), [None, pa.py_buffer(ends.astype(np.int32)),
                                                                pa.py_buffer(self.data[places])])


def scan_words(texts: list[bytes], separators: np.ndarray) -> Words:
    """All words of ``texts``: the longest runs of bytes outside ``separators``, which holds the line feed."""
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    found, begin = [], 0
    while begin < len(data):
        end = min(begin + WINDOW, len(data))
        gaps = separators[data[begin:end]]
        while not gaps[-1]:  # a word goes on: take in its end
            more = separators[data[end:end + WINDOW]]
            end += int(more.argmax()) + 1 if more.any() else len(more)
            gaps = separators[data[begin:end]]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], gaps])))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            sizes = ends - starts
            firsts = np.cumsum(sizes) - sizes
            inside = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
            powers = np.cumprod(np.full(sizes.max(), FACTOR, np.uint64))
            values = BYTE_CODES[data[begin:end][~gaps]] * powers[inside]
            found.append((starts + begin, ends + begin, mixed(np.add.reduceat(values, firsts))))
        begin = end
    if not found:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), none)
    starts, ends, codes = map(np.concatenate, zip(*found))
    return Words(data, starts, ends, codes,
                 np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, side="right"))


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[bytes]]]:
    """The column ``text`` in runs of rows that hold about `CHUNK` bytes; null texts are empty."""
    column = batch["text"]
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    first, weight = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if weight and weight + size > CHUNK:
            yield slice(first, row), utf8_texts(column.slice(first, row - first))
            first, weight = row, 0
        weight += size
    yield slice(first, len(sizes)), utf8_texts(column.slice(first))
