"""Words and word sequences of Arrow text columns as 64-bit codes.

The operators that compare texts by their words all start here. A batch of texts
is read straight from its Arrow buffers and cut into words with array operations,
so no Python object is made per word. Two words share a code only if they are
equal, up to a chance of 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
#: Space, tab, line feed, vertical tab, form feed and carriage return.
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: For folded words every ASCII byte but letters and digits separates.
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_MASK = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of consecutive texts: text i has words first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(size, dtype=np.int64), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def pieces(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The same texts in arrays of about ``limit`` bytes, so that work memory stays small."""
    for block in blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", limit):
        yield block.column(0)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts with eight zero bytes behind them, and each text's offset; null is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.concatenate([held, np.zeros(8, np.uint8)]), at - at[0]


def read_words(texts: pa.Array, fold: bool = False) -> Words:
    """Words of each text.

    Without ``fold`` a word is a run of anything but ASCII white space, unchanged.
    With it, case and ASCII punctuation are ignored, so an edited copy that only
    changes those keeps its words.
    """
    if fold:
        texts = pc.utf8_lower(pc.fill_null(texts, ""))
    data, at = buffers(texts)
    inside = np.concatenate([~(_BREAK if fold else _SPACE)[data[:-8]], [False]])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = at[:-1][at[:-1] < at[1:]]  # a text's first byte starts a word whatever stands before it
    begins[edge] = inside[edge]
    ends[edge[edge > 0] - 1] = inside[edge[edge > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, at), start, end, _codes(data, start, end))


def _codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Eight bytes at a time; words that end drop out."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    length = end - start
    code = mix(length.astype(np.uint64) * _STEP ^ (eight[start] & _MASK[np.minimum(length, 8)]))
    rest = np.flatnonzero(length > 8)
    at = 8
    while len(rest):
        left = length[rest] - at
        code[rest] = mix(code[rest] * _STEP ^ (eight[start[rest] + at] & _MASK[np.minimum(left, 8)]))
        rest, at = rest[left > 8], at + 8
    return code


def code_points(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each folded word, counted in code points from its text's start.

    Folding goes letter by letter, so it may change a text's bytes but not these numbers.
    """
    data, at = buffers(pc.utf8_lower(pc.fill_null(texts, "")))
    point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    origin = point[at[:-1]][words.owner()]
    return point[words.start] - origin, point[words.end] - origin


def grams(code: np.ndarray, n: int) -> np.ndarray:
    """A code for each run of ``n`` neighbouring words; the caller leaves out those that span two texts."""
    if len(code) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(code) - n + 1, np.uint64)
    for i in range(n):
        out = out * _STEP + code[i: len(code) - n + 1 + i]
    return mix(out)


def gram_starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``n`` words inside one text start, and the bounds of each text's runs among them."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    bound = np.concatenate([[0], np.cumsum(count)])
    return np.repeat(first[:-1] - bound[:-1], count) + np.arange(bound[-1]), bound
