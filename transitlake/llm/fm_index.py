"""A compressed full-text index over words: Burrows-Wheeler transform in a wavelet matrix.

Backward search finds how often a run of words occurs, one word at a time from its end,
and many searches advance together. The index sorts by the first words of each suffix
only, which is all that runs up to ``depth`` words need.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Index of ``text``, word numbers from 1 with 0 between passages."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        n = len(text)
        rank, reach = text.astype(np.int64), 1
        while reach < depth:  # rank by the first `reach` words, doubled each time
            ahead = np.zeros(n, np.int64)
            ahead[: max(n - reach, 0)] = rank[reach:]
            _, rank = np.unique(rank * (ahead.max(initial=0) + 1) + ahead, return_inverse=True)
            reach *= 2
        before = text[np.argsort(rank, kind="stable") - 1]
        words = int(text.max(initial=0)) + 1
        self.levels = range(max(1, int(words).bit_length()) - 1, -1, -1)
        self.bits, self.ones, self.zeros = [], [], []
        for level in self.levels:
            bit = (before >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(64 - n % 64, bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]))
            self.zeros.append(n - int(bit.sum()))
            before = np.concatenate([before[~bit], before[bit]])
        every = np.arange(words)
        count = np.bincount(text, minlength=words)
        self.base = np.cumsum(count) - count - self._down(every, np.zeros(words, np.int64))

    def _down(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` lands after each level has sent it along the bits of ``word``."""
        for level, bits, ones, zeros in zip(self.levels, self.bits, self.ones, self.zeros, strict=True):
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            one = ones[block] + np.bitwise_count(bits[block] & below)
            at = np.where(word >> level & 1, zeros + one, at - one)
        return at

    def repeated(self, start: np.ndarray, length: int) -> np.ndarray:
        """Whether the run of ``length`` words at each place of the text occurs at another place too."""
        lane = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.text), np.int64)
        for k in range(length - 1, -1, -1):
            word = self.text[start[lane] + k]
            low, high = (self.base[word] + self._down(word, x) for x in (low, high))
            some = high - low > 1  # the run itself is one
            lane, low, high = lane[some], low[some], high[some]
        out = np.zeros(len(start), bool)
        out[lane] = True
        return out
