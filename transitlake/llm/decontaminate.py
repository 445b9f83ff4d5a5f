"""Benchmark items inside training documents, also edited or paraphrased ones.

Seeds are the runs of four words that a document shares with an item and that few other
items have. How frequent a run is in the documents doesn't matter: many copies of an item
make its own runs frequent. A phrase that many items share is no seed, unless such phrases
make so much of an item that they alone may count as a leak of it. So every unchanged half
of an item has a seed.

A passage around a seed that has too few of the item's words to count as a leak is passed
over. The others are aligned with the item, word by word, by the Smith-Waterman method. The
alignment's score, as a share of a perfect copy's, says how much of the item the passage holds.

Words are compared without case and ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import gram_starts, grams, pieces, read_words
from transitlake.session import stored

GRAM = 4
#: Share of a perfect copy's score from which an item counts as leaked.
LEAKED = 0.5
#: A run of words is rare if at most so many different items have it.
RARE = 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Benchmark words held in one task. A larger benchmark is read in several passes.
PASS_WORDS = 2_000_000
_FILTER_BITS = 22
#: Pairs of seed and item that are looked at together, unless one seed alone has more.
_SEEDS = 1 << 20


class Items(NamedTuple):
    """Part of a benchmark: item k has words code[first[k]: first[k + 1]]."""

    item_id: np.ndarray
    first: np.ndarray
    code: np.ndarray
    #: Sorted runs of ``GRAM`` words that are seeds, with the item and the place in it of each.
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def sieve(self) -> np.ndarray:
        """Which leading bits the runs have, to pass over most of a document quickly."""
        out = np.zeros(1 << _FILTER_BITS, bool)
        out[self.gram >> np.uint64(64 - _FILTER_BITS)] = True
        return out


def _seeds(first: np.ndarray, start: np.ndarray, item: np.ndarray, gram: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which runs of words are seeds; items with the same number in ``text`` are equal and count once."""
    kind, number = np.unique(gram, return_inverse=True)
    pair = np.unique(np.column_stack([number, text[item]]), axis=0)
    common = np.bincount(pair[:, 0], minlength=len(kind))[number] > RARE
    edge = np.bincount(start[common], minlength=first[-1] + 1) - np.bincount(start[common] + GRAM, minlength=first[-1] + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:-1] > 0)])[first]
    return ~common | (np.diff(covered) >= LEAKED * np.diff(first))[item]


def _items(item_id: list, texts: list[str]) -> Items:
    words = read_words(pa.array(texts, pa.string()), fold=True)
    start, bound = gram_starts(words.first, GRAM)
    item = np.repeat(np.arange(len(texts)), np.diff(bound))
    gram = grams(words.code, GRAM)[start] if len(start) else np.zeros(0, np.uint64)
    if len(start):
        seed = _seeds(words.first, start, item, gram, np.unique(texts, return_inverse=True)[1])
        start, item, gram = start[seed], item[seed], gram[seed]
    order = np.argsort(gram, kind="stable")
    return Items(np.array(item_id, np.int64), words.first, words.code, gram[order], item[order], (start - words.first[item])[order])


def _document_runs(texts: pa.Array, items: Items, sieve: np.ndarray):
    """Words of the texts, and text and place of the runs that some item has, with their codes."""
    words = read_words(texts, fold=True)
    start, bound = gram_starts(words.first, GRAM)
    if not len(start) or not len(items.gram):
        return words, np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    gram = grams(words.code, GRAM)[start]
    likely = np.flatnonzero(sieve[gram >> np.uint64(64 - _FILTER_BITS)])
    at = np.minimum(np.searchsorted(items.gram, gram[likely]), len(items.gram) - 1)
    likely = likely[items.gram[at] == gram[likely]]
    return words, np.searchsorted(bound, likely, "right") - 1, start[likely], gram[likely]


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``passages``; 0 is padding.

    A row of the usual table at a time, for all pairs at once: gaps along the passage
    are a running maximum, since each further word costs the same.
    """
    n, width = passages.shape
    slope = -GAP * np.arange(1, width + 1)
    above, best = np.zeros((n, width + 1), np.int32), np.zeros(n, np.int32)
    for k in range(items.shape[1]):
        word = items[:, k: k + 1]
        step = np.where((passages == word) & (word != 0), MATCH, MISMATCH)
        row = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + GAP), 0)
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        above[:, 1:] = row
        best = np.maximum(best, row.max(axis=1))
    return best


def _rows(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The stretches of ``code`` as rows, 0 behind them."""
    index = start[:, None] + np.arange(int((end - start).max()))
    return np.where(index < end[:, None], code[np.minimum(index, len(code) - 1)], np.uint64(0))


def _most_shared(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """At least as many words of each row of ``items`` as stand in the same row of ``passages``; 0 is padding.

    Only the last bits of the words are compared, so it may be more but never less.
    """
    bits, row = np.uint64((1 << 12) - 1), np.arange(len(items))[:, None]
    held = np.zeros((len(items), 1 << 12), bool)
    held[row, passages & bits] = True
    return (held[row, items & bits] & (items != 0)).sum(axis=1)


def _seeded(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each seed's number with each place from low to high of it, about ``_SEEDS`` pairs at a time."""
    total = np.cumsum(high - low)
    at = 0
    while at < len(low):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _SEEDS, "right")))
        times = (high - low)[at:to]
        yield np.repeat(np.arange(at, to), times), np.arange(times.sum()) + np.repeat(low[at:to] - (np.cumsum(times) - times), times)
        at = to


def _leaks(texts: pa.Array, items: Items, sieve: np.ndarray) -> list[list[dict]]:
    out: list[dict[int, float]] = [{} for _ in range(len(texts))]
    words, text, place, gram = _document_runs(texts, items, sieve)
    length = np.diff(items.first)
    for each, hit in _seeded(*(np.searchsorted(items.gram, gram, side) for side in ("left", "right"))):
        # Seeds of one copy lie on nearly one diagonal; each stretch of diagonals is aligned once.
        item = items.item[hit]
        stretch = (place[each] - items.place[hit]) // np.maximum(length[item] // 4, 1)
        pairs = np.unique(np.column_stack([text[each], item, stretch]), axis=0)
        pairs = pairs[np.argsort(length[pairs[:, 1]], kind="stable")]
        for part in np.array_split(pairs, max(1, len(pairs) // 500)):
            t, k, size = part[:, 0], part[:, 1], length[part[:, 1]]
            origin = part[:, 2] * np.maximum(size // 4, 1)
            start = np.maximum(origin - size // 4, words.first[t])
            end = np.minimum(origin + size + size // 2 + 1, words.first[t + 1])
            item_words, passage = _rows(items.code, items.first[k], items.first[k + 1]), _rows(words.code, start, end)
            enough = _most_shared(item_words, passage) >= LEAKED * size
            best = align(item_words[enough], passage[enough])
            for a, b, share in zip(t[enough], items.item_id[k[enough]], best / (MATCH * size[enough]), strict=True):
                if share >= LEAKED:
                    out[a][int(b)] = max(float(share), out[a].get(int(b), 0.0))
    return [[{"item_id": b, "score": share} for b, share in sorted(found.items())] for found in out]


def benchmark_parts(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in parts of about ``PASS_WORDS`` words each, usually one."""
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n // 5
    parts = size // PASS_WORDS + 1
    return [known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) for k in range(parts)]


def leaked_items(part: DataFrame) -> F.Column:
    """Array of (item_id, score) for a document's text: the items of this part of a benchmark that it holds.

    Null and empty texts hold none. Items of fewer than four words are never found.
    """
    rows = sorted(map(tuple, part.collect()))
    items = _items([k for k, _ in rows], [t for _, t in rows])
    sieve = items.sieve()
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<item_id:bigint,score:double>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([found for piece in pieces(texts) for found in _leaks(piece, items, sieve)], kind)

    return search(F.col("text"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for each document and benchmark item that it holds."""
    docs = docs.select("doc_id", "text")
    found = [docs.select("doc_id", F.explode(leaked_items(part)).alias("leak")).select("doc_id", "leak.*")
             for part in benchmark_parts(benchmark)]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for k, part in enumerate(benchmark_parts(benchmark)):
        docs = (stored(docs) if k else docs).where(F.size(leaked_items(part)) == 0)
    return docs
