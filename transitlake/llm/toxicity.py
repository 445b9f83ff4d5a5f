"""Toxic spans by a linear-chain conditional random field.

Every word is in one of two states, clean or toxic. Hashed features of the word and its
stems say how likely each state is, transitions tie neighbours together, and the
forward-backward pass gives each word's chance of being toxic given its whole chain.
The chances add up to a document's score, and words above one half are its toxic spans.

Only whole documents carry labels, so the words to learn from are labelled first: a
word of a toxic document is toxic if it, or a stem of it, is found in toxic documents
far more often than in clean ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.samples import class_sizes, labelled_sample
from transitlake.llm.words import buffers, code_points, mix, pieces, read_words

BITS = 20
#: Labelled documents of each class that are read to fit the model.
FIT_ROWS = 3_000
#: Longer documents are scored, but not learned from, so that the sample has a few hundred MB at most.
FIT_CHARS = 100_000
#: Words in a chain. Longer texts are several chains, which are all read.
CHAIN = 128
#: Stems of so many bytes are features, if the word is longer.
STEMS = (4, 5, 6, 7)


class Field(NamedTuple):
    weight: np.ndarray
    #: transition[i, j]: factor for going from state i to state j.
    transition: np.ndarray
    #: Weights of a document's summary.
    document: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, and the bounds of each text's words."""
    folded = pc.utf8_lower(pc.fill_null(texts, ""))
    words = read_words(folded, fold=True)
    data, _ = buffers(folded)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[words.start]
    length = words.end - words.start
    out = np.empty((len(words.code), 1 + len(STEMS)), np.int32)
    out[:, 0] = words.code >> np.uint64(64 - BITS)
    for k, stem in enumerate(STEMS, 1):
        code = mix((eight & np.uint64((1 << 8 * stem) - 1)) + np.uint64(stem)) >> np.uint64(64 - BITS)
        out[:, k] = np.where(length > stem, code, 0)  # bucket 0 has no weight
    return out, words.first


def _chains(first: np.ndarray) -> np.ndarray:
    """Word numbers in rows of ``CHAIN``, no row over two texts; -1 fills up."""
    n = np.diff(first)
    rows = -(-n // CHAIN)
    start = np.repeat(first[:-1], rows) + CHAIN * (np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows))
    index = start[:, None] + np.arange(CHAIN)
    return np.where(index < np.repeat(first[1:], rows)[:, None], index, -1)


def _marginals(emission: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of the toxic state, and the forward and backward odds, for chains in rows.

    With two states it is enough to carry odds: each pass keeps one number per word.
    """
    e = np.exp(np.clip(emission, -30, 30))
    ahead, back = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] * t[0, 1] / t[0, 0]
    for k in range(1, e.shape[1]):
        a = ahead[:, k - 1]
        ahead[:, k] = e[:, k] * (t[0, 1] + a * t[1, 1]) / (t[0, 0] + a * t[1, 0])
    for k in range(e.shape[1] - 2, -1, -1):
        b = e[:, k + 1] * back[:, k + 1]
        back[:, k] = (t[1, 0] + t[1, 1] * b) / (t[0, 0] + t[0, 1] * b)
    odds = ahead * back
    return odds / (1 + odds), ahead, back


def word_chances(field: Field, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and the bounds of each text's words."""
    index, first = features(texts)
    emission = field.weight[index].sum(axis=1)
    place = _chains(first)
    p, _, _ = _marginals(np.where(place >= 0, emission[place] if len(emission) else 0.0, -30), field.transition)
    return p[place >= 0], first


def _summary(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each text: log of the toxic words, where doubtful ones hardly count, log length and a constant."""
    total = np.concatenate([[0], np.cumsum(p.astype(np.float64) ** 2)])
    toxic = np.maximum(total[first[1:]] - total[first[:-1]], 0)
    return np.column_stack([np.log(toxic + 1e-3), np.log1p(np.diff(first)), np.ones(len(toxic))])


def _document_score(field: Field, summary: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(summary @ field.document, -30, 30)))


def _mark_words(index: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each word of a toxic document is toxic, by what its features occur in."""
    seen = [np.zeros(1 << BITS), np.zeros(1 << BITS)]
    for k in range(index.shape[1]):
        pair = np.unique(doc * (1 << BITS) + index[:, k])
        for c in (0, 1):
            seen[c] += np.bincount(pair[toxic[pair >> BITS] == c] % (1 << BITS), minlength=1 << BITS)
    n = np.bincount(toxic, minlength=2)
    telling = (seen[1] >= 4) & (seen[1] / max(n[1], 1) > 12 * (seen[0] + 0.5) / max(n[0], 1))
    telling[0] = False
    return telling[index].any(axis=1) & (toxic[doc] == 1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", epochs: int = 30, seed: int = 1) -> Field:
    """Fit on up to ``FIT_ROWS`` labelled documents of each class, of up to ``FIT_CHARS`` characters.

    The field learns from two thirds of them by gradient ascent on the likelihood of
    the word labels; the others set how a document's words make its score. The score
    is then set to how frequent the classes are among all labelled documents. Without
    labels of both classes every text scores one half or less.
    """
    docs = docs.where("text IS NOT NULL")
    rows = sorted(map(tuple, labelled_sample(docs, labels, label, FIT_ROWS).where(F.length("text") <= FIT_CHARS).collect()))
    toxic = np.array([y for _, y in rows], int)
    train = np.arange(len(rows)) % 3 != 2
    weight, log_t = np.zeros(1 << BITS, np.float32), np.log(np.array([[0.98, 0.02], [0.9, 0.1]]))
    if len(set(toxic[train])) < 2:
        return Field(weight, np.exp(log_t), np.array([0.0, 0.0, -1.0]))
    index, first = features(pa.array([t for (t, _), k in zip(rows, train, strict=True) if k], pa.string()))
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    mark = _mark_words(index, doc, toxic[train])
    place = _chains(first)
    y = mark[place] & (place >= 0)
    rng = np.random.default_rng(seed)
    # Chains without a toxic word all say the same; one in four is enough.
    place = place[y.any(axis=1) | (rng.random(len(place)) < 0.25)]
    past, past_t = np.full(1 << BITS, 1e-3, np.float32), np.full((2, 2), 1e-3)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(place), max(1, len(place) // 1000)):
            real = part >= 0
            t = np.exp(log_t)
            emission = np.where(real, weight[index[part]].sum(axis=2), -30)
            p, ahead, back = _marginals(emission, t)
            y = (mark[part] & real).astype(np.float64)
            each = index[part[real]]
            push = np.bincount(each.ravel(), np.repeat((y - p)[real], each.shape[1]), 1 << BITS) - 1e-3 * weight
            push[0] = 0
            past += push ** 2
            weight += (0.5 * push / np.sqrt(past)).astype(np.float32)
            after = np.exp(np.clip(emission[:, 1:], -30, 30)) * back[:, 1:]
            pair = np.stack([np.ones_like(after) * t[0, 0], after * t[0, 1], ahead[:, :-1] * t[1, 0], ahead[:, :-1] * after * t[1, 1]])
            pair = (pair / pair.sum(axis=0))[:, real[:, 1:]].sum(axis=1).reshape(2, 2)
            seen = np.bincount((2 * y[:, :-1] + y[:, 1:])[real[:, 1:]].astype(int), minlength=4).reshape(2, 2)
            past_t += (seen - pair) ** 2
            log_t += 0.1 * (seen - pair) / np.sqrt(past_t)
    field = Field(weight, np.exp(log_t - log_t.max()), np.array([1.0, 0.0, 0.0]))
    held = pa.array([t for (t, _), k in zip(rows, train, strict=True) if not k], pa.string())
    field = _calibrated(field, _summary(*word_chances(field, held)), toxic[~train])
    # The sample holds a larger share of the smaller class: the constant makes up for it.
    taken = np.bincount(toxic, minlength=2) / class_sizes(docs, labels, label)
    return field._replace(document=field.document + [0, 0, np.log(taken[0] / taken[1])])


def _calibrated(field: Field, z: np.ndarray, y: np.ndarray, steps: int = 50) -> Field:
    """Document weights by Newton's method, held near a plain count where there are few documents."""
    prior = beta = field.document
    for _ in range(steps):
        p = _document_score(field._replace(document=beta), z)
        beta = beta - np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(3), z.T @ (p - y) + beta - prior)
    return field._replace(document=beta)


def _spans(texts: pa.Array, p: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """Runs of toxic words as code points, the end not included."""
    if not (p >= 0.5).any():
        return [[] for _ in range(len(texts))]
    start, end = code_points(texts, read_words(texts, fold=True))
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        spans: list[dict] = []
        for k in a + np.flatnonzero(p[a:b] >= 0.5):
            if spans and spans[-1]["word"] == k - 1:
                spans[-1] |= {"end": end[k], "word": k}
            else:
                spans.append({"start": start[k], "end": end[k], "word": k})
        out.append([{"start": s["start"], "end": s["end"]} for s in spans])
    return out


def toxicity(field: Field, text: str = "text") -> F.Column:
    """Struct of score, between 0 and 1, and the toxic spans of any text; null counts as empty."""
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf("struct<score:double,spans:array<struct<start:bigint,end:bigint>>>")
    def read(texts: pa.Array) -> pa.Array:
        scores, spans = [np.zeros(0)], []
        for piece in pieces(texts):
            p, first = word_chances(field, piece)
            scores.append(_document_score(field, _summary(p, first)))
            spans += _spans(piece, p, first)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, kind[1].type)], fields=list(kind))

    return read(F.col(text))
