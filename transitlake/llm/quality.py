"""Text quality by a regularised quadratic discriminant.

Each text becomes a few statistics, transformed to be roughly normal. Both classes get
a mean and a covariance, which is shrunk towards its diagonal. A text's score comes from
the difference of the two log densities, each a Mahalanobis distance through a Cholesky
factor that is computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.samples import class_sizes, labelled_sample
from transitlake.llm.words import buffers, gram_starts, grams, pieces, read_words

SHRINKAGE = 0.1
#: Labelled documents of each class that are read to fit the model.
FIT_ROWS = 20_000
#: Byte classes whose shares are statistics.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:?", b"!", b"0123456789", b"#$%&*+/<=>@\\^_`{|}~[]", b"\n", b"'\"()-", bytes(range(128, 256))]
_CLASS = np.array([[b in g for g in _GROUPS] for b in range(256)], np.float64)


class Discriminant(NamedTuple):
    """Of class 0 and 1: mean, inverse Cholesky factor and log density at the mean plus log prior."""

    mean: np.ndarray
    whiten: np.ndarray
    top: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1."""
        density = [t - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, t in zip(*self, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def _share(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of true flags in each text's stretch, 0 for an empty one."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)


def _novel(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each code is the first of its kind in its text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((code, owner))
    new = np.ones(len(code), bool)
    new[order[1:]] = (code[order[1:]] != code[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    return new


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; null and empty texts get the same finite row."""
    data, at = buffers(texts)
    words = read_words(texts)
    n, size = np.diff(words.first), np.diff(at)
    owner = np.repeat(np.arange(len(n)), size)
    histogram = np.bincount(owner * 256 + data[:-8], minlength=len(n) * 256).reshape(-1, 256)
    byte_share = histogram / np.maximum(size, 1)[:, None]
    entropy = -(byte_share * np.log2(np.maximum(byte_share, 1e-12))).sum(axis=1)
    again = np.zeros(len(words.code), bool)
    again[1:] = words.code[1:] == words.code[:-1]
    start, bound = gram_starts(words.first, 3)
    threes = _novel(grams(words.code, 3)[start], bound) if len(start) else np.zeros(0, bool)
    length = (words.end - words.start).astype(np.float64)
    total = np.concatenate([[0], np.cumsum(length)])
    mean = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(n, 1)
    return np.column_stack([
        np.sqrt(byte_share @ _CLASS), entropy, np.log1p(n), np.log1p(mean), np.sqrt(_share(again, words.first)),
        np.sqrt(_share(~_novel(words.code, words.first), words.first)) / np.log(n + 3), np.sqrt(_share(~threes, bound)),
    ])


def _statistics(texts: pa.Array) -> np.ndarray:
    return np.concatenate([statistics(p) for p in pieces(texts)] or [np.zeros((0, len(_GROUPS) + 6))])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on up to ``FIT_ROWS`` labelled documents of each class; how likely a class is comes from all of them.

    Counts, sums and products of the statistics are added up on the executors, so a few
    hundred numbers reach the driver. A class without documents is as likely as its prior says.
    """
    def sums(batches):
        for batch in batches:
            x, y = _statistics(batch.column("text")), batch.column("label").to_numpy()
            for c in (0, 1):
                z = np.column_stack([np.ones((y == c).sum()), x[y == c]])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(z.shape[1] ** 2, c)), pa.array(np.arange(z.shape[1] ** 2)), pa.array((z.T @ z).ravel())], ["label", "cell", "value"])

    rows = (labelled_sample(docs, labels, label, FIT_ROWS).mapInArrow(sums, "label long, cell long, value double")
            .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect())
    d = len(_GROUPS) + 7
    moments = np.zeros((2, d * d))
    for r in rows:
        moments[r.label, r.cell] = r.value
    moments = moments.reshape(2, d, d)
    count = moments[:, 0, 0]
    both = moments.sum(axis=0)
    mean, whiten, top = [], [], []
    for m, k in zip(moments, count, strict=True):
        m, k = (m, k) if k else (both, both[0, 0])  # nothing known of this class
        mu = m[0, 1:] / max(k, 1)
        cov = m[1:, 1:] / max(k, 1) - np.outer(mu, mu)
        spread = np.maximum(np.diag(cov), 0) + 1e-4
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * spread + 1e-4)
        factor = np.linalg.cholesky(cov)
        mean.append(mu)
        whiten.append(np.linalg.inv(factor))
        top.append(-np.log(np.diag(factor)).sum())
    size = np.array(class_sizes(docs, labels, label))
    prior = np.log((size + 1) / (size.sum() + 2))
    return Discriminant(np.array(mean), np.array(whiten), np.array(top) + prior)


def quality(model: Discriminant, text: str = "text") -> F.Column:
    """Chance that the text is good, between 0 and 1, for any text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_statistics(texts)))

    return score(F.col(text))
