"""Language of a text from averaged subword embeddings.

Each run of three or four bytes of the lower-cased text is hashed to an embedding; a
text is the mean of its embeddings, and a linear softmax gives the language. Embeddings
and softmax are trained together by stochastic gradient descent. As everything after
the mean is linear, the trained model is one table with a row of scores per bucket.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.samples import balanced_sample
from transitlake.llm.words import buffers, pieces

BUCKETS = 1 << 15
WIDTH = 16
#: Documents of each language that are read to fit the model.
FIT_ROWS = 1_500
#: Share of right answers that the rejection threshold lets through.
KEEP = 0.995
UNKNOWN = "und"
#: ASCII bytes that are no letters all read as a space.
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each subword and the bounds of each text's; runs that leave their text are in bucket 0."""
    data, at = buffers(pc.utf8_lower(pc.fill_null(texts, "")))
    b = _LETTER[data].astype(np.uint32)
    three = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16
    out = np.empty((at[-1], 2), np.int64)
    for k, code in enumerate((three, three | b[3:] << 24)):
        out[:, k] = 1 + (code[: at[-1]] * np.uint32(2654435761 + 2 * k) >> np.uint32(8)) % (BUCKETS - 1)
    for back in (1, 2, 3):
        late = at[1:] - back
        out[late[late >= at[:-1]], 0 if back < 3 else 1] = 0
        out[late[late >= at[:-1]], 1] = 0
    return out.ravel(), 2 * at


def _logits(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean of each text's rows of the table, for whole texts."""
    out = []
    for piece in pieces(texts):
        index, at = subwords(piece)
        logits = np.tile(model.bias, (len(piece), 1))
        full = np.flatnonzero(np.diff(at))
        if len(full):
            sums = np.add.reduceat(model.table[index], at[full], axis=0, dtype=np.float64)
            known = np.add.reduceat(index > 0, at[full], dtype=np.int64)
            logits[full] += sums / np.maximum(known, 1)[:, None]
        out.append(logits)
    return np.concatenate(out or [np.zeros((0, len(model.bias)))])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, epochs: int = 6, rate: float = 1.0, seed: int = 1) -> LanguageModel:
    """Fit on ``FIT_ROWS`` documents of each language in (doc_id, text, lang).

    The driver gets each of those documents as subword counts, at most ``BUCKETS`` of
    them however long the text. Every fifth one only calibrates: it sets the
    temperature of the scores and the threshold below which a text is rejected.
    Without any labelled document every text is of unknown language.
    """
    @F.arrow_udf("struct<bucket:array<int>,times:array<int>>")
    def counts(texts: pa.Array) -> pa.Array:
        rows = []
        for piece in pieces(texts):
            index, at = subwords(piece)
            for a, b in zip(at[:-1], at[1:], strict=True):
                bucket, times = np.unique(index[a:b], return_counts=True)
                rows.append({"bucket": bucket[bucket > 0], "times": times[bucket > 0]})
        return pa.array(rows, pa.struct([("bucket", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))]))

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    ids = balanced_sample(known.select("doc_id", "lang"), "doc_id", "lang", FIT_ROWS)
    rows = (known.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .select("doc_id", "lang", counts("text").alias("c")).select("doc_id", "lang", "c.*")
            .toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")]))
    # Not a filter in Spark, which would count the subwords of all documents before the join.
    rows = rows.filter(pc.greater(pc.list_value_length(rows["bucket"]), 0))
    langs = rows["lang"].to_pylist()
    languages = sorted(set(langs)) or [UNKNOWN]
    wanted = np.array([languages.index(name) for name in langs], int)
    bucket, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("bucket", "times"))
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["bucket"]).to_numpy())]).astype(int)
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out = np.zeros((WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    train = np.flatnonzero(np.arange(len(rows)) % 5 != 4)

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), BUCKETS), np.float32)
        for i, k in enumerate(chosen):
            own = slice(at[k], at[k + 1])
            x[i, bucket[own]] = times[own] / times[own].sum()
        return x

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(rng.permutation(train), max(1, len(train) // 64)) if len(train) else []:
            x = dense(chosen)
            mean = x @ embedding
            wrong = _softmax(mean @ out + bias)
            wrong[np.arange(len(chosen)), wanted[chosen]] -= 1
            wrong /= len(chosen)
            change = x.T @ (wrong @ out.T)
            out -= step * 10 * mean.T @ wrong
            bias -= step * 0.1 * wrong.sum(axis=0)
            embedding -= step * 200 * change
    embedding[0] = 0
    model = LanguageModel(languages, (embedding @ out).astype(np.float32), bias.astype(np.float64), 1.0, 0.0)
    held = np.setdiff1d(np.arange(len(rows)), train)
    if not len(held):
        return model
    logits = np.concatenate([dense(held[i: i + 64]) @ model.table + model.bias for i in range(0, len(held), 64)])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), wanted[held]] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 5, 30), key=loss)
    p = _softmax(logits / temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == wanted[held]]
    return model._replace(temperature=float(temperature), threshold=float(np.quantile(right, 1 - KEEP)) if len(right) else 0.0)


def language(model: LanguageModel, text: str = "text") -> F.Column:
    """Struct of lang_pred, score and rejected for any text.

    Text that is null or has no letter is of unknown language with score 0. Any other
    gets the likeliest learned language; ``rejected`` says that the score is below the
    calibrated threshold, as for languages the model has never seen.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        p = _softmax(_logits(model, texts) / model.temperature)
        best, score = p.argmax(axis=1), p.max(axis=1)
        letters = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
        names = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
        score = np.where(letters, score, 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(score < model.threshold)], fields=list(kind))

    return predict(F.col(text))
