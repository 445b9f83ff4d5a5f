"""Vectors as short codes: the nearest entry of a codebook for each part of a vector.

Everything is counted in whole numbers, so the result is the same however the rows are
spread. Each round assigns all parts to their nearest entries and moves the entries to
the mean of their parts. Most distances are never computed (the LAESA method): a few
fixed pivots are measured against every part once. The difference between a pivot's
distance to a part and to an entry is a lower bound of the distance between these two,
so entries are tried in order of their bounds until the next bound is too large.

Only codebooks and their sums, of a fixed size, pass through the calling process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
PIVOTS = 8
#: Parts that are compared with a codebook together, and entries that are tried at once.
_BLOCK, _WAVE = 256, 32
#: More than the rounding error of a difference of two distances.
_SLACK = 1e-5


def whole_numbers(x: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """``floor(SCALE * x)`` for each row of ``x``, as rows of parts; zeros fill up the last part.

    Numbers so large that a vector's squared error could pass 64 bits count as the
    largest ones that can't; with 64 components these are beyond 185,000.
    """
    largest = np.floor(np.sqrt(2.0 ** 61 / x.shape[1]))
    whole = np.clip(np.floor(x.astype(np.float64) * SCALE), -largest, largest).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def pick_pivots(entries: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` entries that lie far from each other; each next one is the farthest from all before it."""
    chosen = [0]
    away = distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` to each row of ``y``."""
    return np.sqrt(np.stack([((x - row) ** 2).sum(axis=1) for row in y], axis=1).astype(np.float64))


def nearest(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each row of ``x``, the lowest of equally near ones, and its squared distance."""
    best, chosen = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
    between = distances(pivots, entries)
    largest = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * x.shape[1] * int(largest) ** 2 < 2 ** 31:  # 32 bits hold every distance, and are faster
        x, entries = x.astype(np.int32), entries.astype(np.int32)
    for at in range(0, len(x), _BLOCK):
        bound = np.zeros((len(x[at: at + _BLOCK]), len(entries)))
        for pivot in range(len(pivots)):
            np.maximum(bound, np.abs(to_pivots[at: at + _BLOCK, pivot, None] - between[pivot]), out=bound)
        order = bound.argsort(axis=1)
        least = np.square(np.maximum(np.take_along_axis(bound, order[:, ::_WAVE], axis=1) - _SLACK, 0))
        row = np.arange(len(bound))
        for wave in range(least.shape[1]):
            row = row[least[row, wave] <= best[at + row]]
            entry = order[row, wave * _WAVE: (wave + 1) * _WAVE]
            away = x[at + row, None] - entries[entry]
            exact = np.einsum("ijk,ijk->ij", away, away)
            shortest = exact.min(axis=1)
            first = np.where(exact == shortest[:, None], entry, len(entries)).min(axis=1)
            nearer = (shortest < best[at + row]) | ((shortest == best[at + row]) & (first < chosen[at + row]))
            best[at + row[nearer]], chosen[at + row[nearer]] = shortest[nearer], first[nearer]
    return chosen, best


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)
    return values.astype(np.int64) if values.dtype == np.int32 else values


def _first_codebooks(rows: DataFrame) -> np.ndarray:
    """The parts of the first vectors, by part, entry and place in the part."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()["embedding"]
    return whole_numbers(_matrix(first.combine_chunks(), -1)).transpose(1, 0, 2)


def _moved(parts: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts it is nearest to, rounded down."""
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            x, to_pivots = _matrix(batch.column("parts"), PARTS, width), _matrix(batch.column("to_pivots"), PARTS, pivots.shape[1])
            for k in range(PARTS):
                entry, _ = nearest(x[:, k], to_pivots[:, k], codebooks[k], pivots[k])
                order = np.argsort(entry, kind="stable")
                used, start = np.unique(entry[order], return_index=True)
                total[k, used] += np.add.reduceat(x[order, k], start)
                n[k] += np.bincount(entry, minlength=len(n[k]))
        k, entry = np.nonzero(n)
        sums = pa.FixedSizeListArray.from_arrays(pa.array(total[k, entry].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(entry), pa.array(n[k, entry]), sums], ["part", "entry", "n", "total"])

    sums = (parts.mapInArrow(add_up, "part long, entry long, n long, total array<long>").groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")).toArrow())
    codebooks = codebooks.copy()
    if len(sums):
        mean = _matrix(sums["total"].combine_chunks(), width) // sums["n"].to_numpy()[:, None]
        codebooks[sums["part"].to_numpy(), sums["entry"].to_numpy()] = mean
    return codebooks


def encode_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for each usable row of (vec_id, embedding, label), and the codebooks.

    Vectors that are null or empty or hold a null or non-finite number are left out, and
    so are those of another width than the first one's, by vec_id. The codebooks start
    with the parts of the first ``ENTRIES`` vectors, all of them if there are fewer.
    ``code`` has one byte for each part, ``error`` is the squared distance between the
    vector and what its code stands for, in units of 1 / ``SCALE``. Rows without vec_id
    come last, repeated rows count as often as they are there.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
            .where((F.size("embedding") > 0) & F.forall("embedding", number)))
    first = rows.select(F.min(F.struct(F.col("id").isNull(), "id", F.size("embedding").alias("width")))["width"]).first()[0]
    rows = rows.where(F.size("embedding") == F.lit(first or 0))
    codebooks = _first_codebooks(rows) if first else np.zeros((PARTS, 0, 1), np.int64)
    width = codebooks.shape[2]
    pivots = np.stack([pick_pivots(book) for book in codebooks]) if first else codebooks

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(_matrix(batch.column("embedding"), first))
            away = np.stack([distances(x[:, k], pivots[k]) for k in range(PARTS)], axis=1)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), v[0].size).cast(pa.list_(pa.from_numpy_dtype(v.dtype)))
                       for v in (x.astype(np.int32), away)] if len(x) else [pa.array([], pa.list_(pa.int32())), pa.array([], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *columns], ["id", "label", "parts", "to_pivots"])

    label = vectors.schema["label"].dataType.simpleString()
    parts = stored(rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, label {label}, parts array<int>, to_pivots array<double>"))
    for _ in range(rounds if first else 0):
        codebooks = _moved(parts, codebooks, pivots)

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def assign(x: pa.Array, to_pivots: pa.Array) -> pa.Array:
        x, to_pivots = _matrix(x, PARTS, width), _matrix(to_pivots, PARTS, pivots.shape[1])
        found = [nearest(x[:, k], to_pivots[:, k], codebooks[k], pivots[k]) for k in range(PARTS)]
        code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in code], pa.binary()), pa.array(sum(e for _, e in found))],
                                          ["code", "error"])

    coded = parts.select(F.col("id").alias("vec_id"), "label", assign("parts", "to_pivots").alias("found"))
    return coded.select("vec_id", "label", "found.*"), codebooks


def codebook_checksum(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and place, joined with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def decode_vectors(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that rows of codes stand for, at the middle of each number's step."""
    return (np.concatenate([codebooks[k, codes[:, k]] for k in range(len(codebooks))], axis=1) + 0.5) / SCALE


def label_errors(coded: DataFrame) -> DataFrame:
    """The coded vectors with label_error, the summed error of all vectors with the same label; null is a label too."""
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
