"""Near-duplicate embeddings by cosine, every vector against every other.

Vectors are compared in tiles of two blocks. A tile's vectors are rounded to 8-bit codes,
and products of codes, which are exact whole numbers, bound every cosine: the error is
at most what each vector's own rounding error allows. Only what may reach the threshold
is computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.links import TILE_RESULT, classes, tile_links
from transitlake.session import stored

THRESHOLD = 0.95
#: Numbers in a block, so that a tile takes a few hundred MB at most whatever the width.
BLOCK_VALUES = 4 << 20
#: Blocks at least, to keep a cluster busy with few vectors.
BLOCKS = 8
#: Partitions that tiles are dealt out to at most.
MOST_PARTITIONS = 50_000
#: Products of so many codes stay below 2**24, where 32-bit floats count exactly.
_EXACT_WIDTH = 1024


def close_pairs(x: np.ndarray, threshold: float = THRESHOLD):
    """A function for ``tile_links`` that tells which rows of ``x`` have a cosine of ``threshold`` or more."""
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    scale = np.abs(x).max(axis=1) / 127
    code = np.rint(x / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(x - code * scale[:, None], axis=1) + 1e-12
    exact = code.astype(np.float32)

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        product = np.zeros((len(a), len(b)), np.float32 if x.shape[1] <= _EXACT_WIDTH else np.float64)
        for k in range(0, x.shape[1], _EXACT_WIDTH):
            product += exact[a, k: k + _EXACT_WIDTH] @ exact[b, k: k + _EXACT_WIDTH].T
        # |x.y - x'.y'| <= |x'||y - y'| + |x - x'||y|, where |x'| <= 1 + |x - x'|
        slack = error[a] + error[b].max() * (1 + error[a])
        least = (threshold - slack) / (scale[a] * np.where(threshold > slack, scale[b].max(), scale[b].min()))
        possible = product >= np.floor(least)[:, None]
        row, column = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        out = np.zeros(possible.shape, bool)
        if len(row):
            out[np.ix_(row, column)] = x[a[row]] @ x[b[column]].T >= threshold
        return out

    return similar


def embedding_classes(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding).

    Rows are linked if the cosine of their vectors is ``threshold`` or more. Vectors
    that are null, empty or zero, or hold a null or non-finite number, and rows without
    vec_id are alone; so are vectors of different width to each other. Rows that
    repeat an id stay rows of their own, equal vectors are compared once.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").alias("id"), F.when(usable, F.xxhash64("embedding")).alias("node"), "embedding")
    distinct = stored(rows.where("node IS NOT NULL").groupBy("node")
                      .agg(F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
                      .withColumn("width", F.size("embedding")))
    sizes = distinct.groupBy("width").agg(F.greatest(F.lit(BLOCKS), F.ceil(F.count(F.lit(1)) * F.col("width") / BLOCK_VALUES)).cast("int").alias("blocks"))
    own = F.pmod("node", "blocks").cast("int")
    tiled = (distinct.join(sizes, "width").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        x = tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).astype(np.float64)
        node, copies, block = (tile[c].to_numpy() for c in ("node", "copies", "block"))
        low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
        if low == high or len(set(block.tolist())) == 2:
            yield tile_links(node, copies, block, close_pairs(x, threshold))

    # Tiles are small in bytes but not in work: with a number given, Spark doesn't merge them into few tasks.
    number_of_tiles = sizes.agg(F.coalesce(F.sum(F.expr("blocks * (blocks + 1L) div 2")), F.lit(1)).alias("n")).first().n
    tiled = tiled.repartition(min(number_of_tiles, MOST_PARTITIONS), "width", "low", "high")
    tiles = tiled.groupBy("width", "low", "high").applyInArrow(compare, TILE_RESULT)
    return classes(rows.select("id", "node"), tiles).withColumnRenamed("id", "vec_id")
