"""Links between similar items, found tile by tile, and the classes they make.

A tile holds the items of one or two blocks and finds all links between them. It hands
on one number and at most one edge per item, however many links there are: the edges
join what is connected inside the tile, so all tiles together connect what is connected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.components import star_labels
from transitlake.session import stored

TILE_RESULT = "node long, links long, joined long"


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    up = parent[nodes]
    while (up != parent[up]).any():
        up = parent[up]
    return up


def tile_links(node: np.ndarray, copies: np.ndarray, block: np.ndarray,
               similar: Callable[[np.ndarray, np.ndarray], np.ndarray], rows: int = 128) -> pa.RecordBatch:
    """Number of linked items, copies counted, and a node joined with, for each item with links.

    With two values in ``block`` only pairs from both are compared, else all pairs.
    ``similar(a, b)`` says which items at places ``a`` are linked with which at ``b``, as a
    matrix; it sees ``rows`` of them at a time.
    """
    a, b = (np.flatnonzero(block == v) for v in (block.min(), block.max()))
    one = block.min() == block.max()
    links, parent = np.zeros(len(node), np.int64), np.arange(len(node))
    for at in range(0, len(a), rows):
        part = a[at: at + rows]
        found = similar(part, b)
        if one:
            found[np.arange(len(part)), at + np.arange(len(part))] = False
        else:
            links[b] += copies[part] @ found
        links[part] += found @ copies[b]
        for k in np.flatnonzero(found.any(axis=1)):
            roots = _roots(parent, np.append(b[found[k]], part[k]))
            parent[roots] = roots.min()
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(links[some]), pa.array(node[_roots(parent, some)] if len(some) else node[some])],
                                      ["node", "links", "joined"])


def classes(members: DataFrame, tiles: DataFrame) -> DataFrame:
    """(id, n_links, component_id, kept) for ``members`` (id, node); equal items share a node.

    ``tiles`` is what ``tile_links`` found. n_links counts the other members linked with
    one, component_id is the smallest id that links lead to, and kept marks the member
    that bears it. A member without a node is alone.
    """
    tiles = stored(tiles)
    labels = star_labels(tiles.select(F.col("node").alias("u"), F.col("joined").alias("v")))
    nodes = (members.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
             .join(tiles.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    least = nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least, "label").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return (members.join(nodes, "node", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
