"""Connected pieces of each route's merged network.

Pieces of the merged network are edges between their end points; two pieces
are connected when they share an end point exactly. Components are found
with the alternating large-star / small-star method of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few joins and aggregations over the edge set, the number of rounds grows
with the logarithm of the component size, and no component is ever gathered
in one task. The edge set is checkpointed every round so the lineage stays
short.

Routes' networks are small, but there are many, and each round moves all their edges. So
the parts of a network up to a fixed size are found where its pieces meet in one task, and
only larger networks take the rounds.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import stored, tasks_for

#: Pieces of a network up to which its parts are found in one task.
PIECES_AT_ONCE = 50_000
cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package


def _both_ways(edges: DataFrame, g: list[str]) -> DataFrame:
    return edges.select(*g, "u", "v").unionByName(edges.select(*g, F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, g: list[str]) -> DataFrame:
    both = _both_ways(edges, g)
    m = both.groupBy(*g, "u").agg(F.min("v").alias("_mv"))
    return (both.where(F.col("v") > F.col("u"))
            .join(m, [*g, "u"])
            .select(*g, F.col("v").alias("u"), F.least("u", "_mv").alias("v"))
            .distinct())


def _small_star(edges: DataFrame, g: list[str]) -> DataFrame:
    both = _both_ways(edges, g)
    low = both.where(F.col("v") < F.col("u"))
    m = low.groupBy(*g, "u").agg(F.min("v").alias("_m"))
    spokes = low.join(m, [*g, "u"]).select(*g, F.col("v").alias("u"), F.col("_m").alias("v"))
    centre = m.select(*g, "u", F.col("_m").alias("v"))
    # A node without lower neighbours emits nothing: each of its edges is
    # re-emitted by the higher neighbour at the other end.
    return spokes.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame, g: list[str]) -> DataFrame:
    return edges.select(*g, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node is no plain leaf or centre: it has two centres, or is both a leaf and a centre."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")),
                             F.struct(F.col("v").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))))
    seen = edges.select(ends.alias("e")).groupBy("e.node").agg(F.sum("e.leaf").alias("leaf"), F.max("e.centre").alias("centre"))
    return not seen.where("leaf + centre > 1").isEmpty()


def star_labels(edges: DataFrame) -> DataFrame:
    """(node, label) over edges (u, v) of long ids, label the smallest node of the component.

    The rounds end when the edges are stars around their smallest nodes, each leaf with
    one centre; then another round changes nothing.
    """
    e = stored(_canonical(edges.where(F.col("u") != F.col("v")), []))
    while _unsettled(e):
        e = stored(_canonical(_small_star(_large_star(e, []), []), []))
    both = _both_ways(e, [])
    return both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("label"))


def component_labels(edges: DataFrame, group_key: list[str]) -> DataFrame:
    """(group_key..., node, label): nodes of one component share one label.

    ``edges`` has ``group_key`` plus ``u`` and ``v``, two comparable node ids.
    Every distinct (group, node) first gets a unique long id, so the rounds
    shuffle two longs per edge instead of the group key and node columns; the
    ids are checkpointed at once because they are assigned by partition
    position. A node on no edge but a loop onto itself is its own component.
    """
    g = list(group_key)
    nodes = stored(edges.select(*g, F.col("u").alias("node"))
                   .unionByName(edges.select(*g, F.col("v").alias("node"))).distinct()
                   .withColumn("_id", F.monotonically_increasing_id()))
    src = nodes.select(*g, F.col("node").alias("u"), F.col("_id").alias("_a"))
    dst = nodes.select(*g, F.col("node").alias("v"), F.col("_id").alias("_b"))
    e = (edges.join(src, [*g, "u"]).join(dst, [*g, "v"])
         .where(F.col("_a") != F.col("_b"))
         .select(F.col("_a").alias("u"), F.col("_b").alias("v")))
    labels = star_labels(e)
    return (nodes.join(labels, nodes["_id"] == labels["node"], "left")
            .select(*[nodes[c] for c in g], nodes["node"], F.coalesce(labels["label"], nodes["_id"]).alias("label")))


def _joined(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that edges (u, v) connect it with."""
    label = np.arange(n)
    while True:
        a, b = label[u], label[v]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]


def _parts_and_points(networks: pa.Array) -> pa.Array:
    """The number of connected parts and of end points of each network, a list of pieces."""
    pieces, of = networks.flatten(), np.repeat(np.arange(len(networks)), networks.value_lengths().to_numpy(zero_copy_only=False))
    ends = lambda c: np.concatenate([pieces.field(f"{c}{k}").to_numpy(zero_copy_only=False) for k in (1, 2)])
    network, lon, lat = np.concatenate([of, of]), ends("lon"), ends("lat")
    order = np.lexsort((lat, lon, network))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in (network, lon, lat)])
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(new) - 1
    points, label = network[order][new], _joined(*np.split(node, 2), int(new.sum()))
    count = lambda found: pa.array(np.bincount(found, minlength=len(networks)))
    return pa.StructArray.from_arrays([count(points[label == np.arange(len(label))]), count(points)], ["n_parts", "n_points"])


def _parts_by_rounds(pieces: DataFrame, g: list[str]) -> DataFrame:
    edges = pieces.select(*g, F.struct(F.col("lon1").alias("lon"), F.col("lat1").alias("lat")).alias("u"),
                          F.struct(F.col("lon2").alias("lon"), F.col("lat2").alias("lat")).alias("v"))
    return component_labels(edges, g).groupBy(*g).agg(F.count_distinct("label").alias("n_parts"), F.count(F.lit(1)).alias("n_points"))


def route_line_parts(pieces: DataFrame, layer: DataFrame,
                     group_key: list[str] = ("feed_id", "route_id"), at_once: int = PIECES_AT_ONCE) -> DataFrame:
    """Per mapped route with a line: connected groups of pieces, pieces and end points.

    A route whose lines have zero length has no piece and counts 0 of each.
    """
    g = list(group_key)
    pieces = stored(pieces)
    n_pieces = stored(pieces.groupBy(*g).agg(F.count(F.lit(1)).alias("n_pieces")))
    large = n_pieces.where(F.col("n_pieces") > at_once).select(*g)
    parts = (pieces.join(large, g, "left_anti").repartition(tasks_for(pieces), *g)
             .groupBy(*g).agg(F.collect_list(F.struct("lon1", "lat1", "lon2", "lat2")).alias("network"))
             .select(*g, F.arrow_udf(_parts_and_points, "n_parts bigint, n_points bigint")("network").alias("found"))
             .select(*g, "found.n_parts", "found.n_points"))
    if not large.isEmpty():
        parts = parts.unionByName(_parts_by_rounds(pieces.join(large, g, "left_semi"), g))
    routes = layer.where(F.col("has_line")).select(*g)
    return (routes.join(parts.join(n_pieces, g), g, "left")
            .select(*g, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_parts", "n_pieces", "n_points")]))
