"""Connected pieces against a plain union-find over the same edges."""

import os
import random

from pyspark.sql import functions as F

from transitlake.operators.components import component_labels, route_line_parts, star_labels
from transitlake.plans import queries as Q


def _union_find_parts(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, u, v in edges:
        parent[find((g, u))] = find((g, v))
    groups = {}
    for node in list(parent):
        groups.setdefault(node[0], set()).add(find(node))
    return {g: len(roots) for g, roots in groups.items()}


def test_component_labels_match_union_find(spark):
    rnd = random.Random(7)
    edges = []
    # A long path needs several rounds; two groups reuse the same node names.
    edges += [("a", i, i + 1) for i in range(200)]
    edges += [("b", i, i + 1) for i in range(0, 50, 2)]
    edges += [("b", 7, 7), ("b", 300, 300), ("b", 1, 0), ("b", 1, 0)]
    edges += [("c", rnd.randrange(60), rnd.randrange(60)) for _ in range(70)]
    df = spark.createDataFrame(edges, "g string, u long, v long")
    labels = component_labels(df, ["g"])
    got = {r.g: r.n for r in labels.groupBy("g").agg(F.count_distinct("label").alias("n")).collect()}
    assert got == _union_find_parts(edges)
    nodes = {(g, x) for g, u, v in edges for x in (u, v)}
    assert labels.count() == len(nodes)


def test_route_line_parts_match_union_find(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pieces = Q.route_line_union(spark, root).collect()
    edges = [((p.feed_id, p.route_id), (p.lon1, p.lat1), (p.lon2, p.lat2)) for p in pieces]
    expect = _union_find_parts(edges)
    got = {(r.feed_id, r.route_id): r for r in Q.route_line_parts(spark, root).collect()}
    for key, n in expect.items():
        assert got[key].n_parts == n
    assert {k for k, r in got.items() if r.n_pieces > 0} == set(expect)
    for key in expect:
        assert got[key].n_pieces == sum(1 for e in edges if e[0] == key)


def test_parts_of_small_and_large_networks(spark, monkeypatch):
    rnd = random.Random(3)
    pieces = [("long", k, 0, k + 1, 0) for k in range(300)] + [("loops", 0, k, 1, k) for k in range(4)]
    pieces += [("random", *(rnd.randrange(12) for _ in range(4))) for _ in range(70)]
    names = "lon1 double, lat1 double, lon2 double, lat2 double"
    df = spark.createDataFrame([(r, *map(float, p)) for r, *p in pieces], f"route_id string, {names}")
    layer = spark.createDataFrame([("long", True), ("loops", True), ("random", True), ("dot", True), ("none", False)], "route_id string, has_line boolean")
    edges = [(r, (a, b), (c, d)) for r, a, b, c, d in pieces]
    parts = _union_find_parts(edges)
    expect = {(r, parts[r], sum(e[0] == r for e in edges), len({p for e in edges if e[0] == r for p in e[1:]})) for r in parts} | {("dot", 0, 0, 0)}
    found = lambda **more: set(map(tuple, route_line_parts(df, layer, ["route_id"], **more).collect()))
    assert found(at_once=50) == expect
    monkeypatch.setattr("transitlake.operators.components.star_labels", None)  # small networks take no rounds
    assert found() == expect


def test_leaf_with_two_centres_is_one_component(spark):
    edges = spark.createDataFrame([(4, 1), (4, 3), (5, 3), (5, 2)], "u long, v long")
    assert {r.label for r in star_labels(edges).collect()} == {1}


def test_star_labels_of_no_edges(spark):
    assert star_labels(spark.createDataFrame([], "u long, v long")).count() == 0
