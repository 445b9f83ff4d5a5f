"""Thinner route lines for light maps.

A route's merged network is taken apart into chains, from one junction or end to the
next, and each chain is thinned on its own. So junctions and ends stay where they are,
and lines that met still meet.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.network import PIECE_COLS, ROUTE_KEY

#: Degrees that a dropped point may be away from the line that replaces it.
TOLERANCE = 0.0002505
_SEGMENTS = "array<struct<lon1:double,lat1:double,lon2:double,lat2:double>>"
_KIND = pa.list_(pa.struct([(c, pa.float64()) for c in PIECE_COLS]))
cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package


def chains(pieces: list[tuple]) -> list[list[tuple]]:
    """Points (lon, lat) of each chain of pieces (lon1, lat1, lon2, lat2).

    A chain ends where one piece ends or more than two meet. A ring without such a point
    starts and ends at its smallest one.
    """
    beside = defaultdict(set)
    for lon1, lat1, lon2, lat2 in pieces:
        beside[lon1, lat1].add((lon2, lat2))
        beside[lon2, lat2].add((lon1, lat1))
    nodes = {p for p, others in beside.items() if len(others) != 2}
    out = []
    for start in [*sorted(nodes), *sorted(beside)]:  # what is left behind the nodes are rings
        while beside[start]:
            chain = [start, beside[start].pop()]
            beside[chain[1]].remove(start)
            while chain[-1] not in nodes and chain[-1] != start:
                chain.append(beside[chain[-1]].pop())
                beside[chain[-1]].remove(chain[-2])
            out.append(chain)
    return out


def thin(chain: list[tuple], tolerance: float) -> list[tuple]:
    """The chain's ends and, between two points that stay, again and again the one farthest from the line between them.

    A point stays if it is farther than ``tolerance``; of equally far ones it is the smallest.
    """
    xy, keep, todo = np.array(chain), {0, len(chain) - 1}, [(0, len(chain) - 1)]
    while todo:
        a, b = todo.pop()
        if b - a < 2:
            continue
        first, last = sorted((chain[a], chain[b]))  # the same numbers whichever way the chain runs
        way, away = np.subtract(last, first), xy[a + 1: b] - first
        part = np.clip(away @ way / (way @ way), 0, 1) if way.any() else np.zeros(len(away))
        distance = np.hypot(*(away - part[:, None] * way).T)
        if distance.max() > tolerance:
            k = min((a + 1 + i for i in np.flatnonzero(distance == distance.max())), key=lambda i: chain[i])
            keep.add(k)
            todo += [(a, k), (k, b)]
    return [chain[k] for k in sorted(keep)]


def simplified_routes(pieces: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Segments (feed_id, route_id, lon1, lat1, lon2, lat2) of each route's thinned network.

    ``pieces`` is :func:`~transitlake.operators.network.route_line_union`. Each segment comes once, its smaller end first.
    """
    def shorten(routes: pa.Array) -> pa.Array:
        out = []
        for route in routes:
            rows = zip(*(route.values.field(c).to_pylist() for c in PIECE_COLS), strict=True)
            lines = [thin(c, tolerance) for c in chains(list(rows))]
            found = {(*min(p, q), *max(p, q)) for line in lines for p, q in zip(line[:-1], line[1:], strict=True) if p != q}
            out.append([dict(zip(PIECE_COLS, s, strict=True)) for s in sorted(found)])
        return pa.array(out, _KIND)

    whole = pieces.groupBy(*ROUTE_KEY).agg(F.collect_list(F.struct(*PIECE_COLS)).alias("pieces"))
    return whole.select(*ROUTE_KEY, F.inline(F.arrow_udf(shorten, _SEGMENTS)("pieces")))
