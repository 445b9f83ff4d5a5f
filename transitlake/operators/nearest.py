"""Distance of stops from the lines of the routes that serve them.

A stop is not compared with every segment of its route. The lines are cut into short
pieces, and pieces are gathered in grid cells of three sizes. The search goes down from
large cells to small ones: a cell is dropped as soon as another one is certain to hold a
nearer piece. So a stop meets a few pieces only, whether it lies on the line or on the
other side of the globe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geodesy import with_geodesic_m
from transitlake.operators.network import PIECE_COLS, ROUTE_KEY, distinct_segments
from transitlake.session import stored

#: Cell edges in degrees, from small to large.
CELLS = (0.01, 0.32, 10.24)
#: Longest piece in degrees; a piece is treated as straight in space.
PIECE = 0.08
#: Distances below it, in metres, count as none.
NEAR = 1.0
#: More than angles on a sphere can differ from distances on the ellipsoid, as a share.
OVAL = 0.01
PAIR_KEY = [*ROUTE_KEY, "stop_id"]


def served_stops(trips: DataFrame, stop_times: DataFrame, layer: DataFrame, points: DataFrame) -> DataFrame:
    """(feed_id, route_id, stop_id, lon, lat) of the stops with a point that trips of mapped routes with a line call at."""
    lines = layer.where("has_line").select(*ROUTE_KEY)
    trip_routes = trips.select("feed_id", "trip_id", "route_id").distinct().join(lines, ROUTE_KEY, "left_semi")
    pairs = stop_times.select("feed_id", "trip_id", "stop_id").join(trip_routes, ["feed_id", "trip_id"]).select(*PAIR_KEY).distinct()
    return pairs.join(points.where("has_point").select("feed_id", "stop_id", "lon", "lat").distinct(), ["feed_id", "stop_id"])


def _direction(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """The point as a vector of length one."""
    x, y = F.radians(lon), F.radians(lat)
    return F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y)


def _angle(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Angle in radians between two points, seen from the middle of the earth."""
    square = sum((a - b) * (a - b) for a, b in zip(_direction(lon, lat), _direction(other_lon, other_lat), strict=True))
    return 2 * F.asin(F.least(F.lit(1.0), F.sqrt(square) / 2))


def line_pieces(segments: DataFrame) -> DataFrame:
    """The routes' distinct segments, cut into pieces of ``PIECE`` degrees at most, with the smallest cell of each middle."""
    n = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(F.col("lon2") - F.col("lon1")), F.abs(F.col("lat2") - F.col("lat1"))) / PIECE)).cast("int")
    at = lambda c, k: F.col(f"{c}1") + (F.col(f"{c}2") - F.col(f"{c}1")) * k / F.col("n")
    pieces = distinct_segments(segments).withColumn("n", n).withColumn("k", F.explode(F.sequence(F.lit(1), "n")))
    pieces = pieces.select(*ROUTE_KEY, *[at(c[:3], F.col("k") - (2 - int(c[3]))).alias(c) for c in PIECE_COLS])
    middle = [(F.col(f"{c}1") + F.col(f"{c}2")) / 2 for c in ("lon", "lat")]
    half = _angle(*[F.col(c) for c in PIECE_COLS]) / 2
    return pieces.select("*", *[F.floor(m / CELLS[0]).alias(k) for m, k in zip(middle, ("x0", "y0"), strict=True)], half.alias("half"))


def _occupied(pieces: DataFrame) -> list[DataFrame]:
    """For each size the cells that hold a piece, with the cell above each and how far pieces may stick out."""
    levels = [pieces.groupBy(*ROUTE_KEY, "x0", "y0").agg(F.max("half").alias("half"))]
    for k in range(1, len(CELLS)):
        up = [F.floor(F.col(f"{c}{k - 1}") / round(CELLS[k] / CELLS[k - 1])).alias(f"{c}{k}") for c in "xy"]
        levels[-1] = levels[-1].select("*", *up)
        levels.append(levels[-1].groupBy(*ROUTE_KEY, f"x{k}", f"y{k}").agg(F.max("half").alias("half")))
    return levels


def _possible(pairs: DataFrame, k: int) -> DataFrame:
    """Without the cells of size k that are farther from their stop than another one is for certain."""
    lon, lat = ((F.col(f"{c}{k}") + 0.5) * CELLS[k] for c in "xy")
    reach = math.radians(CELLS[k]) * math.sqrt(0.5) + F.col("half")
    away = _angle(F.col("lon"), F.col("lat"), lon, lat)
    found = pairs.select("*", (away - reach).alias("low"), (away + reach).alias("high"))
    least = F.min("high").over(Window.partitionBy(*PAIR_KEY))
    return found.withColumn("least", least).where(F.col("low") <= F.col("least") * (1 + OVAL)).drop("low", "high", "least", "half")


def stop_line_distance(served: DataFrame, segments: DataFrame) -> DataFrame:
    """Metres from each served stop to the nearest point of its route's lines, 0 below ``NEAR``.

    ``served`` is :func:`served_stops`, ``segments`` has the consecutive vertices of the
    routes' lines. A segment runs straight in longitude and latitude. The distance is
    that to the ellipsoid's surface point and within 1 percent of the shortest one.
    """
    pieces = stored(line_pieces(segments))
    levels = _occupied(pieces)
    top = len(CELLS) - 1
    pairs = _possible(served.join(levels[top], ROUTE_KEY), top)
    for k in range(top - 1, -1, -1):
        pairs = _possible(pairs.join(levels[k], [*ROUTE_KEY, f"x{k + 1}", f"y{k + 1}"]).drop(f"x{k + 1}", f"y{k + 1}"), k)
    near = pairs.join(pieces.drop("half"), [*ROUTE_KEY, "x0", "y0"])
    p, a, b = (_direction(F.col(x), F.col(y)) for x, y in (("lon", "lat"), ("lon1", "lat1"), ("lon2", "lat2")))
    dot = lambda u, v: sum(s * t for s, t in zip(u, v, strict=True))
    less = lambda u, v: [s - t for s, t in zip(u, v, strict=True)]
    along = dot(less(p, a), less(b, a)) / F.nullif(dot(less(b, a), less(b, a)), F.lit(0.0))
    near = near.withColumn("t", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0)))))
    foot = [F.col(f"{c}1") + F.col("t") * (F.col(f"{c}2") - F.col(f"{c}1")) for c in ("lon", "lat")]
    near = near.select(*PAIR_KEY, "lon", "lat", foot[0].alias("to_lon"), foot[1].alias("to_lat"))
    best = near.groupBy(*PAIR_KEY).agg(F.min(F.struct(
        _angle(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat")).alias("angle"), "lon", "lat", "to_lon", "to_lat")).alias("b"))
    measured = with_geodesic_m(best.select(*PAIR_KEY, "b.*"), "lon", "lat", "to_lon", "to_lat", "d")
    return measured.select(*PAIR_KEY, F.when(F.col("d") < NEAR, 0.0).otherwise(F.col("d")).alias("distance_m"))
