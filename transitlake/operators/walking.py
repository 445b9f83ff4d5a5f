"""Stops within walking distance of each other.

Points are placed in space, where the straight line between two of them is never longer
than the way on the ground. A grid of cubes then finds all neighbours, also across the
180th meridian and at the poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.geodesy import WGS84_A, WGS84_E2, with_geodesic_m
from transitlake.functions.values import with_values

WALK_M = 200.0
#: Edge of a cube in walking distances; a stop looks into the cubes within one distance.
CUBE = 4
TRANSFER_SECONDS = 300


def _in_space(lon: str = "lon", lat: str = "lat") -> tuple[Column, Column, Column]:
    """Metres from the middle of the earth along its three axes."""
    x, y = F.radians(lon), F.radians(lat)
    n = WGS84_A / F.sqrt(1 - WGS84_E2 * F.sin(y) * F.sin(y))
    return n * F.cos(y) * F.cos(x), n * F.cos(y) * F.sin(x), n * (1 - WGS84_E2) * F.sin(y)


def walking_transfers(points: DataFrame, limit_m: float = WALK_M) -> DataFrame:
    """(feed_id, from_stop_id, to_stop_id, distance_m) of each feed's stops at most ``limit_m`` apart.

    ``points`` is :func:`~transitlake.operators.layers.stop_points`. Each pair comes once,
    the smaller id first. Stops without a point, or at 0, 0 for lack of one, are left out.
    """
    places = with_values(points.where("has_point AND stop_id IS NOT NULL AND NOT (lon = 0 AND lat = 0)").select("feed_id", "stop_id", "lon", "lat").distinct(),
                         dict(zip("xyz", _in_space(), strict=True)))
    edge = CUBE * limit_m
    own = places.withColumns({f"c{c}": F.floor(F.col(c) / edge) for c in "xyz"})
    near = places.withColumnsRenamed({"stop_id": "from_stop_id", "lon": "lon1", "lat": "lat1", "x": "x1", "y": "y1", "z": "z1"})
    for c in "xyz":
        near = near.withColumn(f"c{c}", F.explode(F.sequence(F.floor((F.col(f"{c}1") - limit_m) / edge), F.floor((F.col(f"{c}1") + limit_m) / edge))))
    square = sum((F.col(c) - F.col(f"{c}1")) * (F.col(c) - F.col(f"{c}1")) for c in "xyz")
    pairs = (near.join(own.withColumnRenamed("stop_id", "to_stop_id"), ["feed_id", "cx", "cy", "cz"])
             .where((F.col("from_stop_id") < F.col("to_stop_id")) & (square <= (limit_m + 1) ** 2))
             .select("feed_id", "from_stop_id", "to_stop_id", "lon1", "lat1", "lon", "lat"))
    measured = with_geodesic_m(pairs, "lon1", "lat1", "lon", "lat", "m").select("feed_id", "from_stop_id", "to_stop_id", "m")
    return with_values(measured, {"distance_m": F.col("m")}).where(F.col("distance_m") <= limit_m).drop("m")


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair in both directions; the pairs are read once."""
    way = lambda start, end: F.struct(F.col(start).alias("from_stop_id"), F.col(end).alias("to_stop_id"))
    return pairs.select("feed_id", F.inline(F.array(way("from_stop_id", "to_stop_id"), way("to_stop_id", "from_stop_id"))), "distance_m")


def transfers_table(pairs: DataFrame, seconds: int = TRANSFER_SECONDS) -> DataFrame:
    """The pairs as rows of a feed's transfers table, in both directions, with the time that a rider needs."""
    return both_ways(pairs).select("feed_id", "from_stop_id", "to_stop_id", F.lit("2").alias("transfer_type"),
                                   F.lit(str(seconds)).alias("min_transfer_time"))
