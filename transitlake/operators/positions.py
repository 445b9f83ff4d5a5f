"""Where along its line a trip calls, and when, if the feed doesn't say.

Trips that call at the same stops and follow the same line share one pattern, which is
placed on the line once. Stops are placed in order: of all ways to do so without going
back, one with the smallest total distance between stops and places is taken. A line may
be drawn in either direction, so both are tried. Missing times are then read off between
the neighbours that have one.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geodesy import MEAN_RADIUS, WGS84_A, WGS84_E2
from transitlake.functions.values import as_long
from transitlake.operators.service import seconds_of_day
from transitlake.session import stored, tasks_for

TRIP_KEY = ["feed_id", "trip_id"]
PATTERN_KEY = ["feed_id", "pattern"]
#: Rounds in which places that several stops share are looked for more closely, and new places around each.
ROUNDS, CLOSER = 4, 17
#: Degrees up to which distances come from the local curvature of the ellipsoid.
LOCAL = 3.0
cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package


def metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between points (lon, lat) in the last dimension, right to 0.6 percent, and much better nearby."""
    lon, lat = b[..., 0] - a[..., 0], b[..., 1] - a[..., 1]
    if np.abs(lon).max(initial=0) > 180:
        lon = (lon + 180) % 360 - 180
    # The squared sine of the latitude half-way, from sines and cosines of each point alone: there are far more pairs.
    y1, y2 = np.radians(a[..., 1]), np.radians(b[..., 1])
    middle = (1 - np.cos(y1) * np.cos(y2) + np.sin(y1) * np.sin(y2)) / 2
    w = 1 - WGS84_E2 * middle
    out = np.radians(WGS84_A) * np.sqrt((((1 - WGS84_E2) / w * lat) ** 2 + lon ** 2 * (1 - middle)) / w)
    far = np.maximum(np.abs(lon), np.abs(lat)) >= LOCAL
    if far.any():
        lat1, lat2 = (np.radians(np.broadcast_to(p[..., 1], far.shape)[far]) for p in (a, b))
        h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin(np.radians(lon[far]) / 2) ** 2
        out[far] = 2 * MEAN_RADIUS * np.arcsin(np.sqrt(np.clip(h, 0, 1)))
    return out


def _in_order(cost: np.ndarray) -> np.ndarray:
    """For each row a column, never left of the row's before, with the smallest sum."""
    back = np.zeros(cost.shape, np.int64)
    total = cost[0]
    for k in range(1, len(cost)):
        least = np.minimum.accumulate(total)
        back[k] = np.maximum.accumulate(np.where(total == least, np.arange(len(total)), 0))
        total = least + cost[k]
    chosen = np.empty(len(cost), np.int64)
    chosen[-1] = total.argmin()
    for k in range(len(cost) - 1, 0, -1):
        chosen[k - 1] = back[k, chosen[k]]
    return chosen


def _along(stops: np.ndarray, line: np.ndarray) -> tuple[float, np.ndarray]:
    """Total distance and metres along the line for stops placed in order.

    Places are tried at every corner and wherever a stop lies abreast of the line. Where
    several stops have to share one, it may lie between those, so more are tried there.
    """
    start = np.concatenate([[0.0], np.cumsum(metres(line[:-1], line[1:]))])
    narrow = np.stack([np.cos(np.radians(stops[:, 1])), np.ones(len(stops))], axis=1)[:, None]
    step, away = (line[1:] - line[:-1]) * narrow, (stops[:, None] - line[:-1]) * narrow
    square = (step ** 2).sum(axis=2)
    part = np.divide((step * away).sum(axis=2), square, out=np.zeros_like(square), where=square > 0)
    abreast = np.nonzero((part > 0) & (part < 1))
    place = np.unique(np.concatenate([np.arange(len(line)), abreast[1] + part[abreast]]))
    for rounds_left in range(ROUNDS, -1, -1):
        corner = np.minimum(place.astype(np.int64), len(line) - 2)
        point = line[corner] + (place - corner)[:, None] * (line[corner + 1] - line[corner])
        cost = metres(stops[:, None], point[None])
        chosen = _in_order(cost)
        shared = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
        if not rounds_left or not len(shared):
            break
        around = np.linspace(place[np.maximum(shared - 1, 0)], place[np.minimum(shared + 1, len(place) - 1)], CLOSER)
        place = np.unique(np.concatenate([place, around.ravel()]))
    found = start[corner] + (place - corner) * (start[corner + 1] - start[corner])
    return cost[np.arange(len(stops)), chosen].sum(), found[chosen]


def positions(stops: np.ndarray, line: np.ndarray | None) -> np.ndarray:
    """Metres along the line, from the end that fits better, for each stop (lon, lat); NaN without a point.

    Without a line the way goes straight from stop to stop.
    """
    out, known = np.full(len(stops), np.nan), ~np.isnan(stops[:, 0])
    if known.any():
        here = stops[known]
        if line is None:
            out[known] = np.concatenate([[0.0], np.cumsum(metres(here[:-1], here[1:]))])
        else:
            ways = [_along(here, line), _along(here, line[::-1])]
            out[known] = ways[int(ways[1][0] < ways[0][0] - 1e-6)][1]
    return out


def _placed(stops: pa.Array, lines: pa.Array) -> pa.Array:
    points = lambda row: np.column_stack([row.values.field(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in ("lon", "lat")])
    found = [positions(points(s), points(line) if line.is_valid else None) for s, line in zip(stops, lines, strict=True)]
    return pa.array([[None if np.isnan(v) else v for v in f] for f in found], pa.list_(pa.float64()))


def call_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """(feed_id, trip_id, shape_id, pattern, calls): each trip with its calls in order, and a code of its stops and line."""
    call = F.struct(as_long("stop_sequence").alias("stop_sequence"), "stop_id", seconds_of_day("arrival_time").alias("a"), seconds_of_day("departure_time").alias("d"))
    # Dealt out by trip first: repeats, the lists of calls and the join to the trips all keep to that.
    calls = (stop_times.select(*TRIP_KEY, call.alias("call")).repartition(tasks_for(stop_times), *TRIP_KEY).distinct().groupBy(*TRIP_KEY).agg(F.sort_array(F.collect_list("call")).alias("calls")))
    key = F.sha1(F.to_json(F.struct("shape_id", F.col("calls.stop_id").alias("stops"))).cast("binary"))
    return trips.select(*TRIP_KEY, "shape_id").distinct().join(calls, TRIP_KEY).withColumn("pattern", key)


def pattern_positions(patterns: DataFrame, points: DataFrame, lines: DataFrame) -> DataFrame:
    """(feed_id, pattern, positions) of each different pattern; stops without a point, or at 0, 0 for lack of one, have none."""
    known = points.where("has_point AND NOT (lon = 0 AND lat = 0)").select("feed_id", "stop_id", "lon", "lat").distinct()
    each = patterns.groupBy(*PATTERN_KEY).agg(F.first("shape_id").alias("shape_id"), F.first("calls.stop_id").alias("stops"))
    stops = (each.select(*PATTERN_KEY, "shape_id", F.posexplode("stops").alias("place", "stop_id")).join(known, ["feed_id", "stop_id"], "left")
             .groupBy(*PATTERN_KEY, "shape_id").agg(F.sort_array(F.collect_list(F.struct("place", "lon", "lat"))).alias("stops")))
    drawn = lines.where("line IS NOT NULL").select("feed_id", "shape_id", "line")
    return stops.join(drawn, ["feed_id", "shape_id"], "left").select(*PATTERN_KEY, F.arrow_udf(_placed, "array<double>")("stops", "line").alias("positions"))


def completed_stop_times(trips: DataFrame, stop_times: DataFrame, points: DataFrame, lines: DataFrame) -> DataFrame:
    """Each call of a known trip with its position along the line and its times in seconds of the day.

    ``source`` is 'given' if the feed has a valid time for the call, 'estimated' if the
    time follows from the way between the next calls that have one, else 'none'.
    """
    patterns = stored(call_patterns(trips, stop_times))
    # Trips stay with their pattern to the end, in as many parts as there are calls for.
    calls = (patterns.repartition(tasks_for(stop_times), *PATTERN_KEY).join(pattern_positions(patterns, points, lines), PATTERN_KEY)
             .select(*PATTERN_KEY, "trip_id", F.explode(F.arrays_zip("calls", "positions")).alias("c"))
             .select(*PATTERN_KEY, "trip_id", "c.calls.stop_sequence", "c.calls.stop_id", F.col("c.positions").alias("position_m"),
                     F.coalesce("c.calls.a", "c.calls.d").cast("double").alias("a"), F.coalesce("c.calls.d", "c.calls.a").cast("double").alias("d")))
    anchor = F.when(F.col("a").isNotNull() & F.col("position_m").isNotNull(), F.struct("position_m", "a", "d"))
    order = Window.partitionBy(*PATTERN_KEY, "trip_id").orderBy("stop_sequence", "stop_id")
    calls = calls.withColumns({"p": F.last(anchor, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                               "n": F.first(anchor, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))})
    share = F.coalesce((F.col("position_m") - F.col("p.position_m")) / F.nullif(F.col("n.position_m") - F.col("p.position_m"), F.lit(0.0)), F.lit(0.0))
    between = F.when(F.col("position_m").isNotNull(), F.col("p.d") + share * (F.col("n.a") - F.col("p.d")))
    source = F.when(F.col("a").isNotNull(), "given").when(between.isNotNull(), "estimated").otherwise("none")
    return calls.select(*TRIP_KEY, "stop_sequence", "stop_id", source.alias("source"), "position_m",
                        F.coalesce("a", between).alias("arrival_s"), F.coalesce("d", between).alias("departure_s"))
