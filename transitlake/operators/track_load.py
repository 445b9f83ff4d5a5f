"""How many vehicles a day pass over each stretch of a feed's network.

All lines that trips follow are cut where one has a corner on another, so stretches that
several lines share are the same pieces. Trips are counted by line before anything is
cut: a line that a thousand trips follow is cut once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.network import PIECE_COLS, ROUTE_KEY, cut_segments
from transitlake.session import stored

SEGMENT_KEY = ["feed_id", *PIECE_COLS]


def track_load(running: DataFrame, layer: DataFrame, segments: DataFrame) -> DataFrame:
    """(feed_id, lon1, lat1, lon2, lat2, n_passages, n_routes) of each piece, its smaller end first.

    ``running`` has the trips of the day, ``layer`` the mapped routes and ``segments`` the
    consecutive vertices of each shape. A trip that covers a piece twice passes it twice.
    """
    trips = (running.join(layer.select(*ROUTE_KEY), ROUTE_KEY, "left_semi").groupBy("feed_id", "shape_id", "route_id")
             .agg(F.count(F.lit(1)).alias("n_trips")))
    swap = F.struct("lon1", "lat1") > F.struct("lon2", "lat2")
    ends = [F.when(swap, F.col(other)).otherwise(F.col(c)).alias(c) for c, other in zip(PIECE_COLS, ("lon2", "lat2", "lon1", "lat1"), strict=True)]
    times = segments.select("feed_id", "shape_id", *ends).groupBy("shape_id", *SEGMENT_KEY).agg(F.count(F.lit(1)).alias("times"))
    passed = stored(times.join(trips, ["feed_id", "shape_id"]).groupBy(*SEGMENT_KEY, "route_id").agg(F.sum(F.col("times") * F.col("n_trips")).alias("n")))
    pieces = cut_segments(stored(passed.select(*SEGMENT_KEY).distinct()), ["feed_id"])
    return (pieces.join(passed, SEGMENT_KEY).groupBy("feed_id", *[F.col(f"piece_{c}").alias(c) for c in PIECE_COLS])
            .agg(F.sum("n").alias("n_passages"), F.count_distinct("route_id").alias("n_routes")))


def load_features(load: DataFrame) -> DataFrame:
    """(feed_id, place, feature): a GeoJSON line for each piece, with its daily passages."""
    line = F.struct(F.lit("LineString").alias("type"), F.array(F.array("lon1", "lat1"), F.array("lon2", "lat2")).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), line.alias("geometry"), F.struct("n_passages", "n_routes").alias("properties"))
    return load.select("feed_id", F.struct(*PIECE_COLS).alias("place"), F.to_json(feature).alias("feature"))
