"""Small feeds built in memory for the tests (all rows are made up)."""

from pyspark.sql import SparkSession

from transitlake.plans.feedset import FeedSet
from transitlake.tables import FrameTables

ROUTES = [("A", "3"), ("B", "0"), ("C", "3"), ("D", "700"), ("E", "3"), ("F", "3"), ("007", "3")]

SHAPES = [
    ("out", "10", "0.02", "0"), ("out", "1", "0", "0"), ("out", "2", "0.01", "0"),
    ("back", "1", "0.02", "0"), ("back", "2", "0.01", "0"), ("back", "3", "0", "0"),
    ("west", "1", "0", "0"), ("west", "2", "0.02", "0"),
    ("east", "1", "0.01", "0"), ("east", "2", "0.03", "0"),
    ("stub", "1", "0", "0"), ("stub", "2", "0.01", "0"),
    ("dot", "1", "0", "0"),
]

# trip_id, route_id, direction_id, shape_id, calls in order
TRIPS = [
    ("a1", "A", "0", "out", "s1 s2 s3"),
    ("a2", "A", "0", "out", "s1 s9"),
    ("a3", "A", "1", "back", "s3 s4 s1"),
    ("b1", "B", "0", "west", "s1 s2 s1 s2"),
    ("b2", "B", "0", "east", "s5 s6 s7"),
    ("d1", "D", "0", "stub", "s1 s2"),
    ("e1", "E", "0", "stub", ""),
    ("f1", "F", "0", "dot", "s1 s2"),
    ("g1", "007", "", "out", "s1 s2"),
    ("g2", "007", "", "out", "s3 s3"),
    ("x1", "X", "0", "out", "s1 s2"),
]

# Stop names exercise escaping: ampersand, angle bracket, quotes, commas, pipes, accents.
STOPS = [
    ("s1", "101", "Main & 1st", "0.0", "0.0"),
    ("s2", "102", 'Quay "North", <east>', "0.01", "0.0"),
    ("s3", "103", "Piazza Città | centro", "0.02", "0.0"),
    ("s4", None, None, "NaN", "0.0"),
    ("s5", "105", "O'Brien's", " 0.01 ", " 0.001"),
    ("s6", "106", "Rue des Écoles", "n/a", ""),
]


def hand_feed(spark: SparkSession, feed_id: int = 1) -> FeedSet:
    routes = spark.createDataFrame([(feed_id, r, t, r, f"Route {r}") for r, t in ROUTES],
                                   "feed_id long, route_id string, route_type string, "
                                   "route_short_name string, route_long_name string")
    shapes = spark.createDataFrame([(feed_id, *s) for s in SHAPES],
                                   "feed_id long, shape_id string, shape_pt_sequence string, "
                                   "shape_pt_lon string, shape_pt_lat string")
    trips = spark.createDataFrame([(feed_id, t, r, d, s, "WK") for t, r, d, s, _ in TRIPS],
                                  "feed_id long, trip_id string, route_id string, direction_id string, "
                                  "shape_id string, service_id string")
    calls = [(feed_id, t, stop, str(i + 1))
             for t, _, _, _, c in TRIPS for i, stop in enumerate(c.split())]
    stop_times = spark.createDataFrame(calls, "feed_id long, trip_id string, stop_id string, stop_sequence string")
    stops = spark.createDataFrame([(feed_id, *s) for s in STOPS],
                                  "feed_id long, stop_id string, stop_code string, stop_name string, "
                                  "stop_lon string, stop_lat string")
    tables = FrameTables(spark, {"routes": routes, "shapes": shapes, "trips": trips,
                                 "stop_times": stop_times, "stops": stops})
    return FeedSet(spark, tables)
