"""Passages over each stretch of a small made-up network."""

from datetime import date

from pyspark.sql import functions as F

from tests.feeds import hand_feed
from transitlake.operators.track_load import track_load
from transitlake.plans import jobs


def test_passages(spark, tmp_path):
    fs = hand_feed(spark)
    day = date(2026, 3, 2)
    running = fs.tables.trips.where("trip_id <> 'a2'").select("feed_id", "trip_id", "route_id", "shape_id").withColumn("service_date", F.lit(day))
    got = {(r.lon1, r.lon2): (r.n_passages, r.n_routes) for r in jobs.track_load_map(spark, fs.tables, running, str(tmp_path)).collect()}
    # Up to 0.01: a1, a3, b1, d1, e1, g1 and g2; up to 0.02 without the two stubs but with b2; then b2 alone.
    assert got == {(0.0, 0.01): (7, 5), (0.01, 0.02): (6, 3), (0.02, 0.03): (1, 1)}
    lines = [r.value for r in spark.read.text(f"{tmp_path}/maps/track_load.geojson/feed_id=1").collect()]
    assert len(lines) == 5 and '"n_passages":7' in lines[1]


def test_lines_that_double_back_count_twice(spark):
    segments = spark.createDataFrame([(1, "s", 0.0, 0.0, 0.02, 0.0), (1, "s", 0.02, 0.0, 0.01, 0.0)],
                                     "feed_id long, shape_id string, lon1 double, lat1 double, lon2 double, lat2 double")
    running = spark.createDataFrame([(1, f"t{k}", "r", "s") for k in range(3)], "feed_id long, trip_id string, route_id string, shape_id string")
    got = {(r.lon1, r.lon2): r.n_passages for r in track_load(running, running, segments).collect()}
    assert got == {(0.0, 0.01): 3, (0.01, 0.02): 6}
