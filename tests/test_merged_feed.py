"""One feed of several publishers, over two runs of made-up feeds."""

import datetime
import glob

from tests.feeds import hand_feed
from transitlake.plans.merge import CSV_FORMAT, merged_feed
from transitlake.plans.store import read_feeds
from transitlake.tables import FEED_TABLES, FrameTables

DAY = datetime.datetime(2026, 1, 1)


def received(spark, *archives):
    return spark.createDataFrame([(f, source, ["shapes.txt"], DAY + datetime.timedelta(days=day)) for f, source, day in archives],
                                 "feed_id long, source_id string, members array<string>, published_at timestamp")


def feed(spark, feed_id, agencies):
    frames = {n: hand_feed(spark, feed_id).tables.table(n) for n in ("routes", "trips", "stop_times", "stops", "shapes")}
    frames["calendar"] = spark.createDataFrame([(feed_id, "WK")], "feed_id long, service_id string")
    frames["agency"] = spark.createDataFrame([(feed_id, a, name) for a, name in agencies], "feed_id long, agency_id string, agency_name string")
    frames["fare_attributes"] = spark.createDataFrame([(feed_id, "f")], "feed_id long, fare_id string")
    frames["fare_rules"] = spark.createDataFrame([(feed_id, "f", "A"), (feed_id, "f", ""), (feed_id, "f", "?"), (feed_id, "g", None)],
                                                 "feed_id long, fare_id string, route_id string")
    return frames


def together(spark, *feeds):
    return FrameTables(spark, {n: feeds[0][n] if len(feeds) == 1 else feeds[0][n].unionByName(feeds[1][n]) for n in feeds[0]})


def newest(spark, out, table):
    folder = max(glob.glob(f"{out}/feed/*"))
    return spark.read.options(**CSV_FORMAT).csv(f"{folder}/{table}.txt")


def test_merged_feed_over_two_runs(spark, tmp_path):
    out = str(tmp_path)
    tables = together(spark, feed(spark, 1, [(None, 'The "Line", Ltd')]), feed(spark, 2, [("x", "X"), ("", "Y")]))
    got = {(r.source_id, r.table_name): (r.n_rows, r.n_dropped, r.n_emptied)
           for r in merged_feed(spark, received(spark, (1, "a:b", 0), (2, "a", 0)), tables, out).collect()}
    # Trip x1 has no route; its two calls go with it, and so do the calls at the unknown stops s7 and s9.
    assert got["a", "trips"] == (10, 1, 0) and got["a", "stop_times"] == (21, 4, 0)
    assert got["a", "fare_rules"] == (2, 2, 0) and got["a", "agency"] == (2, 0, 0)
    reasons = read_feeds(spark, f"{out}/rows/stop_times").where("feed_id = 1 AND reason IS NOT NULL").collect()
    assert sorted((r.trip_id, r.reason) for r in reasons) == [("a2", "stop_id"), ("b2", "stop_id"), ("x1", "trip_id"), ("x1", "trip_id")]

    agencies = {r.agency_name: r.agency_id for r in newest(spark, out, "agency").collect()}
    assert len(set(agencies.values())) == 3 and agencies["X"] == "a:x" and agencies['The "Line", Ltd'].startswith("a%3Ab:agency-")
    routes = newest(spark, out, "routes")
    assert {r.agency_id for r in routes.collect()} == {None, agencies['The "Line", Ltd']}
    assert routes.select("route_id").distinct().count() == 14 and "feed_id" not in routes.columns
    lost = newest(spark, out, "stop_times").join(newest(spark, out, "trips"), "trip_id", "left_anti")
    assert lost.count() == 0 and newest(spark, out, "stop_times").count() == 42

    # A newer archive of one publisher replaces its rows; an older one that arrives late changes nothing.
    small = feed(spark, 3, [("z", "Z")])
    small["routes"] = small["routes"].where("route_id = 'A'")
    late = feed(spark, 4, [("w", "W")])
    again = merged_feed(spark, received(spark, (3, "a", 5), (4, "a:b", -5)), together(spark, small, late), out)
    got = {(r.source_id, r.feed_id, r.table_name): r.n_rows for r in again.collect()}
    assert got["a", 3, "routes"] == 1 and got["a:b", 1, "routes"] == 7 and {f for _, f, _ in got} == {1, 3}
    assert {r.agency_name for r in newest(spark, out, "agency").collect()} == {"Z", 'The "Line", Ltd'}


def test_merged_feed_without_feeds(spark, tmp_path):
    nothing = FrameTables(spark, {})
    assert merged_feed(spark, received(spark, (1, "a", 0)).where("false"), nothing, str(tmp_path)).count() == 0
    assert all(newest(spark, tmp_path, name).count() == 0 for name in FEED_TABLES)
