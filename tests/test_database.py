"""The SQL database, map documents and version store over several runs of made-up feeds."""

import datetime
import random

from pyspark.sql import functions as F

from tests.feeds import hand_feed
from transitlake.operators.versions import renamed_routes
from transitlake.plans import jobs
from transitlake.plans.database import spatial_database
from transitlake.plans.feedset import FeedSet
from transitlake.plans.store import read_feeds, write_feeds
from transitlake.tables import FEED_TABLES, FrameTables

FEEDS = "feed_id long, source_id string, archive_name string, members array<string>, member_bytes array<long>, published_at timestamp, received_at timestamp"
ALL = [f"{t}.txt" for t in FEED_TABLES]


def archives(spark, *ids, members=ALL):
    day = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, f"src{i}", "feed.zip", members, [1] * len(members), day, day) for i in ids], FEEDS)


def without(tables, spark, *names):
    return FrameTables(spark, {n: tables.table(n).where("false") if n in names else tables.table(n) for n in FEED_TABLES})


def test_database_follows_each_run(spark, tmp_path):
    one, two = hand_feed(spark, 1).tables, hand_feed(spark, 2).tables
    both = FrameTables(spark, {n: one.table(n).unionByName(two.table(n)) for n in FEED_TABLES})
    listed = spatial_database(spark, archives(spark, 1, 2), both, str(tmp_path), "transit_test")
    rows = {(r.feed_id, r.table_name, r.column_name): (r.n_rows, r.n_filled) for r in listed.collect()}
    assert rows[1, "stops", "geometry"] == (6, 4) and rows[2, "stops", "stop_name"] == (6, 5)
    assert rows[1, "routes", "geometry"] == (6, 5)  # F has a line of one point
    assert rows[1, "z_RoutesNumber_by_types", "routesNumber"] == (2, 2)
    assert not [k for k in rows if k[2] == "feed_id" or k[1] == "agency"]
    ask = lambda query: [tuple(r) for r in spark.sql(query).collect()]
    assert ask("SELECT feed_id, count(*), max(geometry.srid) FROM transit_test.stops GROUP BY feed_id ORDER BY 1") == [(1, 6, 4326), (2, 6, 4326)]
    assert ask("SELECT count(*) FROM transit_test.route_type") == [(8,)] and ask("SELECT count(*) FROM transit_test.agency") == [(0,)]

    again = spatial_database(spark, archives(spark, 1), without(one, spark, "stops", "trips"), str(tmp_path), "transit_test")
    assert {r.table_name for r in again.collect()} == {"shapes", "stop_times"}
    assert ask("SELECT feed_id, count(*) FROM transit_test.stops GROUP BY feed_id") == [(2, 6)]
    assert ask("SELECT DISTINCT feed_id FROM transit_test.z_StopsNumber_by_Route") == [(2,)]

    refused = spatial_database(spark, archives(spark, 2, members=["stops.txt"]), two, str(tmp_path), "transit_test")
    assert refused.count() == 0 and ask("SELECT count(*) FROM transit_test.stops") == [(0,)]


def test_maps_of_a_feed_that_lost_its_routes_and_stops(spark, tmp_path):
    tables = hand_feed(spark).tables
    first = jobs.map_exports(spark, tables, str(tmp_path)).first()
    assert (first.n_stop_features, first.n_stop_points, first.n_route_features, first.n_route_lines) == (6, 4, 6, 5)
    assert jobs.map_exports(spark, without(tables, spark, "trips"), str(tmp_path)).first().n_route_features == 0
    assert jobs.map_exports(spark, without(tables, spark, "trips", "stops"), str(tmp_path)).count() == 0
    document = [r.value for r in spark.read.text(f"{tmp_path}/maps/routes.geojson/feed_id=1").collect()]
    assert document == ['{"type":"FeatureCollection","features":[', "]}"]


def test_only_writes_that_count_are_read(spark, tmp_path):
    path = str(tmp_path / "t")
    row = lambda feed, x: spark.createDataFrame([(feed, x)], "feed_id long, x long")
    write_feeds(row(2, 99), path, row(2, 0))
    for k in range(5):
        write_feeds(row(1, k), path, row(1, 0))
    found = read_feeds(spark, path)
    assert sorted((r.feed_id, r.x) for r in found.collect()) == [(1, 4), (2, 99)]
    assert len({f.split("run=")[1].split("/")[0] for f in found.inputFiles() if "run=" in f}) == 2


def test_a_late_older_archive_changes_nothing(spark, tmp_path):
    def add(*rows):
        df = spark.createDataFrame([(s, f, datetime.datetime(2026, 1, d)) for s, f, d in rows], "source_id string, feed_id long, published_at timestamp")
        return {r.source_id: (r.feed_id, r.n_versions) for r in jobs.upsert_versions(spark, df, str(tmp_path)).collect()}

    assert add(("a", 5, 10), ("b", 1, 1)) == {"a": (5, 1), "b": (1, 1)}
    assert add(("a", 9, 3)) == {"a": (5, 2), "b": (1, 1)}
    assert add(("a", 9, 3), ("b", 2, 1)) == {"a": (5, 2), "b": (2, 2)}


def test_renamed_routes_equal_a_greedy_search(spark):
    rng = random.Random(3)
    stops = {(f, f"r{f}-{k}"): {f"s{rng.randint(0, 9)}" for _ in range(rng.randint(0, 7))} for f in (1, 2, 3, 4) for k in range(25)}
    pairs = [("x", 2, 1), ("y", 4, 3)]
    changes = [(s, r, "removed" if f == old else "added") for s, new, old in pairs for f, r in stops if f in (new, old)] + [("x", "kept", "same")]
    rows = [(f, r, s) for (f, r), found in stops.items() for s in [*found, None]]
    got = renamed_routes(spark.createDataFrame(changes, "source_id string, route_id string, change string"),
                         spark.createDataFrame(pairs, "source_id string, feed_id long, previous_feed_id long"),
                         spark.createDataFrame(rows, "feed_id long, route_id string, stop_id string"))
    expected = set()
    for source, new, old in pairs:
        left, right = ({r for f, r in stops if f == side} for side in (old, new))
        share = lambda a, b: len(stops[old, a] & stops[new, b]) / max(1, len(stops[old, a] | stops[new, b]))
        for similarity, a, b in sorted((-share(a, b), a, b) for a in left for b in right):
            if similarity <= -0.5 and a in left and b in right:
                expected.add((source, a, b, len(stops[old, a] & stops[new, b]), -similarity))
                left.remove(a)
                right.remove(b)
        expected |= {(source, a, None, None, None) for a in left} | {(source, None, b, None, None) for b in right}
    assert set(map(tuple, got.collect())) == expected
    assert len([r for r in expected if r[3]]) > 10
