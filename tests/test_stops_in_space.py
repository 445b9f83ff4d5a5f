"""Distances between stops and lines, and between stops, against all-pairs searches on made-up places."""

import math
import random
from pathlib import Path

import pytest

from tests.feeds import hand_feed
from transitlake.operators import nearest, walking
from transitlake.operators.layers import stop_points
from transitlake.session import ensure_checkpoint_dir

SEGMENT = "feed_id long, route_id string, lon1 double, lat1 double, lon2 double, lat2 double"
SERVED = "feed_id long, route_id string, stop_id string, lon double, lat double"
POINTS = "feed_id long, stop_id string, lon double, lat double, has_point boolean"


def metres(lon1, lat1, lon2, lat2):
    """Distance on a sphere, at most 0.6 percent from that on the ellipsoid."""
    a, b, c, d = map(math.radians, (lon1, lat1, lon2, lat2))
    h = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def to_segment(lon, lat, lon1, lat1, lon2, lat2):
    at = lambda t: metres(lon, lat, lon1 + t * (lon2 - lon1), lat1 + t * (lat2 - lat1))
    low, high = 0.0, 1.0
    for _ in range(7):  # a finer look around the best place, seven times
        step = (high - low) / 100
        best = min((low + k * step for k in range(101)), key=at)
        low, high = max(0.0, best - step), min(1.0, best + step)
    return at(best)


def test_distances_equal_a_search_of_every_segment(spark):
    rng = random.Random(8)
    segments, served = [], []
    for route in range(12):
        lon, lat = rng.uniform(-179, 179), rng.uniform(-75, 75)
        for k in range(40):
            step = 3.0 if route % 4 == 0 and k == 20 else 0.004  # some lines have a long stretch
            to = (lon + rng.uniform(-step, step), lat + rng.uniform(-step, step))
            segments.append((1, str(route), lon, lat, *to))
            lon, lat = to
        served += [(1, str(route), f"near{k}", segments[-1 - k][2] + rng.uniform(-0.01, 0.01), segments[-1 - k][3]) for k in range(0, 40, 8)]
        served += [(1, str(route), "zero", 0.0, 0.0), (1, str(route), "on", *segments[-1][4:]), (1, str(route), "away", lon + 2, lat - 2)]
    got = nearest.stop_line_distance(spark.createDataFrame(served, SERVED), spark.createDataFrame(segments, SEGMENT)).collect()
    assert len(got) == len(served)
    found = {(r.route_id, r.stop_id): r.distance_m for r in got}
    for _, route, stop, lon, lat in served:
        expected = min(to_segment(lon, lat, *s[2:]) for s in segments if s[1] == route)
        assert found[route, stop] == (0 if stop == "on" else pytest.approx(expected, rel=0.012, abs=1.01))


def test_lines_across_the_180th_meridian_and_repeated_points(spark):
    segments = [(1, "A", 179.99, 0.0, 179.999, 0.0), (2, "A", 5.0, 5.0, 5.0, 5.0)]
    served = [(1, "A", "s", -179.999, 0.0), (2, "A", "s", 5.0, 5.001), (3, "A", "s", 0.0, 0.0)]
    got = nearest.stop_line_distance(spark.createDataFrame(served, SERVED), spark.createDataFrame(segments, SEGMENT)).collect()
    assert {r.feed_id: round(r.distance_m) for r in got} == {1: 223, 2: 111}


def test_served_stops_of_a_feed(spark):
    fs = hand_feed(spark)
    served = nearest.served_stops(fs.tables.trips, fs.tables.stop_times, fs.spatial_routes, fs.stop_points)
    got = {(r.route_id, r.stop_id): r.distance_m for r in nearest.stop_line_distance(served, fs.route_segments).collect()}
    assert {k for k in got if k[0] == "B"} == {("B", "s1"), ("B", "s2"), ("B", "s5")}  # s6 has no point, s7 isn't known
    assert got["B", "s5"] == pytest.approx(110.57, abs=0.1) and got["B", "s1"] == 0
    assert not [k for k in got if k[0] in ("F", "X")]  # a line of one point, and a route that isn't in the feed


def test_walks_equal_all_pairs(spark):
    rng = random.Random(2)
    centres = [(10.0, 50.0), (179.9999, -17.0), (33.0, 89.9995), (0.0, 0.0), (-70.0, -89.9999)]
    rows = []
    for f in (1, 2):
        for k in range(300):
            lon, lat = rng.choice(centres)
            lon, lat = lon + rng.gauss(0, 0.002) / max(math.cos(math.radians(lat)), 1e-5), lat + rng.gauss(0, 0.002)
            rows.append((f, f"s{k}é", (lon + 180) % 360 - 180, max(-90.0, min(90.0, lat)), True))
        rows += [(f, "none", None, None, False), (f, "zero1", 0.0, 0.0, True), (f, "zero2", 0.0, 0.0, True), (f, "twin", *rows[-1][2:])]
    got = {(r.feed_id, r.from_stop_id, r.to_stop_id): r.distance_m for r in walking.walking_transfers(spark.createDataFrame(rows + rows[:9], POINTS)).collect()}
    places = [r for r in rows if r[4] and r[2:4] != (0.0, 0.0)]
    pairs = {(a[0], a[1], b[1]): metres(*a[2:4], *b[2:4]) for a in places for b in places if a[0] == b[0] and a[1] < b[1]}
    assert {k for k, d in pairs.items() if d < 198} <= set(got) <= {k for k, d in pairs.items() if d < 202}
    assert all(d == pytest.approx(pairs[k], rel=0.007, abs=0.01) for k, d in got.items())
    assert sum(k[2] == "twin" and d == 0 for k, d in got.items()) == 2


def test_walks_are_found_without_storing_pairs(spark):
    """Neighbours grow much faster than stops where these lie close, so pairs aren't written to disk on the way."""
    rows = [(1, f"s{k}", 2.0 + k / 1e4, 54.0) for k in range(5)]
    stops = spark.createDataFrame([(f, s, None, None, str(x), str(y)) for f, s, x, y in rows], "feed_id bigint, stop_id string, stop_code string, stop_name string, stop_lon string, stop_lat string")
    folder = Path(ensure_checkpoint_dir(spark))
    before = set(folder.rglob("rdd-*"))
    pairs = walking.both_ways(walking.walking_transfers(stop_points(stops)))
    assert pairs.count() == 20 and {(r.from_stop_id, r.to_stop_id) for r in pairs.collect()} == {(a[1], b[1]) for a in rows for b in rows if a != b}
    assert set(folder.rglob("rdd-*")) == before
    # Each side of the join reads a stop's two coordinates once.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 4, plan
