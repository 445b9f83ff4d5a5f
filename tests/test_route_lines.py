"""Places of calls along a line, missing times, and thinned lines, on made-up feeds."""

import random

import numpy as np
import pytest

from tests.feeds import hand_feed
from transitlake import session
from transitlake.operators import network, positions, simplify

DEGREE = 111319.49  # metres along the equator


def test_calls_without_times(spark):
    fs = hand_feed(spark)
    rows = [("a1", "s1", "1", "8:00:00", None), ("a1", "s2", "5", "", None), ("a1", "s3", "9", None, "08:10:00"), ("a1", "s9", "10", None, None),
            ("a3", "s3", "1", "9:00:00", "9:01:00"), ("a3", "s2", "2", None, None), ("a3", "s4", "3", None, None), ("a3", "s1", "4", "9:11:00", None),
            ("f1", "s1", "1", "7:00:00", None), ("f1", "s3", "2", None, None), ("f1", "s2", "3", None, "7:30:00"), ("gone", "s1", "1", "7:00:00", None)]
    calls = spark.createDataFrame([(1, *r) for r in rows + rows[:3]], "feed_id long, trip_id string, stop_id string, stop_sequence string, arrival_time string, departure_time string")
    got = {(r.trip_id, r.stop_sequence): r for r in positions.completed_stop_times(fs.tables.trips, calls, moved(fs), fs.shape_lines).collect()}
    assert len(got) == len(rows) - 1
    told = lambda *k: (got[k].source, got[k].arrival_s, got[k].departure_s)
    assert told("a1", 1) == ("given", 28800, 28800) and told("a1", 9) == ("given", 29400, 29400)
    assert told("a1", 5) == ("estimated", pytest.approx(29100), pytest.approx(29100))
    assert told("a1", 10) == ("none", None, None) == told("a3", 3)
    assert told("a3", 1) == ("given", 32400, 32460) and told("a3", 2)[1] == pytest.approx(32460 + 300)
    assert got["a1", 9].position_m == pytest.approx(0.02 * DEGREE, rel=1e-4) and got["a3", 1].position_m == pytest.approx(0, abs=1)
    # f1's line is a single point, so the way goes from stop to stop: there and half of it back.
    assert got["f1", 3].position_m == pytest.approx(0.03 * DEGREE, rel=1e-4) and told("f1", 2)[1] == pytest.approx(25200 + 1200, abs=1)


def moved(fs):
    """The feed's stops, a little north: one at 0, 0 would count as lacking a place."""
    return fs.stop_points.withColumn("lat", fs.stop_points.lat + 1e-6)


def test_places_are_the_best_in_order():
    rng = np.random.default_rng(5)
    for _ in range(25):
        line = np.cumsum(rng.normal(0, 0.004, (12, 2)), axis=0) + [9, 45]
        stops = line[rng.integers(0, 12, 7)] + rng.normal(0, 0.003, (7, 2))
        found = positions.positions(stops, line)
        assert (np.diff(found) >= 0).all()
        best, mine = np.inf, np.inf
        for way in (line, line[::-1]):
            far = np.concatenate([[0], np.cumsum(positions.metres(way[:-1], way[1:]))])
            at = lambda p, w=way, f=far: np.column_stack([np.interp(p, f, w[:, 0]), np.interp(p, f, w[:, 1])])
            total = np.zeros(len(grid := np.arange(0, far[-1], 2.0)))
            for stop in stops:
                total = np.minimum.accumulate(total) + positions.metres(stop, at(grid))
            best, mine = min(best, total.min()), min(mine, positions.metres(stops, at(found)).sum())
        assert mine <= 1.01 * best + 1


def plain_thin(points, tolerance):
    if len(points) < 3:
        return points
    a, b = np.array(points[0]), np.array(points[-1])

    def away(p):
        t = np.clip(np.dot(np.subtract(p, a), b - a) / np.dot(b - a, b - a), 0, 1) if (a != b).any() else 0
        return round(float(np.linalg.norm(a + t * (b - a) - p)), 12)

    far, k = min((-away(p), p) for p in points[1:-1])
    if -far <= tolerance:
        return [points[0], points[-1]]
    k = points.index(k, 1)
    return plain_thin(points[:k + 1], tolerance)[:-1] + plain_thin(points[k:], tolerance)


def test_thinning_equals_the_plain_rule():
    rng = random.Random(1)
    for n in (2, 3, 10, 200):
        chain = list(dict.fromkeys((k * 0.1, rng.uniform(0, 0.5)) for k in range(n)))
        for closed in ([], chain[:1]):
            assert simplify.thin(chain + closed, 0.2) == plain_thin(chain + closed, 0.2)


def test_junctions_and_rings_stay(spark):
    cross = [(0, 0, 1, 0), (1, 0, 2, 0), (2, 0, 3, 0), (2, 0, 2, 1), (2, 1, 2, 2)]
    ring = [(0, 0, 0, 1), (0, 1, 1, 1), (1, 0, 1, 1), (0, 0, 1, 0)]
    rows = [(1, "cross", *map(float, p)) for p in cross] + [(1, "ring", *map(float, p)) for p in ring]
    got = simplify.simplified_routes(spark.createDataFrame(rows, "feed_id long, route_id string, lon1 double, lat1 double, lon2 double, lat2 double"), 0.5)
    found = {k: {tuple(r)[2:] for r in got.collect() if r.route_id == k} for k in ("cross", "ring")}
    assert found["cross"] == {(0, 0, 2, 0), (2, 0, 3, 0), (2, 0, 2, 2)}
    assert found["ring"] == {(0, 0, 0, 1), (0, 1, 1, 1), (1, 0, 1, 1), (0, 0, 1, 0)}


def test_calls_are_dealt_out_by_their_number(spark, monkeypatch, capsys):
    monkeypatch.setattr("transitlake.session.ROWS_PER_TASK", 1)
    fs = hand_feed(spark)
    n = fs.tables.stop_times.count()
    positions.completed_stop_times(fs.tables.trips, fs.tables.stop_times, fs.stop_points, fs.shape_lines).explain()
    plan = capsys.readouterr().out
    assert f", {n}), REPARTITION_BY_NUM" in plan and not [line for line in plan.splitlines() if "Exchange" in line and "trip_id" in line.split("hashpartitioning")[-1]]


def test_a_large_network_is_merged_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    segments = spark.range(200).selectExpr("1L AS feed_id", "'r' AS route_id", "id / 100D AS lon1", "0D AS lat1", "(id + 1) / 100D AS lon2", "0D AS lat2")
    pieces = network.line_union(segments)
    assert pieces.rdd.getNumPartitions() == 20 and pieces.count() == 200
