"""Results over a folder of feed tables, with values worked out by hand for one made-up feed."""

import pytest

from tests.feeds import hand_feed
from transitlake.plans import queries as Q
from transitlake.tables import FEED_TABLES

DEGREE_KM = 111.3194908  # along the equator


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feeds"))
    tables = hand_feed(spark).tables
    for name in FEED_TABLES:
        df = tables.table(name)
        (df.unionByName(df) if name in ("routes", "trips", "shapes") else df).write.parquet(f"{path}/{name}.parquet")  # copies count once
    return path


def test_shape_lines(spark, folder):
    got = {r.shape_id: (r.n_points, r.line and [(p.lon, p.lat) for p in r.line]) for r in Q.shape_lines(spark, folder).collect()}
    assert got["out"] == (3, [(0.0, 0.0), (0.01, 0.0), (0.02, 0.0)])  # 10 comes after 2
    assert got["back"] == (3, [(0.02, 0.0), (0.01, 0.0), (0.0, 0.0)]) and got["dot"] == (1, None)
    assert len(got) == 6


def test_ordered_shape_points(spark, folder):
    got = [(r.position, r.seq, r.lon) for r in Q.ordered_shape_points(spark, folder).where("shape_id = 'out'").orderBy("position").collect()]
    assert got == [(1, 1, 0.0), (2, 2, 0.01), (3, 10, 0.02)]


def test_lines_of_routes(spark, folder):
    drawn = {(r.route_id, r.shape_id) for r in Q.route_shape_lines(spark, folder).collect()}
    assert drawn == {("A", "out"), ("A", "back"), ("B", "west"), ("B", "east"), ("D", "stub"), ("E", "stub"), ("F", "dot"), ("007", "out"), ("X", "out")}
    known = Q.known_route_lines(spark, folder).collect()
    assert {(r.route_id, r.shape_id) for r in known} == drawn - {("X", "out")} and len(known) == 8


def test_route_length_km(spark, folder):
    got = {r.route_id: (r.length_m, r.length_km) for r in Q.route_length_km(spark, folder).collect()}
    # A's way back covers its way out, and B's two lines overlap from 0.01 to 0.02.
    for route, degrees in {"A": 0.02, "B": 0.03, "D": 0.01, "007": 0.02}.items():
        assert got[route] == (pytest.approx(degrees * DEGREE_KM * 1000, rel=1e-6), pytest.approx(degrees * DEGREE_KM, rel=1e-6))
    assert got["F"] == (None, None) and "C" not in got


def test_ordered_route_stops(spark, folder):
    got = [(r.position, r.direction_id, r.trip_id, r.stop_id) for r in Q.ordered_route_stops(spark, folder).where("route_id = 'A'").orderBy("position").collect()]
    assert got == [(1, 0, "a1", "s1"), (2, 0, "a1", "s2"), (3, 0, "a1", "s3"), (4, 1, "a3", "s3"), (5, 1, "a3", "s4"), (6, 1, "a3", "s1")]


def test_ordered_report(spark, folder):
    got = {}
    for r in Q.ordered_report(spark, folder).orderBy("report", "position").collect():
        got.setdefault(r.report, []).append((r.position, r.group_key))
    routes = [(1, "007"), (2, "A"), (3, "B"), (4, "E"), (5, "F")]
    assert got["z_StopsNumber_by_Route"] == got["z_Stops_by_route_length"] == routes
    assert [p for p, _ in got["z_StopsNumber_by_Type"]] == [1, 2] and len(got) == 5
    assert all(k == sorted(k, key=lambda v: v[1]) for k in got.values())


def test_summaries(spark, folder):
    assert {r.route_id for r in Q.route_summary(spark, folder).collect()} == {"007", "A", "B", "E", "F"}
    assert max(Q.longest_routes(spark, folder).collect(), key=lambda r: r.length_m or 0).route_id == "B"
