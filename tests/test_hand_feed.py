import pytest

from tests.feeds import hand_feed

U = 1113.194908  # metres per 0.01 degree of longitude on the equator


@pytest.fixture(scope="module")
def fs(spark):
    return hand_feed(spark)


def test_stop_spacing(fs):
    rows = {r.route_id: r for r in fs.stop_spacing.collect()}
    assert set(rows) == {"007", "A", "B", "E", "F"}
    expect = {"007": (2, 2 * U), "A": (4, 2 * U), "B": (2, 3 * U), "E": (1, U), "F": (2, None)}
    for rid, (stops, length) in expect.items():
        r = rows[rid]
        assert r.type in ("Bus", "Tram, Streetcar, Light rail")
        assert r.stopsNumber == stops
        if length is None:
            assert r.Length is None and r.stopsByRouteLength is None
        else:
            assert r.Length == pytest.approx(length, abs=0.01)
            assert r.stopsByRouteLength == pytest.approx(length / stops, abs=0.01)


def test_layer_keeps_unknown_mode_and_drops_unmapped(fs):
    layer = {r.route_id: r for r in fs.spatial_routes.collect()}
    assert set(layer) == {"007", "A", "B", "D", "E", "F"}
    assert layer["F"].has_line is False and layer["A"].n_shapes == 2
    typed = {r.route_id for r in fs.routes_with_type.collect()}
    assert typed == {"007", "A", "B", "E", "F"}


def test_mode_totals(fs):
    km = {r.route_type_name: r for r in fs.network_km_by_type.collect()}
    assert km["Bus"].routesNumber == 4
    assert km["Bus"].lenghtKm == pytest.approx(5.566, abs=1e-3)
    assert km["Tram, Streetcar, Light rail"].lenghtKm == pytest.approx(3.340, abs=1e-3)
    stops = {r.type: r.stopsNumber for r in fs.stops_by_type.collect()}
    assert stops == {"Bus": 9, "Tram, Streetcar, Light rail": 2}


def test_representative_trips(fs):
    winners = {(r.route_id, r.direction_id): (r.trip_id, r.num) for r in fs.longest_trip.collect()}
    assert winners[("007", None)] == ("g1", 2)
    assert winners[("B", 0)] == ("b1", 4)
    assert winners[("E", 0)] == ("e1", 1)


def test_union_pieces_cover_each_stretch_once(fs):
    pieces = [r for r in fs.route_line_union.collect() if r.route_id == "B"]
    spans = sorted((p.lon1, p.lon2) for p in pieces)
    assert spans == [(0.0, 0.01), (0.01, 0.02), (0.02, 0.03)]


def test_multilinestring_covers_merged_length(fs, spark):
    from transitlake.functions.geodesy import with_geodesic_m
    geoms = {r.route_id: r for r in fs.as_multilinestring.collect()}
    assert geoms["F"].geometry is None and geoms["F"].srid == 4326
    segs = [(rid, a.lon, a.lat, b.lon, b.lat) for rid, g in geoms.items() if g.geometry
            for part in g.geometry for a, b in zip(part, part[1:])]
    df = spark.createDataFrame(segs, "r string, a double, b double, c double, d double")
    total = {r.r: 0.0 for r in df.select("r").distinct().collect()}
    for r in with_geodesic_m(df, "a", "b", "c", "d").collect():
        total[r.r] += r.length_m
    lengths = {r.route_id: r.length_m for r in fs.route_geodesic_length.collect()}
    for rid, t in total.items():
        assert t == pytest.approx(lengths[rid], abs=1e-6)


def test_long_steep_and_finely_written_segments_are_cut_where_vertices_lie_on_them(spark):
    from transitlake.operators.network import route_line_union
    lines = {
        "around": [(-170.0, -80.0, 170.0, 80.0), (0.0, 0.0, 17.0, 8.0), (0.0, 0.0, 17.0, 8.0000001)],
        "steep": [(1.0, 0.0, 1.0000002, 2.0), (1.0000001, 1.0, 1.5, 1.0)],
        "fine": [(0.0, 0.0, 0.00000003, 0.00000003), (0.00000001, 0.00000001, 0.1, 0.0), (0.00000001, 0.00000002, 0.1, 0.0)],
    }
    rows = [(1, name, *s) for name, part in lines.items() for s in part]
    df = spark.createDataFrame(rows, "feed_id long, route_id string, lon1 double, lat1 double, lon2 double, lat2 double")
    pieces = {}
    for r in route_line_union(df).collect():
        pieces.setdefault(r.route_id, set()).add((r.lon1, r.lat1, r.lon2, r.lat2))
    assert pieces["around"] == {(-170.0, -80.0, 0.0, 0.0), (0.0, 0.0, 17.0, 8.0), (17.0, 8.0, 170.0, 80.0), (0.0, 0.0, 17.0, 8.0000001)}
    assert {(1.0, 0.0, 1.0000001, 1.0), (1.0000001, 1.0, 1.0000002, 2.0)} < pieces["steep"] and len(pieces["steep"]) == 3
    assert (0.0, 0.0, 0.00000001, 0.00000001) in pieces["fine"] and len(pieces["fine"]) == 4
