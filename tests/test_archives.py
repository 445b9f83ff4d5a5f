"""Archives built by the tests: all feeds, names and damage in them are made up."""

import io
import json
import zipfile

import pytest

from tests.feeds import ROUTES, SHAPES, STOPS, TRIPS
from transitlake.plans import archives as A
from transitlake.plans.store import read_feeds
from transitlake.sources.archives import table_members


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def _archives(spark, contents):
    return spark.createDataFrame([(k, bytearray(c) if c is not None else None) for k, c in contents.items()], "archive_id long, content binary")


FIRST = {
    "routes.txt": "﻿route_id,route_type,route_long_name,colour\r\nR1,3,\"Main \"\"A\"\" line,\r\nnorth\",red\r\nR1,3,\"Main \"\"A\"\" line,\r\nnorth\",red\r\n\r\n",
    "old/routes.txt": "route_id\nGONE\n",
    "shapes.txt": "",
    "../notes.txt": "a,b\n1,\n",
    "Stops.TXT": "stop_id\nS\n",
    "__MACOSX/._stops.txt": "x\n",
}


@pytest.fixture
def contents():
    good = _zip(FIRST)
    text = b"shape_id\n" + b"S" * 50
    broken = bytearray(_zip({"shapes.txt": text}))
    broken[broken.index(text) + 20] ^= 0xFF  # deliberately damaged
    return {1: good, 2: _zip({"feed/shapes.txt": "shape_id\nS\n", "feed/routes.txt": "route_long_name,route_id\nBeach road,R1\n"}),
            3: good[:-30], 4: _zip({"routes.txt": "route_id\nR1\n"}), 5: bytes(broken), 6: b"", 7: None, 8: b"<html>not found</html>"}


EXPECTED = {
    (1, "accepted", "routes", 1, 4), (1, "accepted", "shapes", 0, 0), (1, "accepted", "notes", 1, 1),
    (2, "accepted", "routes", 1, 2), (2, "accepted", "shapes", 1, 1), (4, "no_shapes", None, None, None),
    *((k, "unreadable", None, None, None) for k in (3, 5, 6, 7, 8)),
}


def test_of_several_members_the_one_outside_folders_loads():
    assert table_members(["a/x.txt", "x.txt", "../y.txt", ".z.txt", "Z.TXT", "d/"]) == {"x": "x.txt", "y": "../y.txt"}


def test_archives_load_and_load_again(spark, tmp_path, contents):
    out = str(tmp_path)
    rows = A.archive_ingest(spark, _archives(spark, contents), out).collect()
    assert {tuple(r) for r in rows} == EXPECTED and len(rows) == len(EXPECTED)
    route = read_feeds(spark, f"{out}/tables/routes").where("feed_id = 1").first()
    assert route.route_long_name == 'Main "A" line,\r\nnorth' and route.agency_id is None and route.other_fields == {"colour": "red"}
    again = A.archive_ingest(spark, _archives(spark, {1: contents[4]}), out).collect()
    assert [tuple(r) for r in again] == [(1, "no_shapes", None, None, None)]
    assert [r.feed_id for r in read_feeds(spark, f"{out}/tables/routes").collect()] == [2]


def test_stream_goes_on_where_it_stopped(spark, tmp_path, contents):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for part in ([5, 2, 3], [1, 4]):
        _archives(spark, {k: contents[k] for k in part}).coalesce(1).write.mode("append").parquet(inbox)
        arrivals = spark.readStream.schema("archive_id long, content binary").parquet(inbox)
        rows = A.archive_ingest_stream(arrivals, out, str(tmp_path / "checkpoint")).collect()
    assert {(r.archive_id, r.status, tuple(r.tables), r.n_rows) for r in rows} == {
        (1, "accepted", ("notes", "routes", "shapes"), 2), (2, "accepted", ("routes", "shapes"), 2),
        (3, "unreadable", (), 0), (4, "no_shapes", (), 0), (5, "unreadable", (), 0)}


def _csv(header, rows):
    return "\n".join([header, *(",".join('"' + (v or "").replace('"', '""') + '"' for v in r) for r in rows)])


def test_reports_and_maps_of_archives_that_share_ids(spark, tmp_path):
    feed = {
        "routes.txt": _csv("route_id,route_type", ROUTES),
        "shapes.txt": _csv("shape_id,shape_pt_sequence,shape_pt_lon,shape_pt_lat", SHAPES),
        "trips.txt": _csv("trip_id,route_id,direction_id,shape_id", [t[:4] for t in TRIPS]),
        "stop_times.txt": _csv("trip_id,stop_id,stop_sequence", [(t[0], s, str(k)) for t in TRIPS for k, s in enumerate(t[4].split())]),
        "stops.txt": _csv("stop_id,stop_code,stop_name,stop_lon,stop_lat", STOPS),
    }
    half = feed | {"routes.txt": _csv("route_id,route_type", ROUTES[:1])}
    rows = A.archive_reports(spark, _archives(spark, {1: _zip(feed), 2: _zip(half), 3: b""}), str(tmp_path)).collect()
    spacing = {(r.archive_id, r.group_key): (r.n, r.amount) for r in rows if r.report == "z_Stops_by_route_length"}
    assert {k for _, k in spacing if _ == 1} == {"007", "A", "B", "E", "F"} and [k for k in spacing if k[0] == 2] == [(2, "A")]
    assert spacing[1, "A"] == spacing[2, "A"] == (4, pytest.approx(2 * 1113.194908 / 4, abs=0.01)) and spacing[1, "F"] == (2, None)
    assert {r.archive_id for r in rows} == {1, 2} and len({(r.archive_id, r.report, r.group_key) for r in rows}) == len(rows)
    document = "".join(p.read_text() for p in (tmp_path / "maps" / "stops.geojson").glob("feed_id=2/part-*"))
    assert len(json.loads(document)["features"]) == len(STOPS)
