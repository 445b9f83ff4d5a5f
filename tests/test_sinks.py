import csv
import io
import json
import xml.etree.ElementTree as ET

import pytest

from tests.feeds import STOPS, hand_feed
from transitlake.operators.routes import distinct_routes
from transitlake.sinks import maps, reports


@pytest.fixture(scope="module")
def fs(spark):
    return hand_feed(spark)


def test_stops_geojson_round_trip(fs):
    feats = {r.stop_id: json.loads(r.feature) for r in maps.stops_geojson(fs.tables.stops).collect()}
    assert len(feats) == len(STOPS)
    names = {s[0]: s[2] for s in STOPS}
    for sid, f in feats.items():
        assert f["type"] == "Feature"
        assert f["properties"]["stop_name"] == names[sid]
    assert feats["s1"]["geometry"] == {"type": "Point", "coordinates": [0.0, 0.0]}
    assert feats["s4"]["geometry"] is None and feats["s6"]["geometry"] is None
    assert feats["s5"]["geometry"]["coordinates"] == [0.01, 0.001]


def test_stops_kml_round_trip(fs):
    rows = maps.stops_kml(fs.tables.stops, fs.stop_points).collect()
    by_id = {r.stop_id: ET.fromstring(r.placemark) for r in rows}
    names = {s[0]: s[2] for s in STOPS}
    for sid, el in by_id.items():
        desc = el.find("description")
        assert (desc.text if desc is not None else None) == names[sid]
    assert by_id["s5"].find("Point/coordinates").text == "0.01,0.001"
    assert by_id["s4"].find("Point") is None


def test_routes_geojson_and_kml(fs):
    feats = {r.route_id: json.loads(r.feature)
             for r in maps.routes_geojson(distinct_routes(fs.tables.routes), fs.as_multilinestring).collect()}
    assert set(feats) == {"007", "A", "B", "D", "E", "F"}
    assert feats["F"]["geometry"] is None
    assert feats["B"]["geometry"]["type"] == "MultiLineString"
    pts = {tuple(p) for part in feats["B"]["geometry"]["coordinates"] for p in part}
    assert pts == {(0.0, 0.0), (0.01, 0.0), (0.02, 0.0), (0.03, 0.0)}
    marks = {r.route_id: ET.fromstring(r.placemark) for r in maps.routes_kml(fs.spatial_routes, fs.as_multilinestring).collect()}
    assert marks["A"].find("name").text == "A"
    assert marks["A"].find("MultiGeometry/LineString/coordinates") is not None


def test_geojson_document_parses(fs, spark, tmp_path):
    items = maps.stops_geojson(fs.tables.stops)
    lines = maps.document_lines(items, "stop_id", "feature", maps.GEOJSON_HEAD, maps.GEOJSON_TAIL, ",")
    maps.write_lines(lines, str(tmp_path / "stops.geojson"))
    files = list((tmp_path / "stops.geojson").glob("feed_id=1/part-*"))
    text = "".join(f.read_text() for f in files)
    doc = json.loads(text)
    assert len(doc["features"]) == len(STOPS)


def test_reports_csv_parses(fs):
    lines = reports.reports_csv(fs.reports(), fs.report_feeds).collect()
    per = {}
    for r in sorted(lines, key=lambda r: (r.report, r.line_no)):
        per.setdefault(r.report, []).append(r.line)
    rows = list(csv.reader(io.StringIO("\n".join(per["z_Stops_by_route_length"]))))
    assert rows[0] == ["route_id", "type", "stopsNumber", "Length", "stopsByRouteLength"]
    assert [r[0] for r in rows[1:]] == ["007", "A", "B", "E", "F"]
    assert rows[-1][3] == "" and rows[1][2] == "2"
    km = list(csv.reader(io.StringIO("\n".join(per["z_Transit_system_in_km"]))))
    # Ordered by description: "Any light rail ..." sorts before "Used for ...".
    assert km[1][0] == "Tram, Streetcar, Light rail"
    assert km[2][0] == "Bus" and float(km[2][3]) == pytest.approx(5.56597454, abs=1e-6)


def test_markdown_layout(fs):
    md = reports.report_markdown(fs.reports(), fs.report_feeds)
    lines = [r.line for r in sorted(md.where("report = 'z_StopsNumber_by_Type'").collect(), key=lambda r: r.line_no)]
    assert lines == [
        "type                       |stopsNumber",
        ":--------------------------|:----------",
        "Bus                        |9",
        "Tram, Streetcar, Light rail|2",
    ]


def test_feed_document_order(fs):
    md = reports.report_markdown(fs.reports(), fs.report_feeds)
    doc = [r.line for r in sorted(reports.feed_report_document(md, fs.report_feeds).collect(), key=lambda r: r.line_no)]
    titles = [l for l in doc if l.startswith("## ")]
    assert titles == ["## Transit system length in km", "## Number of routes by types",
                      "## Number of stops by type", "## Number of stops by route",
                      "## Average distance between stops in m"]
    assert doc[:2] == ["## Transit system length in km", ""]
    assert doc[2].startswith("route_type_name") and doc[2].endswith("|routesNumber|lenghtKm")
    assert doc.count("----------") == 5


def test_any_table_can_be_a_report(spark, tmp_path):
    from transitlake.plans.jobs import export_reports
    rows = [(1, "b|c", 10, None, True), (1, "a\r\nb", 9, 0.5, False), (1, "a\r\nb", 9, 0.5, False), (2, None, None, None, None)]
    table = spark.createDataFrame(rows, "feed_id long, `odd.name` string, n int, x double, y boolean")
    lines = export_reports({"mine": table}, str(tmp_path)).collect()
    text = lambda feed, kind: [r.line for r in sorted(lines, key=lambda r: r.line_no) if (r.feed_id, r.format) == (feed, kind)]
    assert text(1, "csv") == ["odd.name,n,x,y", '"a\r\nb",9,0.5,false', '"a\r\nb",9,0.5,false', "b|c,10,,true"]
    assert text(1, "md") == ["odd.name|n |x  |y", ":-------|:-|:--|:----", "a b     |9 |0.5|false", "a b     |9 |0.5|false", "b\\|c    |10|   |true"]
    assert text(2, "csv") == ["odd.name,n,x,y", ",,,"]
    assert len(list((tmp_path / "custom" / "md").glob("report=mine/feed_id=*/part-*"))) == 2


def test_many_small_documents_are_written_by_many_tasks(spark, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    usual, tasks = spark.conf.get(setting), maps.DOCUMENT_TASKS * spark.sparkContext.defaultParallelism
    items = spark.createDataFrame([(i, "s", "{}") for i in range(100)], "feed_id long, stop_id string, feature string")
    try:
        spark.conf.set(setting, tasks)
        maps.write_lines(maps.document_lines(items, "stop_id", "feature", "[", "]"), str(tmp_path / "d"))
    finally:
        spark.conf.set(setting, usual)
    files = list((tmp_path / "d").glob("feed_id=*/part-*"))
    assert len(files) == 100 and {f.read_text() for f in files} == {"[\n{}\n]\n"}
    assert len({f.name.split("-")[1] for f in files}) > tasks / 2
