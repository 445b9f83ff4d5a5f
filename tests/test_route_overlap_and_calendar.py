"""Summed shape lengths against merged lengths, and the calendar span, on hand-built rows."""

import datetime as dt

import pytest

from tests.feeds import hand_feed
from transitlake.operators import shapes as S
from transitlake.operators.calendar import feed_calendar_span
from transitlake.operators.summary import shape_lengths_by_route

U = 1113.194908  # metres per 0.01 degree of longitude on the equator


def test_shape_lengths_by_route(spark):
    fs = hand_feed(spark)
    got = {r.route_id: r for r in shape_lengths_by_route(
        fs.mapped_pairs, S.shape_lengths(fs.shape_points), fs.spatial_routes, fs.route_geodesic_length).collect()}
    # A runs out and back over the same track; B's two shapes overlap by one
    # hundredth of a degree; D and E use one short shape; F has no line.
    expect = {"A": (2, 4 * U, 2 * U), "B": (2, 4 * U, 3 * U), "D": (1, U, U), "E": (1, U, U),
              "007": (1, 2 * U, 2 * U)}
    assert set(got) == set(expect)
    for rid, (n, summed, merged) in expect.items():
        r = got[rid]
        assert r.n_shapes == n
        assert r.shapes_length_m == pytest.approx(summed, abs=0.01)
        assert r.length_m == pytest.approx(merged, abs=0.01)
        assert r.shared_m == pytest.approx(summed - merged, abs=0.01)


def test_feed_calendar_span(spark):
    # Made-up service patterns: feed 1 has a good pattern, one that never
    # runs, one ending before it starts and one with an impossible date;
    # feed 2 only has an added and a removed day; feed 3 has nothing usable.
    w = ("1", "1", "1", "1", "1", "0", "0")
    none = ("0",) * 7
    calendar = spark.createDataFrame([
        (1, "WK", *w, "20260105", "20260630"),
        (1, "WK", *w, "20260105", "20260630"),
        (1, "OFF", *none, "20250101", "20271231"),
        (1, "BACK", *w, "20260901", "20260801"),
        (1, "BAD", *w, "20260230", "20261301"),
        (1, "SUN", "0", "0", "0", "0", "0", "0", " 1 ", " 20251220 ", "20260110"),
        (3, "X", *none, "20260101", "20260102"),
    ], "feed_id long, service_id string, monday string, tuesday string, wednesday string, thursday string, "
       "friday string, saturday string, sunday string, start_date string, end_date string")
    dates = spark.createDataFrame([
        (1, "WK", "20260704", "1"), (1, "WK", "20260101", "2"),
        (2, "EX", "20260315", "1"), (2, "EX", "20260101", "2"), (2, "EX", "2026-03-20", "1"),
    ], "feed_id long, service_id string, date string, exception_type string")
    got = {r.feed_id: (r.first_service_date, r.last_service_date, r.n_services)
           for r in feed_calendar_span(calendar, dates).collect()}
    assert got == {
        1: (dt.date(2025, 12, 20), dt.date(2026, 7, 4), 2),
        2: (dt.date(2026, 3, 15), dt.date(2026, 3, 15), 1),
        3: (None, None, 0),
    }
