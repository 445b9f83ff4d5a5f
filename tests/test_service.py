"""Days of service, vehicle kilometres and frequency of a small made-up feed."""

from datetime import date

import pytest

from tests.feeds import hand_feed
from transitlake.operators import service as V
from transitlake.operators import shapes as S

WEEK = "feed_id long, service_id string, " + ", ".join(f"{d} string" for d in V.WEEKDAYS) + ", start_date string, end_date string"


@pytest.fixture(scope="module")
def days(spark):
    # 2026-03-02 is a Monday.
    weekly = spark.createDataFrame([
        (1, "WK", "1", " 1", "0", "0", "0", "0", "0", "20260302", " 20260309 "),
        (1, "BAD", "1", "1", "1", "1", "1", "1", "1", "20260230", "20260309")], WEEK)
    single = spark.createDataFrame([
        (1, "WK", "20260304", "1"), (1, "WK", "20260303", "2"), (1, "WK", "20260304", "1"), (1, "WK", "20260305", "1"),
        (1, "WK", "20260305", "2"), (1, "ONLY", "20260306", "1"), (1, "WK", "n/a", "1")], "feed_id long, service_id string, date string, exception_type string")
    return V.service_days(weekly, single)


def test_service_days(days):
    assert {(r.service_id, r.service_date) for r in days.collect()} == {
        ("WK", date(2026, 3, 2)), ("WK", date(2026, 3, 4)), ("WK", date(2026, 3, 9)), ("ONLY", date(2026, 3, 6))}


def test_daily_service_km(spark, days):
    fs = hand_feed(spark)
    trips = fs.tables.trips.unionByName(fs.tables.trips)  # copies count once
    rows = V.daily_service_km(trips, days, fs.routes_with_type, S.shape_lengths(fs.shape_points)).collect()
    assert len(rows) == 6
    for r in rows:
        expected = (7, 1, 0.01113194908 * 100 * (5 * 2 + 1)) if r.type == "Bus" else (2, 0, 4 * 1.113194908)
        assert (r.n_trips, r.n_no_line) == expected[:2] and r.vehicle_km == pytest.approx(expected[2], abs=1e-4)


def test_route_frequency(spark, days):
    fs = hand_feed(spark)
    times = {"a1": "7:00:00", "a2": "25:30:00", "g1": "08:00:00", "g2": "bad"}
    rows = [(1, t, s, h) for t, h in times.items() for s, h in (("2", "23:00:00"), ("1", h))]
    calls = spark.createDataFrame(rows, "feed_id long, trip_id string, stop_sequence string, departure_time string")
    got = {(r.route_id, r.direction_id): tuple(r)[4:] for r in V.route_frequency(fs.tables.trips, calls, days, fs.routes_with_type).collect()}
    assert got["A", 0] == (2, 25200, 91800, 66600.0, 66600) and got["A", 1] == (1, None, None, None, None)
    assert got["007", None] == (2, 28800, 28800, None, None) and len(got) == 6
