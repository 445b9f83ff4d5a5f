"""Travel times and vehicles under way against plain searches on made-up timetables."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from transitlake.operators import service, travel

CALLS = "feed_id long, trip_id string, stop_id string, stop_sequence string, arrival_time string, departure_time string, pickup_type string, drop_off_type string"
RUNNING = "feed_id long, service_date date, trip_id string, route_id string, shape_id string"


def clock(seconds):
    return f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"


@pytest.fixture(scope="module")
def timetable():
    rng = random.Random(6)
    rows = []
    for feed in (1, 2):
        for trip in range(60):
            at = rng.randint(7 * 3600, 11 * 3600)
            for k, stop in enumerate(rng.sample(range(40), 6)):
                at += rng.randint(-60, 600)  # some times run backwards
                rows.append((feed, f"t{trip}", f"s{stop}", str(k * 3), clock(at) if rng.random() < 0.9 else " ", clock(at + 20) if rng.random() < 0.9 else None,
                             rng.choice([None, "0", "0", "1"]), rng.choice([None, "0", "0", "1"])))
    return rows


def seconds(text):
    return sum(int(v) * 60 ** k for k, v in enumerate(reversed(text.split(":")))) if text and text.strip() else None


def test_arrivals_equal_a_plain_search(spark, timetable):
    running = spark.createDataFrame([(f, date(2026, 3, 2), f"t{k}", "r", None) for f in (1, 2) for k in range(55)], RUNNING)
    walks = [(f, a, b) for f in (1, 2) for x, y in ((3, 4), (4, 5), (8, 9), (20, 77)) for a, b in ((f"s{x}", f"s{y}"), (f"s{y}", f"s{x}"))]
    best = {(1, "s3"): 28800, (2, "s7"): 28800}
    calls = [(f, t, s, int(n), None if out == "1" else seconds(a), None if on == "1" else seconds(d)) for f, t, s, n, a, d, on, out in timetable if int(t[1:]) < 55]
    while True:
        before = dict(best)
        for f, t, s, n, _, leave in calls:
            if leave is not None and best.get((f, s), 10**9) <= leave:
                for g, u, stop, m, reach, _ in calls:
                    if (g, u) == (f, t) and m > n and reach is not None and reach >= leave:
                        best[f, stop] = min(reach, best.get((f, stop), 10**9))
        for f, a, b in walks:
            if (f, a) in best:
                best[f, b] = min(best[f, a] + 300, best.get((f, b), 10**9))
        if best == before:
            break
    df = spark.createDataFrame(timetable + timetable[:20], CALLS)
    start = spark.createDataFrame([(1, "s3", 28800), (2, "s7", 28800)], "feed_id long, stop_id string, arrival_s int")
    got = travel.earliest_arrivals(travel.timed_calls(running, df), start, spark.createDataFrame(walks, "feed_id long, from_stop_id string, to_stop_id string"), 300)
    assert {(r.feed_id, r.stop_id): r.arrival_s for r in got.collect()} == best
    assert len(best) > 40


def test_the_busiest_stop(spark):
    calls = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (1, "b"), (1, None), (1, None), (1, None), (2, "z")], "feed_id long, stop_id string")
    assert {tuple(r) for r in travel.busiest_stops(calls).collect()} == {(1, "a"), (2, "z")}


def test_vehicles_equal_a_count_at_every_second(spark, timetable):
    running = spark.createDataFrame([(f, date(2026, 3, 2), f"t{k}", f"r{k % 3}", None) for f in (1, 2) for k in range(60)], RUNNING)
    modes = spark.createDataFrame([(f, f"r{k}", m) for f in (1, 2) for k, m in ((0, "Bus"), (1, "Tram"))], "feed_id long, route_id string, route_type_name string")
    got = service.vehicles_in_service(running, spark.createDataFrame(timetable + timetable[:30], CALLS), modes).collect()
    spans = []
    for f in (1, 2):
        for k in range(60):
            trip = sorted((r for r in timetable if r[:2] == (f, f"t{k}")), key=lambda r: int(r[3]))
            start, end = seconds(trip[0][5]), seconds(trip[-1][4])
            if k % 3 < 2 and start is not None and end is not None and start < end:
                spans.append((f, ("Bus", "Tram")[k % 3], start, end))
    expected = set()
    for f, mode in {s[:2] for s in spans}:
        now = 0
        for second in range(24 * 3600):
            n = sum(a <= second < b for g, m, a, b in spans if (g, m) == (f, mode)) if any(second in s[2:] for s in spans if s[:2] == (f, mode)) else now
            if n != now:
                expected.add((f, mode, second, n))
            now = n
    assert {(r.feed_id, r.type, r.from_s, r.n_vehicles) for r in got} == expected


def test_absurd_hours_are_no_time(spark):
    rows = [("9999999999999999:00:00", None), ("99999999999:00:00", None), (" 7:00:05 ", 25205), ("24:00:00", 86400), ("1:60:00", None), (None, None)]
    df = spark.createDataFrame(rows, "t string, s long").select(service.seconds_of_day("t").alias("got"), F.col("s"))
    assert all(r.got == r.s for r in df.collect())
