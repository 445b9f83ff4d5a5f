"""Whole jobs on small hand-made feeds, written more than once to one folder."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.feeds import hand_feed
from transitlake.plans import jobs, store
from transitlake.plans.store import distinct_rows, read_feeds, write_feeds
from transitlake.tables import FEED_TABLES, FrameTables


def _tables(spark, feed_id):
    return hand_feed(spark, feed_id).tables


def _both(a, b):
    return FrameTables(a.spark, {n: a.table(n).unionByName(b.table(n)) for n in FEED_TABLES})


def _manifest(spark, ids):
    members = ["routes.txt", "shapes.txt", "stop_times.txt", "stops.txt", "trips.txt"]
    return spark.createDataFrame([(i, members) for i in ids], "feed_id long, members array<string>")


def _documents(out):
    return {p.split("/part-")[0]: open(p, encoding="utf-8").read()
            for p in glob.glob(f"{out}/reports/**/part-*", recursive=True) if "/tables/" not in p}


def test_writing_a_feed_again_replaces_only_that_feed(spark, tmp_path):
    path = str(tmp_path / "t")
    feeds = lambda *ids: spark.createDataFrame([(i,) for i in ids], "feed_id long")
    rows = lambda *r: spark.createDataFrame(r, "feed_id long, x string")
    assert read_feeds(spark, path).count() == 0
    write_feeds(rows((1, "a"), (1, "b")), path, feeds(1))
    write_feeds(rows((2, "c")), path, feeds(2))
    assert sorted(map(tuple, read_feeds(spark, path).select("feed_id", "x").collect())) == [(1, "a"), (1, "b"), (2, "c")]
    write_feeds(rows((1, "a")).where("false"), path, feeds(1))
    assert [tuple(r) for r in read_feeds(spark, path).select("feed_id", "x").collect()] == [(2, "c")]
    assert dict(read_feeds(spark, path).dtypes)["feed_id"] == "bigint"


def test_a_large_feed_is_stored_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 500)
    rows = spark.createDataFrame([(1, str(k % 2000), None if k % 2 else "even") for k in range(4000)], "feed_id long, x string, y string")
    dealt = distinct_rows(rows)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 8 and max(sizes) < 1000
    path = str(tmp_path / "t")
    write_feeds(dealt, path, rows)
    stored = read_feeds(spark, path)
    assert stored.columns == ["feed_id", "x", "y"] and stored.exceptAll(rows.distinct()).isEmpty() and stored.count() == 2000


def test_reports_of_an_earlier_feed_keep_their_files(spark, tmp_path):
    out = str(tmp_path)
    first = {(r.report): r for r in jobs.network_reports(spark, _tables(spark, 1), out).collect()}
    before = _documents(out)
    after = jobs.network_reports(spark, _tables(spark, 2), out).collect()
    assert len(first) == 5 and {r.feed_id for r in after} == {1, 2} and len(after) == 10
    assert all(r.csv_lines == r.n_rows + 1 == first[r.report].csv_lines for r in after)
    assert before == {k: v for k, v in _documents(out).items() if k in before}


def test_layers_have_all_columns_and_geometry(spark, tmp_path):
    tables = _tables(spark, 3)
    counts = {r.table_name: r.n_rows for r in jobs.feed_tables_store(spark, tables, str(tmp_path)).collect()}
    assert counts["stops"] == counts["stops_layer"] == 6 and "agency" not in counts
    stops = read_feeds(spark, f"{tmp_path}/tables/stops_layer")
    routes = read_feeds(spark, f"{tmp_path}/tables/routes_layer")
    assert set(tables.stops.columns) <= set(stops.columns) and set(tables.routes.columns) <= set(routes.columns)
    assert stops.where("geometry IS NULL").count() == 2 and {r.srid for r in stops.collect()} == {4326}


def test_run_goes_on_with_the_feeds_that_a_stop_left(spark, tmp_path, monkeypatch):
    tables, feeds, out = _both(_tables(spark, 1), _tables(spark, 2)), _manifest(spark, [1, 2]), str(tmp_path)
    group, done = jobs._run_group, []

    def stops_after_one(session, some, part, folder, ids):
        if done:
            raise RuntimeError("stopped")
        done.extend(r.feed_id for r in ids.collect())
        group(session, some, part, folder, ids)

    monkeypatch.setattr(jobs, "_run_group", stops_after_one)
    monkeypatch.setattr(F, "xxhash64", lambda c: F.col(c))  # one feed in each group
    with pytest.raises(RuntimeError):
        jobs.feed_run(spark, feeds, tables, out, feeds_per_group=1)
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{out}/reports/csv/**/part-*", recursive=True)}
    monkeypatch.setattr(jobs, "_run_group", group)
    rows = jobs.feed_run(spark, feeds, tables, out, feeds_per_group=1).collect()
    assert before and all(os.stat(p).st_mtime_ns == t for p, t in before.items())
    by = {i: sorted((r.output, r.n_rows) for r in rows if r.feed_id == i) for i in (1, 2)}
    assert by[1] == by[2] and len(by[1]) == 8 and dict(by[1])["stops_layer"] == 6


def test_run_reads_the_tables_once_for_all_groups(spark, tmp_path, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    both = _both(_tables(spark, 1), _tables(spark, 2))
    calendar = spark.createDataFrame([(1, "w"), (2, "w")], "feed_id long, service_id string")
    tables = FrameTables(spark, {n: both.table(n) for n in FEED_TABLES} | {"calendar": calendar.mapInArrow(counted, calendar.schema)})
    stored = {}

    def loads(session, feeds, part, folder, ids):
        stored[ids.first().feed_id] = {n: part.table(n).count() for n in FEED_TABLES}

    monkeypatch.setattr(jobs, "_run_group", loads)
    monkeypatch.setattr(jobs, "run_summary", lambda *_: None)
    monkeypatch.setattr(F, "xxhash64", lambda c: F.col(c))  # one feed in each group
    jobs.feed_run(spark, _manifest(spark, [1, 2]), tables, str(tmp_path), feeds_per_group=1)
    assert read.value == 2 and stored[1] == stored[2] and stored[1]["stops"] == 6 and stored[1]["calendar"] == 1
