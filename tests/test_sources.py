import datetime as dt

from transitlake.functions.values import as_date, as_double, as_int, as_long
from transitlake.sources.manifest import require_tables, unpack_feeds
from pyspark.sql import functions as F


def _feeds(spark):
    # Made-up archive manifests.
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "src-a", "a.zip", ["routes.txt", "shapes.txt", "../readme.txt", "Stops.TXT",
                               "__MACOSX/._stops.txt", "gtfs/trips.txt"], [1, 2, 3, 4, 5, 6], t, t),
        (2, "src-b", "b.zip", ["routes.txt", "stops.txt", "trips.txt", "stop_times.txt"], [1, 2, 3, 4], t, t),
    ]
    return spark.createDataFrame(rows, "feed_id long, source_id string, archive_name string, members array<string>, "
                                       "member_bytes array<long>, published_at timestamp, received_at timestamp")


def test_unpack_feeds_names(spark):
    rows = {(r.feed_id, r.position): r for r in unpack_feeds(_feeds(spark)).collect()}
    assert rows[(1, 2)].base_name == "readme.txt" and rows[(1, 2)].table_name == "readme"
    assert rows[(1, 3)].table_name is None and rows[(1, 4)].table_name is None
    assert rows[(1, 5)].base_name == "trips.txt" and rows[(1, 5)].size_bytes == 6


def test_require_tables(spark):
    rows = {r.feed_id: r for r in require_tables(_feeds(spark)).collect()}
    assert rows[1].accepted and rows[1].missing == ["stop_times.txt", "stops.txt"]
    assert not rows[2].accepted and rows[2].missing == ["shapes.txt"]


def test_value_parsing(spark):
    vals = [" 3", "007", "1.5", "abc", "", None, "NaN", "inf", "1e3", "99999999999", "20260230", "20260228"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r for r in df.select("v", as_int("v").alias("i"), as_long("v").alias("l"),
                                      as_double("v").alias("d"), as_date("v").alias("t")).collect()}
    assert got[" 3"].i == 3 and got["007"].l == 7 and got["1.5"].l is None and got["1.5"].d == 1.5
    assert got["NaN"].d is None and got["inf"].d is None and got["1e3"].d == 1000.0
    assert got["99999999999"].i is None and got["99999999999"].l == 99999999999
    assert got["20260230"].t is None and got["20260228"].t == dt.date(2026, 2, 28)
