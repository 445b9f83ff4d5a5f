"""Changes between two versions of a made-up feed."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.feeds import hand_feed
from transitlake.plans import queries as Q
from transitlake.tables import FEED_TABLES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Feed 2 follows feed 1: route B is gone, 007 is called 008, and A lost its trip back. Feed 3 is another publisher's only one."""
    path = str(tmp_path_factory.mktemp("feeds"))
    old, new, other = (hand_feed(spark, k).tables for k in (1, 2, 3))
    for name in FEED_TABLES:
        df = new.table(name)
        if name in ("routes", "trips"):
            df = df.where("route_id <> 'B'").withColumn("route_id", F.when(F.col("route_id") == "007", "008").otherwise(F.col("route_id")))
        if name == "trips":
            df = df.where("trip_id <> 'a3'")
        old.table(name).unionByName(df).unionByName(other.table(name)).write.parquet(f"{path}/{name}.parquet")
    members = [f"{t}.txt" for t in FEED_TABLES]
    day = lambda d: datetime.datetime(2026, 1, d)
    rows = [(1, "a", "x.zip", members, [1] * 10, day(1), day(9)), (2, "a", "x.zip", members, [1] * 10, day(2), day(3)), (3, "b", "x.zip", members, [1] * 10, day(1), day(1))]
    spark.createDataFrame(rows, "feed_id long, source_id string, archive_name string, members array<string>, member_bytes array<long>, "
                                "published_at timestamp, received_at timestamp").write.parquet(f"{path}/feeds.parquet")
    return path


def test_changes(spark, folder):
    got = {r.route_id: (r.change, r.old_stops, r.new_stops) for r in Q.route_version_diff(spark, folder).collect()}
    assert got.pop("E")[0] == "same"  # its trip has no calls
    assert got == {"A": ("changed", 4, 3), "B": ("removed", 2, None), "007": ("removed", 2, None), "008": ("added", None, 2), "F": ("same", 2, 2)}
    total = Q.version_changes(spark, folder).collect()
    assert [(r.source_id, r.feed_id, r.previous_feed_id, r.routes_added, r.routes_removed) for r in total] == [("a", 2, 1, 1, 2)]
    assert total[0].km_change == pytest.approx(-0.03 * 111.3194908, rel=1e-6)  # B's network


def test_renamed(spark, folder):
    got = {(r.old_route_id, r.new_route_id, r.similarity) for r in Q.renamed_routes(spark, folder).collect()}
    assert got == {("B", None, None), ("007", "008", 1.0)}
