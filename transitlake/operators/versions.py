"""Feed versions: each publisher (``source_id``) sends newer archives over time.

The current version of a source is its accepted archive with the latest
``published_at`` (ties to the larger ``feed_id``), whatever order the
archives arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import stored

#: Least share of stops in common of a route and the one it was renamed to.
SAME_ROUTE = 0.5


def accepted_versions(feeds: DataFrame, status: DataFrame) -> DataFrame:
    """(source_id, feed_id, published_at) of every accepted archive."""
    ok = status.where("accepted").select("feed_id")
    return feeds.join(ok, "feed_id", "left_semi").select("source_id", "feed_id", "published_at")


def feed_version_upsert(versions: DataFrame) -> DataFrame:
    """One row per source: its current feed, when it was published, how many versions."""
    agg = versions.groupBy("source_id").agg(
        F.max(F.struct("published_at", "feed_id")).alias("_m"),
        F.count(F.lit(1)).alias("n_versions"))
    return agg.select("source_id", F.col("_m.feed_id").alias("feed_id"),
                      F.col("_m.published_at").alias("published_at"), "n_versions")


def newest_pairs(versions: DataFrame) -> DataFrame:
    """Per source with two or more versions: (source_id, feed_id, previous_feed_id)."""
    w = Window.partitionBy("source_id").orderBy(F.col("published_at").desc(), F.col("feed_id").desc())
    ranked = versions.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    return ranked.groupBy("source_id").agg(
        F.max(F.when(F.col("_r") == 1, F.col("feed_id"))).alias("feed_id"),
        F.max(F.when(F.col("_r") == 2, F.col("feed_id"))).alias("previous_feed_id"),
    ).where(F.col("previous_feed_id").isNotNull())


def version_changes(pairs: DataFrame, typed_routes: DataFrame, km_by_type: DataFrame) -> DataFrame:
    """Routes added and removed and the change in network km, newest vs previous."""
    r = typed_routes.select("feed_id", "route_id")
    side_new = pairs.join(r, "feed_id").select("source_id", "route_id", F.lit(1).alias("_in_new"))
    side_old = (pairs.join(r.withColumnRenamed("feed_id", "previous_feed_id"), "previous_feed_id")
                .select("source_id", "route_id", F.lit(1).alias("_in_old")))
    diff = (side_new.join(side_old, ["source_id", "route_id"], "full")
            .groupBy("source_id").agg(
                F.count_if(F.col("_in_old").isNull()).alias("routes_added"),
                F.count_if(F.col("_in_new").isNull()).alias("routes_removed")))
    km = km_by_type.groupBy("feed_id").agg(F.sum("lenghtKm").alias("_km"))
    km_old = km.withColumnRenamed("feed_id", "previous_feed_id").withColumnRenamed("_km", "_km_old")
    return (pairs.join(diff, "source_id", "left").join(km, "feed_id", "left")
            .join(km_old, "previous_feed_id", "left")
            .select("source_id", "feed_id", "previous_feed_id",
                    F.coalesce("routes_added", F.lit(0)).cast("bigint").alias("routes_added"),
                    F.coalesce("routes_removed", F.lit(0)).cast("bigint").alias("routes_removed"),
                    (F.coalesce("_km", F.lit(0.0)) - F.coalesce("_km_old", F.lit(0.0))).alias("km_change")))


def route_version_diff(pairs: DataFrame, spacing: DataFrame, tolerance_m: float = 1.0) -> DataFrame:
    """Per source and route_id: added, removed, changed or same between versions."""
    s = spacing.select("feed_id", "route_id", "stopsNumber", "Length")
    new = pairs.join(s, "feed_id").select(
        "source_id", "route_id", F.col("stopsNumber").alias("new_stops"),
        F.col("Length").alias("new_length_m"), F.lit(True).alias("_n"))
    old = (pairs.join(s.withColumnRenamed("feed_id", "previous_feed_id"), "previous_feed_id")
           .select("source_id", "route_id", F.col("stopsNumber").alias("old_stops"),
                   F.col("Length").alias("old_length_m"), F.lit(True).alias("_o")))
    j = new.join(old, ["source_id", "route_id"], "full")
    changed = ((F.col("new_stops") != F.col("old_stops"))
               | (F.col("new_length_m").isNull() != F.col("old_length_m").isNull())
               | F.coalesce(F.abs(F.col("new_length_m") - F.col("old_length_m")) > tolerance_m, F.lit(False)))
    change = (F.when(F.col("_o").isNull(), F.lit("added"))
              .when(F.col("_n").isNull(), F.lit("removed"))
              .when(changed, F.lit("changed")).otherwise(F.lit("same")))
    return j.select("source_id", "route_id", change.alias("change"), "old_stops", "new_stops",
                    "old_length_m", "new_length_m")


def renamed_routes(changes: DataFrame, pairs: DataFrame, route_stops: DataFrame, least: float = SAME_ROUTE) -> DataFrame:
    """Removed and added routes of each source, matched one to one by the stops they share.

    ``changes`` is :func:`route_version_diff` and ``route_stops`` has the distinct stops
    of each feed's routes. The most similar pair is matched first. Pairs that are the
    best for both their routes can be matched at once without changing that order, so a
    few rounds over all sources do. Routes without a match come with the other id NULL.
    """
    def side(change: str, feed: str, name: str) -> tuple[DataFrame, DataFrame]:
        ids = changes.where(F.col("change") == change).select("source_id", F.col("route_id").alias(name))
        feeds = pairs.select("source_id", F.col(feed).alias("feed_id"))
        stops = (route_stops.where("stop_id IS NOT NULL").withColumnRenamed("route_id", name).join(feeds, "feed_id")
                 .join(ids, ["source_id", name], "left_semi").select("source_id", name, "stop_id").distinct())
        return ids, stored(stops)

    (removed, old_stops), (added, new_stops) = side("removed", "previous_feed_id", "old_route_id"), side("added", "feed_id", "new_route_id")
    size = lambda stops, name, n: stops.groupBy("source_id", name).agg(F.count(F.lit(1)).alias(n))
    both = ["source_id", "old_route_id", "new_route_id"]
    free = (old_stops.join(new_stops, ["source_id", "stop_id"]).groupBy(*both).agg(F.count(F.lit(1)).alias("n_shared"))
            .join(size(old_stops, "old_route_id", "n_old"), ["source_id", "old_route_id"]).join(size(new_stops, "new_route_id", "n_new"), ["source_id", "new_route_id"])
            .withColumn("similarity", F.col("n_shared") / (F.col("n_old") + F.col("n_new") - F.col("n_shared"))).where(F.col("similarity") >= least))
    free = stored(free.select(*both, "n_shared", "similarity"))
    matched = free.limit(0)
    rank = F.struct(-F.col("similarity"), "old_route_id", "new_route_id")
    best = lambda name: F.min(rank).over(Window.partitionBy("source_id", name)) == rank
    while not free.isEmpty():
        found = stored(free.withColumns({"a": best("old_route_id"), "b": best("new_route_id")}).where("a AND b").drop("a", "b"))
        matched = matched.unionByName(found)
        free = stored(free.join(found, ["source_id", "old_route_id"], "left_anti").join(found, ["source_id", "new_route_id"], "left_anti"))
    return (matched.unionByName(removed.join(matched, ["source_id", "old_route_id"], "left_anti"), allowMissingColumns=True)
            .unionByName(added.join(matched, ["source_id", "new_route_id"], "left_anti"), allowMissingColumns=True))
