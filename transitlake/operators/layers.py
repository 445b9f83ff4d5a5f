"""The stops point layer and the geometry summary of both map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.values import as_double, valid_lat, valid_lon, with_values

SRID = 4326


def point_columns(lon_col: str = "stop_lon", lat_col: str = "stop_lat") -> tuple:
    """(lon, lat, has_point) expressions for a stop's WGS84 point."""
    lon, lat = as_double(lon_col), as_double(lat_col)
    ok = F.coalesce(valid_lon(lon) & valid_lat(lat), F.lit(False))
    return F.when(ok, lon), F.when(ok, lat), ok


def stop_points(stops: DataFrame) -> DataFrame:
    """Every stop with its WGS84 point, served or not.

    ``has_point`` is true when both trimmed coordinates are finite numbers in
    range; otherwise lon and lat are NULL. A stop at 0, 0 has a point.
    """
    read = with_values(stops.select("feed_id", "stop_id", "stop_code", "stop_name", "stop_lon", "stop_lat"),
                       {"x": as_double("stop_lon"), "y": as_double("stop_lat")})
    ok = F.coalesce(valid_lon(F.col("x")) & valid_lat(F.col("y")), F.lit(False))
    return read.select("feed_id", "stop_id", "stop_code", "stop_name",
                       F.when(ok, F.col("x")).alias("lon"), F.when(ok, F.col("y")).alias("lat"), ok.alias("has_point"))


def stops_layer(stops: DataFrame) -> DataFrame:
    """Every stops row with all its columns and its point as geometry, NULL without a usable one."""
    lon, lat, ok = point_columns()
    return (stops.withColumns({"lon": lon, "lat": lat, "has_point": ok})
            .withColumn("geometry", F.when(F.col("has_point"), F.struct("lon", "lat"))).withColumn("srid", F.lit(SRID)))


def check_geometry(layer_routes: DataFrame, points: DataFrame) -> DataFrame:
    """Per feed and layer: geometry type, SRID, rows and rows without geometry."""
    routes = layer_routes.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("has_line")).alias("n_null")
    ).select("feed_id", F.lit("routes").alias("layer"), F.lit("MULTILINESTRING").alias("geometry_type"),
             F.lit(SRID).alias("srid"), "n_rows", F.col("n_null").cast("bigint").alias("n_null"))
    stops = points.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("has_point")).alias("n_null")
    ).select("feed_id", F.lit("stops").alias("layer"), F.lit("POINT").alias("geometry_type"),
             F.lit(SRID).alias("srid"), "n_rows", F.col("n_null").cast("bigint").alias("n_null"))
    return routes.unionByName(stops)
