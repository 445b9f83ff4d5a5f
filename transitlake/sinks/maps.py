"""Map documents: GeoJSON features and KML placemarks, one document per feed.

Every feature or placemark is built as text on the executors. A document is
a set of ordered lines -- header, one line per feature, footer -- that is
written with one file per feed; no document is ever assembled in one string
or on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.text import plain_number, xml_text
from transitlake.operators.layers import point_columns

JSON_OPTIONS = {"ignoreNullFields": "false"}
#: Tasks for each core that writes documents, so that cores with few large ones take more of the others.
DOCUMENT_TASKS = 3


def _lonlat_array(p: Column) -> Column:
    return F.array(p["lon"], p["lat"])


def stops_geojson(stops: DataFrame) -> DataFrame:
    """(feed_id, stop_id, feature): a GeoJSON Point feature per stop.

    Properties are every stops column but feed_id, text unchanged; a stop
    without a usable point has a null geometry. The point is computed in the
    same projection, so no join is needed.
    """
    props = [c for c in stops.columns if c != "feed_id"]
    lon, lat, ok = point_columns()
    s = stops.select("*", lon.alias("__lon"), lat.alias("__lat"), ok.alias("__has"))
    geometry = F.when(F.col("__has"), F.struct(F.lit("Point").alias("type"),
                                               F.array("__lon", "__lat").alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                       F.struct(*props).alias("properties"))
    return s.select("feed_id", "stop_id", F.to_json(feature, JSON_OPTIONS).alias("feature"))


def routes_geojson(routes: DataFrame, geometries: DataFrame) -> DataFrame:
    """(feed_id, route_id, feature): a MultiLineString feature per mapped route.

    ``routes`` are de-duplicated routes rows; ``geometries`` is
    :func:`~transitlake.operators.network.as_multilinestring`, which also
    decides which routes appear.
    """
    props = [c for c in routes.columns if c != "feed_id"]
    r = geometries.join(routes, ["feed_id", "route_id"], "inner")
    coords = F.transform("geometry", lambda part: F.transform(part, _lonlat_array))
    geometry = F.when(F.col("geometry").isNotNull(),
                      F.struct(F.lit("MultiLineString").alias("type"), coords.alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                       F.struct(*props).alias("properties"))
    return r.select("feed_id", "route_id", F.to_json(feature, JSON_OPTIONS).alias("feature"))


def _element(tag: str, text: Column) -> Column:
    """``<tag>text</tag>`` with the text escaped; empty string for NULL."""
    return F.coalesce(F.concat(F.lit(f"<{tag}>"), xml_text(text), F.lit(f"</{tag}>")), F.lit(""))


def _kml_coord(p: Column) -> Column:
    return F.concat(plain_number(p["lon"]), F.lit(","), plain_number(p["lat"]))


def stops_kml(stops: DataFrame, points: DataFrame) -> DataFrame:
    """(feed_id, stop_id, name, description, placemark) per stop.

    Named by stop_code, described by stop_name; a Point when the stop has one.
    """
    s = points.select("feed_id", "stop_id", F.col("stop_code").alias("name"),
                      F.col("stop_name").alias("description"), "lon", "lat", "has_point")
    point = F.when(F.col("has_point"), F.concat(
        F.lit("<Point><coordinates>"), plain_number(F.col("lon")), F.lit(","), plain_number(F.col("lat")),
        F.lit("</coordinates></Point>"))).otherwise(F.lit(""))
    placemark = F.concat(F.lit("<Placemark>"), _element("name", F.col("name")),
                         _element("description", F.col("description")), point, F.lit("</Placemark>"))
    return s.select("feed_id", "stop_id", "name", "description", placemark.alias("placemark"))


def routes_kml(layer: DataFrame, geometries: DataFrame) -> DataFrame:
    """(feed_id, route_id, name, description, placemark) per mapped route.

    Named by route_short_name, described by route_long_name; one LineString
    per part of the merged network inside a MultiGeometry.
    """
    r = layer.select("feed_id", "route_id", F.col("route_short_name").alias("name"),
                     F.col("route_long_name").alias("description")).join(
        geometries.select("feed_id", "route_id", "geometry"), ["feed_id", "route_id"], "left")
    lines = F.transform("geometry", lambda part: F.concat(
        F.lit("<LineString><coordinates>"), F.array_join(F.transform(part, _kml_coord), " "),
        F.lit("</coordinates></LineString>")))
    geometry = F.when(F.col("geometry").isNotNull(), F.concat(
        F.lit("<MultiGeometry>"), F.array_join(lines, ""), F.lit("</MultiGeometry>"))).otherwise(F.lit(""))
    placemark = F.concat(F.lit("<Placemark>"), _element("name", F.col("name")),
                         _element("description", F.col("description")), geometry, F.lit("</Placemark>"))
    return r.select("feed_id", "route_id", "name", "description", placemark.alias("placemark"))


GEOJSON_HEAD = '{"type":"FeatureCollection","features":['
GEOJSON_TAIL = "]}"
KML_HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<kml xmlns="http://www.opengis.net/kml/2.2"><Document>'
KML_TAIL = "</Document></kml>"


def document_lines(items: DataFrame, key: str, text: str, head: str, tail: str,
                   separator: str = "", feeds: DataFrame | None = None) -> DataFrame:
    """Lines (feed_id, line_no, line) of one document per feed.

    Each of ``feeds`` gets a document, an empty one if it has no items, so that nothing of
    an earlier run stays. Without ``feeds`` those with items do.

    Item lines are numbered in ``key`` order; every item but the first is
    preceded by ``separator`` (the comma between GeoJSON features).
    """
    w = Window.partitionBy("feed_id").orderBy(key)
    body = items.select("feed_id", F.row_number().over(w).alias("line_no"), F.col(text).alias("_t"))
    body = body.select("feed_id", "line_no",
                       F.when(F.col("line_no") > 1, F.concat(F.lit(separator), "_t"))
                       .otherwise(F.col("_t")).alias("line"))
    feeds = (items if feeds is None else feeds).select("feed_id").distinct()
    heads = feeds.select("feed_id", F.lit(0).cast("int").alias("line_no"), F.lit(head).alias("line"))
    tails = feeds.select("feed_id", F.lit(2 ** 31 - 1).alias("line_no"), F.lit(tail).alias("line"))
    return heads.unionByName(body.withColumn("line_no", F.col("line_no").cast("int"))).unionByName(tails)


def write_lines(lines: DataFrame, path: str, by: tuple[str, ...] = ("feed_id",)) -> None:
    """Write numbered lines as one text file per document under ``path``.

    ``lines`` has the document key columns ``by`` (feed_id, optionally the
    report name), ``line_no`` and ``line``. Rows of one document meet in one
    task, sorted by line number; the output is ``path/<key>=<value>/part-*``.
    Only the written documents' folders are replaced.

    Small documents cost the time that it takes to create a file, whatever their size.
    So the number of tasks is fixed: by size, Spark would put them all into a few. It would
    also do so if the lines were dealt out just as an earlier step did, by the keys
    themselves: Spark then leaves this shuffle out.
    """
    keys, spark = list(by), lines.sparkSession
    tasks = max(DOCUMENT_TASKS * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (lines.repartition(tasks, F.hash(*keys))
     .sortWithinPartitions(*keys, "line_no")
     .select(*keys, "line")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys)
     .text(path))
