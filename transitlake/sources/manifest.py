"""Archive manifests: which members a feed holds and whether it is usable.

The ``feeds`` table records every received archive with its member names and
sizes. These operators work from it alone, without opening the archives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Files the reports read; a feed is accepted only with a shapes file.
REQUIRED_FILES = ["routes.txt", "shapes.txt", "stop_times.txt", "stops.txt", "trips.txt"]
ACCEPT_FILE = "shapes.txt"


def base_name(path: Column) -> Column:
    """Text after the last '/', so an archive path can never leave a folder."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def member_table(base: Column) -> Column:
    """Table a member loads into: ``x.txt`` gives ``x``; hidden or other files none.

    Only a lower-case ``.txt`` ending counts, so ``Stops.TXT`` and
    ``__MACOSX/._stops.txt`` load nothing.
    """
    return F.when(base.endswith(".txt") & ~base.startswith("."),
                  F.substring(base, F.lit(1), F.length(base) - 4))


def unpack_feeds(feeds: DataFrame) -> DataFrame:
    """One row per archive member: position, name, size, base name and table."""
    exploded = feeds.select(
        "feed_id",
        F.posexplode(F.arrays_zip(F.col("members").alias("m"), F.col("member_bytes").alias("b"))))
    named = exploded.select(
        "feed_id", F.col("pos").cast("int").alias("position"),
        F.col("col.m").alias("file_name"), F.col("col.b").cast("bigint").alias("size_bytes"))
    named = named.withColumn("base_name", base_name(F.col("file_name")))
    return named.withColumn("table_name", member_table(F.col("base_name")))


def require_tables(feeds: DataFrame) -> DataFrame:
    """Per feed: accepted (has a shapes file) and the report inputs it lacks."""
    bases = F.transform(F.coalesce(F.col("members"), F.array().cast("array<string>")),
                        lambda m: F.regexp_extract(m, r"([^/]*)$", 1))
    required = F.array(*[F.lit(x) for x in REQUIRED_FILES])
    return feeds.select(
        "feed_id",
        F.array_contains(bases, ACCEPT_FILE).alias("accepted"),
        F.array_sort(F.array_distinct(F.array_except(required, bases))).alias("missing"),
    )


def accepted_feeds(feeds: DataFrame) -> DataFrame:
    """feed_id of every accepted feed."""
    return require_tables(feeds).where("accepted").select("feed_id")
