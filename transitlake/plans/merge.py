"""One schedule feed of all publishers, kept up to date as newer archives arrive."""

from __future__ import annotations

import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.merge import judged_rows, with_publisher
from transitlake.operators.versions import accepted_versions
from transitlake.plans.jobs import restrict, upsert_versions
from transitlake.plans.store import read_feeds, write_feeds
from transitlake.session import stored
from transitlake.sources.manifest import require_tables

#: Keeps text as it is: quotes doubled, spaces kept, nothing written for NULL and empty text.
CSV_FORMAT = {"header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def merged_feed(spark: SparkSession, feeds: DataFrame, tables, out: str) -> DataFrame:
    """Add archives to the merged feed under ``out`` and count what it holds of each publisher.

    Only a publisher's current archive takes part; a newer one replaces its rows. Rows are
    stored under ``out/rows/<table>``, those left out too, with their ``reason``. Each run
    writes the whole feed anew to ``out/feed/<run>``: a folder of headed CSV files
    ``<table>.txt`` for each table, with ids that are unique across publishers.

    Returns per publisher and table n_rows (kept), n_dropped, and n_emptied (kept rows with a
    reference that led nowhere).
    """
    versions = accepted_versions(feeds, require_tables(feeds))
    current = stored(upsert_versions(spark, versions, out).select("source_id", "feed_id"))
    arrived = current.select("feed_id").join(feeds, "feed_id", "left_semi")
    folder, counts = os.path.join(out, "feed", str(time.time_ns())), []
    for name, judged in judged_rows(restrict(tables, arrived)).items():
        path = os.path.join(out, "rows", name)
        write_feeds(judged, path, arrived)
        rows = read_feeds(spark, path, ", ".join(f"`{c}` {kind}" for c, kind in judged.dtypes)).join(current, "feed_id")
        kept = with_publisher(rows.where("reason IS NULL"))
        kept.select(*[c for c in judged.columns if c not in ("feed_id", "reason", "emptied")]).write.options(**CSV_FORMAT).csv(os.path.join(folder, f"{name}.txt"))
        counts.append(rows.groupBy("source_id", "feed_id").agg(
            F.count_if(F.col("reason").isNull()).alias("n_rows"), F.count_if(F.col("reason").isNotNull()).alias("n_dropped"),
            F.count_if(F.col("reason").isNull() & F.col("emptied")).alias("n_emptied"))
            .select("source_id", "feed_id", F.lit(name).alias("table_name"), "n_rows", "n_dropped", "n_emptied"))
    return reduce(DataFrame.unionByName, counts)
