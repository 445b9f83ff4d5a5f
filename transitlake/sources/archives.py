"""Reading feed archives: zip files of headed CSV tables.

An archive comes as one row with its content, so archives are spread over the executors.
A zip cannot be split: one archive is read by one task, record by record. Nothing is ever
written under a member's own path, so a path such as ``../x.txt`` leads nowhere. Records
are kept as JSON by column name, since files of one table differ in columns and order.
"""

from __future__ import annotations

import csv
import io
import json
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import tasks_for
from transitlake.tables import FEED_COLUMNS

# The functions travel with the tasks, so the executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_SCHEMA = "archive_id bigint, path string, received_at timestamp, content binary"
RECORD_SCHEMA = "archive_id bigint, status string, record string, table_name string"
RECORDS_PER_BATCH = 10_000
#: What reading a damaged zip can raise.
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, RuntimeError, ValueError)


def table_members(names: list[str]) -> dict[str, str]:
    """The member that each table loads from: of several, the one outside any folder."""
    members: dict[str, str] = {}
    for name in sorted(names, key=lambda n: (n.count("/"), n)):
        base = name.rsplit("/", 1)[-1]
        if base.endswith(".txt") and not base.startswith("."):
            members.setdefault(base[:-4], name)
    return members


def _records(archive: zipfile.ZipFile, member: str) -> Iterator[str]:
    """Each record below the header as JSON of its fields that aren't empty."""
    with io.TextIOWrapper(archive.open(member), "utf-8-sig", errors="replace", newline="") as text:
        rows = (row for row in csv.reader(text) if row)
        header = [name.strip() for name in next(rows, [])]
        for row in rows:
            fields = {name: value for name, value in zip(header, row, strict=False) if value != ""}
            yield json.dumps(fields, sort_keys=True, ensure_ascii=False)


def _read_archive(content: pa.Buffer | None) -> Iterator[tuple[str, str | None, str | None]]:
    """(status, table, record); one row without a record for each table, or for a refused archive."""
    try:
        archive = zipfile.ZipFile(pa.BufferReader(content or b""))
        damaged = archive.testzip()
    except DAMAGE:
        damaged = "archive"
    if damaged is not None:
        yield "unreadable", None, None
        return
    members = table_members(archive.namelist())
    if "shapes" not in members:
        yield "no_shapes", None, None
        return
    for table, member in members.items():
        yield "accepted", table, None
        for record in _records(archive, member):
            yield "accepted", table, record


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for archive_id, content in zip(*batch.columns, strict=True):
            for rows in batched(_read_archive(content.as_buffer()), RECORDS_PER_BATCH):
                status, table, record = (pa.array(column, pa.string()) for column in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array([archive_id.as_py()] * len(rows), pa.int64()), status, record, table],
                                                 ["archive_id", "status", "record", "table_name"])


def unpack_archives(archives: DataFrame, path: str) -> DataFrame:
    """All records of the archives (archive_id, content), unpacked once into the new folder ``path``.

    Columns: archive_id, status (``accepted``, ``no_shapes`` or ``unreadable``), table_name
    and record. Each table of an accepted archive has one row without a record, so empty
    tables show; a refused archive has one row with neither.
    """
    # A small file of archives can hold hours of work, so they are dealt out by number.
    (archives.select("archive_id", "content").repartition(tasks_for(archives), "archive_id").mapInArrow(_unpack, RECORD_SCHEMA)
     .write.partitionBy("table_name").parquet(path))
    return archives.sparkSession.read.schema(RECORD_SCHEMA).parquet(path)


def table_schema(table: str) -> str:
    """Columns of a stored archive table: the usual ones as text, and any others in a map."""
    return ", ".join(["feed_id bigint", *[f"{c} string" for c in FEED_COLUMNS.get(table, [])], "other_fields map<string,string>"])


def archive_table(records: DataFrame, table: str) -> DataFrame:
    """Distinct records of one of the usual tables, bound by column name; archives are feeds."""
    known = FEED_COLUMNS[table]
    rows = records.where((F.col("table_name") == table) & F.col("record").isNotNull()).select("archive_id", "record").distinct()
    fields = F.from_json("record", "map<string,string>")
    return (rows.select(F.col("archive_id").alias("feed_id"), fields.alias("f"))
            .select("feed_id", *[F.try_element_at("f", F.lit(c)).alias(c) for c in known],
                    F.map_filter("f", lambda k, _: ~k.isin(known)).alias("other_fields")))


def other_tables(records: DataFrame) -> DataFrame:
    """Distinct records of all tables beyond the usual ones: feed_id, table_name and a map of the fields."""
    rows = records.where(~F.col("table_name").isin(list(FEED_COLUMNS)) & F.col("record").isNotNull())
    return rows.select("archive_id", "table_name", "record").distinct().select(
        F.col("archive_id").alias("feed_id"), "table_name", F.from_json("record", "map<string,string>").alias("other_fields"))
