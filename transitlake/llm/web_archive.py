"""Web pages as WARC archives: written in shards, read back record by record.

The archives depend on the pages only, not on how Spark spreads them: pages are cut into
ranges of their id that hold about ``SHARD_BYTES`` each, every range is written in order,
and a new file starts once one has ``FILE_BYTES`` compressed bytes. Of pages with equal
payloads one is written in full, the others refer to it.

Tasks write under temporary names, so a repeated or lost task does no harm. Files get
their own names only when all are written, and the manifest, written last, lists them:
readers open what it lists and nothing else.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.session import stored

SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
#: Copies of one payload are spread over so many groups, to find the one that is kept.
SPREAD = 64
MANIFEST = "manifest"
_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it of a folder, given as a local path or a URI."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, date: str = _DATE) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the page with the same payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_ID}{_name(page_id)}>", "WARC-Date": date,
               "WARC-Target-URI": _one_line(url), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "WARC-Block-Digest": f"sha1:{payload_digest(block)}", "Content-Type": "application/http; msgtype=response"}
    if revisit:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_ID}{_name(refers_to)}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _name(page_id: int | None) -> str:
    return "none" if page_id is None else str(page_id)


def _one_line(url: str | None) -> str:
    """A header can't hold line breaks or other control characters; they are percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive, one record in memory at a time."""
    rest = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            rest = rest or file.read(1 << 20)
            if not rest:
                if parts:
                    raise EOFError("the archive ends inside a record")
                return
            parts.append(member.decompress(rest))
            rest = member.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[: int(headers["Content-Length"])]


def _digest(html: str = "html") -> F.Column:
    return F.sha1(F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary")))


def repeated_pages(pages: DataFrame) -> DataFrame:
    """(id, digest, of) of the pages whose payload another page, ``of``, has too; that with the largest id is not among them.

    ``pages`` has id and digest. The copies of a payload meet in several groups before
    they meet in one, so a popular page makes no large group.
    """
    rows = pages.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
    parts = rows.groupBy("digest", "part").agg(F.max("id").alias("of"), F.count(F.lit(1)).alias("n"))
    whole = parts.groupBy("digest").agg(F.max("of").alias("of"), F.sum("n").alias("n")).where("n > 1").drop("n")
    known = parts.select("digest", "part").join(whole, "digest")
    return rows.join(known, ["digest", "part"]).where("of IS NOT NULL AND NOT id <=> of").select("id", "digest", "of").distinct()


def shard_starts(pages: DataFrame, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """The first id of each shard, for ``pages`` with id and n_bytes; eight bytes per shard are all that is collected.

    Ids are sorted into slices, however Spark cuts them, and the bytes before each id
    are those of the slices before its own and those before it there.
    """
    ids = pages.where("id IS NOT NULL").groupBy("id").agg(F.sum("n_bytes").alias("n_bytes"))
    ids = stored(ids.repartitionByRange("id").withColumn("slice", F.spark_partition_id()))
    total = ids.groupBy("slice").agg(F.sum("n_bytes").alias("total"))
    before = total.select("slice", (F.sum("total").over(Window.orderBy("slice")) - F.col("total")).alias("before"))
    up_to = F.sum("n_bytes").over(Window.partitionBy("slice").orderBy("id")) + F.col("before") - F.col("n_bytes")
    starts = ids.join(before, "slice").select("id", F.floor(up_to / shard_bytes).alias("shard")).groupBy("shard").agg(F.min("id").alias("id"))
    return np.sort(starts.select("id").toArrow()["id"].to_numpy().astype(np.int64))


_FILE = "name string, temporary string, n_records long, n_bytes long, sha256 string"
_KEYS = ("name", "temporary", "n_records", "n_bytes", "sha256")


class _Writer:
    """Writes one file after the other and notes what each holds."""

    def __init__(self, folder: str, limit: int) -> None:
        (self.system, self.folder), self.limit = open_folder(folder), limit
        self.shard, self.number, self.file, self.done = -1, 0, None, []

    def add(self, shard: int, member: bytes) -> None:
        if self.file and (shard != self.shard or self.size >= self.limit):
            self.close()
        if shard != self.shard:
            self.shard, self.number = shard, 0
        if not self.file:
            name = f"pages-{shard:06d}-{self.number:04d}.warc.gz"
            self.names = (name, f"_{uuid.uuid4().hex}-{name}.tmp")
            self.file = self.system.open_output_stream(f"{self.folder}/{self.names[1]}", compression=None)
            self.records, self.size, self.sha = 0, 0, hashlib.sha256()
            self.number += 1
        self.file.write(member)
        self.sha.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)

    def close(self) -> None:
        if self.file:
            self.file.close()
            self.file = None
            self.done.append((*self.names, self.records, self.size, self.sha.hexdigest()))


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write each row of (page_id, url, html) as a record into a new folder, and return its manifest.

    Null html is an empty payload, a null url an empty one. Rows without page_id come
    first. Rows that repeat an id are records of their own, with the same record id.
    The folder must be one that all machines reach: a path or a URI that Arrow can open.
    """
    spark = pages.sparkSession
    narrow = stored(pages.select(F.col("page_id").alias("id"), _digest().alias("digest"),
                                 (F.coalesce(F.octet_length("html"), F.lit(0)) + 600).cast("long").alias("n_bytes")))
    starts = shard_starts(narrow, shard_bytes)
    repeated = repeated_pages(narrow.select("id", "digest"))

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.maximum(np.searchsorted(starts, known, "right") - 1, 0).astype(np.int32))

    # The notes on repeated payloads travel beside the pages, so that pages are shuffled once; a page's notes come first.
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = (pages.select(F.col("page_id").alias("id"), "url", _digest().alias("digest"), payload.alias("payload"))
            .unionByName(repeated, allowMissingColumns=True).withColumn("shard", shard("id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, notes = _Writer(folder, file_bytes), {}
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("shard", "id", "url", "digest", "payload", "of")), strict=True):
                number, page_id, url, digest, payload, of = (v.as_py() for v in row)
                if payload is None:
                    notes = {k: v for k, v in notes.items() if k[0] == page_id} | {(page_id, digest): of}
                else:
                    writer.add(number, record(page_id, url, payload, notes.get((page_id, digest))))
        writer.close()
        yield pa.RecordBatch.from_pylist([dict(zip(_KEYS, f, strict=True)) for f in writer.done], _FILE_KIND)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for final, temporary in zip(batch["name"].to_pylist(), batch["temporary"].to_pylist(), strict=True):
                if system.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:  # else an earlier try has moved it
                    system.move(f"{path}/{temporary}", f"{path}/{final}")
            yield batch

    system, path = open_folder(folder)
    if system.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} exists; archives are written into a new folder")
    system.create_dir(path)
    written = stored(rows.repartitionById(max(len(starts), 1), "shard").sortWithinPartitions("shard", "id", F.col("of").isNull(), "url", "digest").mapInArrow(write, _FILE))
    written.mapInArrow(name, _FILE).drop("temporary").write.json(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """(name, n_records, n_bytes, sha256) of each file of a finished write."""
    return spark.read.schema("name string, n_records long, n_bytes long, sha256 string").json(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of each record.

    A revisit's payload is null; its size and digest are those of the full payload. A
    payload that doesn't match its digest raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                held, size = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for headers, block in read_records(file):
                        held.append(_page(headers, block))
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, _PAGE_KIND)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _PAGE_KIND)

    files = read_manifest(spark, folder).select("name")
    return files.repartition(max(files.count(), 1)).mapInArrow(read, _PAGE)


_PAGE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_PAGE_KIND = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_FILE_KIND = pa.schema([(k, pa.int64() if k.startswith("n_") else pa.string()) for k in _KEYS])


def _page(headers: dict[str, str], block: bytes) -> dict:
    number = lambda uri: None if uri is None or uri == f"<{_ID}none>" else int(uri.removeprefix(f"<{_ID}").removesuffix(">"))
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and digest != payload_digest(payload):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return {"page_id": number(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": number(headers.get("WARC-Refers-To")), "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest,
            "payload": None if revisit else payload}
