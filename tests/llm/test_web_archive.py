"""Archives against what went into them. All pages are made up."""

import base64
import gzip
import hashlib
import os
import random

import pytest

from transitlake.llm import web_archive

SCHEMA = "page_id long, url string, html string, digest string, of long, shard int"


@pytest.fixture
def pages(spark):
    rng = random.Random(4)
    texts = ["", None, "<p>é</p>", "a\r\n\r\nb", "x" * 400_000, *[f"<p>{rng.random()}</p>" * 50 for _ in range(40)]]
    rows = [(k * 3 - 40, f"http://x.example/{k}\r\ny", rng.choice(texts[:5] if k % 3 else texts), "z", 1, 1) for k in range(200)]
    return [*rows, (None, None, "alone", "z", 1, 1), (None, None, "x" * 400_000, "z", 1, 1)]


def test_pages_come_back(spark, pages, tmp_path):
    folder = str(tmp_path / "new")
    manifest = web_archive.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(7), folder, shard_bytes=1 << 20, file_bytes=5_000)
    files = {r.name: r for r in manifest.collect()}
    assert len(files) > len({name[:12] for name in files}) > 3  # several shards, some with several files
    assert {f for f in os.listdir(folder) if f.endswith((".gz", ".tmp"))} == set(files)
    last = {}
    for page_id, _, html, *_ in pages:
        last[html or ""] = max(last.get(html or "", -10**9), -10**9 if page_id is None else page_id)
    got = {(r.page_id, r.payload_bytes): r for r in web_archive.read_archives(spark, folder).collect()}
    assert len(got) == len(pages) == sum(r.n_records for r in files.values())
    for page_id, url, html, *_ in pages:
        payload = (html or "").encode()
        row, full = got[page_id, len(payload)], last[html or ""] in (page_id, -10**9)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if full else ("revisit", last[html or ""]))
        assert row.payload == (payload if full else None)
        assert row.url == (url or "").replace("\r\n", "%0D%0A")
    for name, r in files.items():
        with open(f"{folder}/{name}", "rb") as file:
            data = file.read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (r.n_bytes, r.sha256)
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == r.n_records


def test_files_are_the_same_however_rows_are_spread(spark, pages, tmp_path):
    files = []
    for n in (1, 9):
        df = spark.createDataFrame(random.Random(n).sample(pages, len(pages)), SCHEMA).repartition(n)
        files.append(sorted(map(tuple, web_archive.write_archives(df, f"file://{tmp_path}/{n}", 1 << 20, 5_000).collect())))
    assert files[0] == files[1]


def test_a_folder_is_written_once(spark, pages, tmp_path):
    with pytest.raises(FileExistsError):
        web_archive.write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path))


def test_damage_is_noticed(spark, tmp_path):
    folder = str(tmp_path / "new")
    name = web_archive.write_archives(spark.createDataFrame([(1, "u", "text", "", 1, 1)], SCHEMA), folder).first().name
    whole = web_archive.record(1, "u", b"text")
    with open(f"{folder}/{name}", "wb") as file:
        file.write(gzip.compress(gzip.decompress(whole).replace(b"text\r\n", b"tent\r\n")))
    with pytest.raises(Exception, match="damaged"):
        web_archive.read_archives(spark, folder).collect()


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "new")
    assert web_archive.write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert web_archive.read_archives(spark, folder).count() == 0
