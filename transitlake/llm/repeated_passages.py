"""Removing passages that occur more than once anywhere in a corpus.

A window is ``WINDOW`` consecutive words. To bring equal windows together without
sending every window over the network, each document is cut into sections by content:
neighbouring windows with the same core, the least code of any ``CORE`` words in them.
Equal windows have equal cores, so only sections with a core in common are compared.

Sections that are equal as a whole are settled by counting. The others go to shards by
core. Each shard builds an FM-index of its sections' words and searches them for each
window. Cores with very many different sections, such as a phrase that a large part of
the corpus shares, are settled by counting their single windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.fm_index import FmIndex
from transitlake.llm.words import blocks, buffers, gram_starts, grams, mix, read_words
from transitlake.session import stored

WINDOW = 35
CORE = 12
#: Windows in a section at most.
SECTION = 128
#: Different sections of one core that a shard takes.
CROWD = 5_000
SHARD_WORDS = 2_000_000
_BASE = np.uint64(0xD1342543DE82EF95)
_SECTION = "row_key long, start long, n long, core long, body long, inner boolean"


def _least(code: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        code, reach = np.minimum(code[:-reach], code[reach:]), 2 * reach
    return np.minimum(code[: len(code) - (width - reach)], code[width - reach:]) if width > reach else code


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_SECTION``: a section's place in its document, number of windows, core, a code of all its words,
    and whether the core stands in it more than once, so that it may repeat itself."""
    for batch in blocks(batches):
        words = read_words(batch.column("text"))
        start, bound = gram_starts(words.first, WINDOW)
        if not len(start):
            continue
        gram = grams(words.code, CORE)
        core = _least(gram, WINDOW - CORE + 1)[start]
        new = np.ones(len(start), bool)
        new[1:] = (core[1:] != core[:-1]) | (start[1:] != start[:-1] + 1)
        run = np.flatnonzero(new)
        new |= (np.arange(len(start)) - np.repeat(run, np.diff(np.append(run, len(start))))) % SECTION == 0
        at = np.flatnonzero(new)
        n = np.diff(np.append(at, len(start)))
        power = np.cumprod(np.full(len(words.code) + 1, _BASE))
        total = np.concatenate([[np.uint64(0)], np.cumsum(words.code * power[:-1])])
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        back = np.cumprod(np.full(len(words.code) + 1, inverse))
        first = start[at]
        body = mix((total[first + n + WINDOW - 1] - total[first]) * back[first] + n.astype(np.uint64))
        text = np.searchsorted(bound, at, "right") - 1
        reach = n + WINDOW - CORE
        row = np.cumsum(reach) - reach
        place = np.repeat(first - row, reach) + np.arange(reach.sum())
        inner = np.add.reduceat(gram[place] == np.repeat(core[at], reach), row, dtype=np.int64) > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(batch.column("row_key").to_numpy()[text]), pa.array(first - words.first[text]), pa.array(n),
             pa.array(core[at].view(np.int64)), pa.array(body.view(np.int64)), pa.array(inner)], ["row_key", "start", "n", "core", "body", "inner"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted section of each document."""
    for batch in blocks(batches):
        column = batch.column("text")
        words = read_words(column)
        data, _ = buffers(column)
        wanted = batch.column("wanted")
        each = wanted.flatten()
        owner = np.repeat(np.arange(len(column)), wanted.value_lengths().to_numpy())
        start, n = each.field("start").to_numpy(), each.field("n").to_numpy()
        first = words.first[owner] + start
        texts = [data[a:b].tobytes().decode() for a, b in zip(words.start[first], words.end[first + n + WINDOW - 2], strict=True)]
        yield pa.RecordBatch.from_arrays([each.field("core"), each.field("body"), each.field("copies"), each.field("crowded"), pa.array(texts, pa.string())],
                                         ["core", "body", "copies", "crowded", "words"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the sections that occur once, from an index for each shard of whole cores."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in blocks(batches, "words"):
        core = batch.column("core").to_numpy()
        if size > SHARD_WORDS * 6:
            change = np.flatnonzero(core != held[-1].column("core")[-1].as_py())
            if len(change):
                cut = int(change[0])
                yield from _search_shard(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.column("words").nbytes
    if held:
        yield from _search_shard(pa.Table.from_batches(held))


def _search_shard(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    words = read_words(shard["words"].combine_chunks())
    number = np.unique(words.code, return_inverse=True)[1] + 1
    first = words.first + np.arange(len(words.first))  # a 0 behind each section
    text = np.zeros(first[-1], np.int64)
    text[np.arange(len(number)) + words.owner()] = number
    index = FmIndex(text, WINDOW)
    once = np.flatnonzero(shard["copies"].to_numpy() == 1)
    count = np.diff(words.first)[once] - WINDOW + 1
    body = np.repeat(shard["body"].to_numpy()[once], count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(first[once], count) + offset
    for at in range(0, len(start), 1 << 19):
        part = slice(at, at + (1 << 19))
        yield _runs(body[part], offset[part], index.repeated(start[part], WINDOW))


def _runs(body: np.ndarray, offset: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """Runs of found windows of each section."""
    body, offset = body[found], offset[found]
    new = np.ones(len(body) + 1, bool)
    new[1:-1] = (body[1:] != body[:-1]) | (offset[1:] != offset[:-1] + 1)
    at = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays([pa.array(body[at[:-1]]), pa.array(offset[at[:-1]]), pa.array(np.diff(at))], ["body", "offset", "n"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A code for each window of each section."""
    for batch in blocks(batches, "words"):
        words = read_words(batch.column("words"))
        start, bound = gram_starts(words.first, WINDOW)
        section = np.repeat(np.arange(len(batch)), np.diff(bound))
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams(words.code, WINDOW)[start].view(np.int64)), pa.array(batch.column("body").to_numpy()[section]),
             pa.array(start - words.first[section]), pa.array(batch.column("copies").to_numpy()[section])], ["window", "body", "offset", "copies"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without its repeated words."""
    for batch in blocks(batches):
        column = batch.column("text")
        words = read_words(column)
        data, at = buffers(column)
        repeated = batch.column("repeated")
        runs = repeated.flatten()
        owner = np.repeat(np.arange(len(column)), repeated.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        cover = np.zeros(len(words.code) + 1, np.int64)
        if len(runs):
            start = words.first[owner] + runs.field("start").to_numpy()
            np.add.at(cover, start, 1)
            np.add.at(cover, start + runs.field("n").to_numpy() + WINDOW - 1, -1)
        gone = np.cumsum(cover[:-1]) > 0
        kept = np.flatnonzero(~gone)
        inner = kept[:-1][words.owner()[kept[:-1]] == words.owner()[kept[1:]]] if len(kept) else kept
        # The white space behind a kept word becomes its one space, unless no kept word follows.
        edge = np.zeros(len(data) + 1, np.int64)
        edge[words.start[kept]] += 1
        edge[words.end[kept]] -= 1
        stay = np.cumsum(edge[:-1]) > 0
        stay[words.end[inner]], data[words.end[inner]] = True, 0x20
        bound = np.concatenate([[0], np.cumsum(stay)])[at]
        out = data[stay].tobytes()
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(removed)),
             pa.array([out[a:b].decode() for a, b in zip(bound[:-1], bound[1:], strict=True)], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of (doc_id, text).

    Every word goes that lies in a window whose words also start anywhere else, in the
    same or another row; windows are judged on the texts as they came. kept has the
    other words with single spaces. Null and empty texts have none. Rows that repeat
    another row lose all windows, like any copies.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sections = docs.select("row_key", "text").mapInArrow(_sections, _SECTION)
    shared = (sections.groupBy("core").agg(F.sum(F.when(F.col("inner"), 2).otherwise(1)).alias("times"))
              .where("times > 1").select("core"))
    near = stored(sections.join(shared, "core"))
    kinds = near.groupBy("core", "body").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_key", "start", "n", "inner")).alias("one"))
    crowds = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.max("one.inner").alias("inner"))
    open_cores = crowds.where("kinds > 1 OR inner").select("core", (F.col("kinds") > CROWD).alias("crowded"))
    wanted = (kinds.join(open_cores, "core").groupBy("one.row_key")
              .agg(F.collect_list(F.struct("core", "body", "copies", "crowded", "one.start", "one.n")).alias("wanted")))
    cut = (docs.join(wanted, "row_key").select("text", "wanted")
           .mapInArrow(_cut_out, "core long, body long, copies long, crowded boolean, words string"))
    searched = (cut.where("NOT crowded").select("core", "body", "copies", "words").repartition("core").sortWithinPartitions("core")
                .mapInArrow(_search, "body long, offset long, n long"))
    windows = cut.where("crowded").select("body", "copies", "words").mapInArrow(_single_windows, "window long, body long, offset long, copies long")
    often = windows.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1").select("window")
    counted = windows.where("copies = 1").join(often, "window").select("body", "offset", F.lit(1).cast("long").alias("n"))
    whole = kinds.where("copies > 1").select("body", F.lit(0).cast("long").alias("offset"), F.col("one.n").alias("n"))
    found = searched.unionByName(counted).unionByName(whole).withColumnRenamed("n", "length")
    repeated = (near.join(found, "body").groupBy("row_key")
                .agg(F.collect_set(F.struct((F.col("start") + F.col("offset")).alias("start"), F.col("length").alias("n"))).alias("repeated")))
    return (docs.join(repeated, "row_key", "left").select("doc_id", "text", "repeated")
            .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string"))
