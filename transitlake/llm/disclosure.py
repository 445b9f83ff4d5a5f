"""Personal data, and the words that give it away.

Addresses, card and phone numbers are found by pattern. Words that hardly occur in
documents without one of them reveal it even when it is gone, so they count as personal
data wherever they stand, also in documents without the entity. How much a word reveals
is measured over all documents, copies counted once: the pointwise mutual information of
word and entity, as a share of the entity's own information content. A word that only
occurs in documents with one entity discloses all of it, share 1.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import Words, blocks, code_points, pieces, read_words
from transitlake.session import stored

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of an entity that are its surroundings.
REACH = 8
#: Share of an entity's information from which a word is personal data too.
DISCLOSED = 0.9
#: A word must share so many documents with the entity, in as many different surroundings of it: every word that only
#: one document has would disclose an entity that only this document has, and copies of a passage say nothing new.
SURROUNDINGS = 3
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ is looked at once, with the run of name characters before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(number in ``KINDS``, start, end) in code points, the leftmost matches of each kind."""
    out = [(0, a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return out
    out += [(1, *m.span()) for m in _IP.finditer(text)
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    out += [(2, *m.span()) for m in _CARD.finditer(text)
            if len(m[0]) >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


_PLACE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
_WORD = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = "struct<base:array<struct<kind:int,start:int,end:int>>,revealing:array<struct<start:int,end:int>>>"


class Scan(NamedTuple):
    """Texts with their entities and words; ``free`` words are no part of an entity."""

    entities: list[list[tuple[int, int, int]]]
    words: Words
    start: np.ndarray
    end: np.ndarray
    free: np.ndarray
    #: For each text the first word of each entity and the first behind it.
    bounds: list[list[tuple[int, int]]]


def _scan(texts: pa.Array) -> Scan:
    entities = [find_entities(t or "") for t in texts.to_pylist()]
    words = read_words(texts, fold=True)
    start, end = code_points(texts, words)
    free, bounds = np.ones(len(words.code), bool), []
    for found, a, b in zip(entities, words.first[:-1], words.first[1:], strict=True):
        bounds.append([(a + np.searchsorted(end[a:b], s, "right"), a + np.searchsorted(start[a:b], e, "left")) for _, s, e in found])
        for p, q in bounds[-1]:
            free[p:q] = False
    return Scan(entities, words, start, end, free, bounds)


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Code and surroundings of each entity of a text."""
    for batch in blocks(batches):
        some = [i for i, t in enumerate(batch.column("text").to_pylist()) if find_entities(t)]
        batch = batch.take(pa.array(some, pa.int64()))
        scan, out = _scan(batch.column("text")), []
        for i, (key, text) in enumerate(zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True)):
            a, b = scan.words.first[i], scan.words.first[i + 1]
            for (_, s, e), (p, q) in zip(scan.entities[i], scan.bounds[i], strict=True):
                around = np.r_[max(a, p - REACH): p, q: min(b, q + REACH)]
                code = int.from_bytes(hashlib.blake2b(text[s:e].encode(), digest_size=8).digest(), signed=True)
                out.append((key, code, int(scan.words.code.view(np.int64)[around[scan.free[around]]].sum())))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(3)], ["key", "entity", "around"])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of each text's different words outside entities."""
    scan = _scan(texts)
    owner, code = scan.words.owner()[scan.free], scan.words.code.view(np.int64)[scan.free]
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])
    return owner[new], code[new]


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        owner, code = _terms(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owner)), pa.array(code)], ["key", "term"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word is; each of n copies counts as 1 / n."""
    for batch in blocks(batches):
        owner, code = _terms(batch.column("text"))
        term, at = np.unique(code, return_inverse=True)
        times = np.bincount(at, 1 / batch.column("copies").to_numpy()[owner], len(term))
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(times)], ["term", "times"])


def disclosing_words(docs: DataFrame) -> np.ndarray:
    """Sorted codes of the words that disclose an entity of some document."""
    texts = docs.where("text IS NOT NULL").select("text", F.xxhash64("text").alias("key"))
    held = stored(texts.mapInArrow(_entities, "key long, entity long, around long"))
    often = stored(held.groupBy("entity").agg(F.countDistinct("key").alias("beside"), F.countDistinct("around").alias("places"))
                   .where(F.least("beside", "places") >= SURROUNDINGS).select("entity", "beside"))
    if often.isEmpty():
        return np.zeros(0, np.int64)
    held = held.join(often, "entity").select("key", "entity", "around").distinct()
    words = texts.join(held.select("key").distinct(), "key", "left_semi").select("text", "key").mapInArrow(_words_of_texts, "key long, term long").distinct()
    pairs = (held.join(words, "key").groupBy("entity", "term")
             .agg(F.countDistinct("key").alias("together"), F.countDistinct("around").alias("places"))
             .where(F.least("together", "places") >= SURROUNDINGS))
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    number = copies.count()
    repeated = stored(copies.where("copies > 1"))
    counts = (texts.join(repeated, "key", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
              .mapInArrow(_count_words, "term long, times double").groupBy("term").agg(F.sum("times").alias("times")))
    # The share is 1 - log(times / together) / log(number / beside); an entity of all documents has no information.
    telling = (pairs.join(often, "entity").join(counts, "term").where(F.col("beside") < number)
               .where(F.log(F.col("times") / F.col("together")) <= (1 - DISCLOSED) * F.log(F.lit(float(number)) / F.col("beside")) + 1e-9))
    return np.sort(telling.select("term").distinct().toPandas()["term"].to_numpy(np.int64))


def _search(texts: pa.Array, telling: np.ndarray) -> Iterator[tuple[list[tuple[int, int, int]], list[tuple[int, int]]]]:
    """For each text its pattern matches, and start and end of the words in ``telling``, the sorted codes of those that disclose one."""
    for piece in pieces(texts):
        if not len(telling):
            yield from ((find_entities(t or ""), []) for t in piece.to_pylist())
            continue
        scan = _scan(piece)
        chosen = scan.free & np.isin(scan.words.code.view(np.int64), telling)
        for found, a, b in zip(scan.entities, scan.words.first[:-1], scan.words.first[1:], strict=True):
            yield found, [(int(scan.start[k]), int(scan.end[k])) for k in a + np.flatnonzero(chosen[a:b])]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, revealing) for each row of (doc_id, text); null text is empty.

    base has the pattern matches, revealing the start and end of each word that discloses one.
    """
    telling = disclosing_words(docs)

    @F.arrow_udf(_FOUND)
    def places(texts: pa.Array) -> pa.Array:
        base, revealing = [], []
        for entities, words in _search(texts, telling):
            base.append([{"kind": k, "start": a, "end": b} for k, a, b in entities])
            revealing.append([{"start": a, "end": b} for a, b in words])
        return pa.StructArray.from_arrays([pa.array(base, _PLACE), pa.array(revealing, _WORD)], ["base", "revealing"])

    return docs.select("doc_id", places("text").alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets; null text stays null.

    The other columns stay, and n_chars follows the text where there is one. Texts are searched
    and rewritten in one function: with two, each core would need two Python workers.
    """
    telling = disclosing_words(docs)

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        out = []
        for text, (entities, words) in zip(texts, _search(texts, telling), strict=True):
            text, at, parts = text.as_py(), 0, []
            for start, end, kind in sorted([(a, b, KINDS[k]) for k, a, b in entities] + [(a, b, "word") for a, b in words]):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append(text if not parts else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    rows = docs.select(F.struct("*").alias("_row"), replace("text").alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return rows.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
