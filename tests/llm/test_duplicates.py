"""Duplicate searches against brute force on small rows, odd ones included."""

import hashlib
import random
import re

import numpy as np
import pytest

from transitlake.llm import embeddings, near_duplicates, repeated_passages
from transitlake.llm.fm_index import FmIndex


def _classes(ids, linked):
    """n_links and smallest reachable id of each place in ``ids``."""
    least = {i: ids[i] for i in range(len(ids))}
    for _ in ids:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    return sorted((ids[i], sum(i in p for p in linked), least[i]) for i in range(len(ids)))


def test_embedding_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCKS", 3)
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(8, 16))
    x = np.concatenate([base, base[:4] + rnd.normal(scale=0.08, size=(4, 16)), base[:2], base[:2] * 1e-30, base[:1] + rnd.normal(scale=0.12, size=(20, 16))]).astype(np.float32)
    bad = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(k, [float(v) for v in r], 1) for k, r in enumerate(x)] + [(100 + k, b, 1) for k, b in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    n = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = [{i, j} for i in range(len(x)) for j in range(i) if n[i] @ n[j] >= 0.95]
    got = embeddings.embedding_classes(df).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id < 100) == _classes(list(range(len(x))), links)
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got if r.vec_id >= 100)
    assert embeddings.embedding_classes(df.where("false")).count() == 0


def _grams(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("rows", [2048, 4])
def test_near_documents_match_brute_force(spark, documents, monkeypatch, rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", rows)  # few rows a block: groups are cut
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(500)], k=rnd.randint(3, 120))) for _ in range(12)]
    for t in texts[:6] * 3:
        words = t.split()
        words[rnd.randrange(len(words))] = "new"
        texts.append(" ".join(words).title() + "!")
    texts += [texts[0], texts[0], "", None, "  ", "one two", "One, two."]
    ids = list(range(len(texts)))
    sets = [_grams(t) for t in texts]
    links = [{i, j} for i in ids for j in range(i) if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    got = near_duplicates.near_duplicate_classes(documents(list(zip(ids, texts, strict=True)))).collect()
    assert sorted((r.doc_id, r.n_links, r.component_id) for r in got) == _classes(ids, links)


def test_a_long_chain_is_verified_branch_by_branch(spark, documents, monkeypatch):
    rnd = random.Random(4)
    words = [f"w{rnd.randrange(9999)}" for _ in range(1000)]
    texts = [" ".join(words[3 * k: 3 * k + 64]) for k in range(300)]  # each is like the next two
    sets = [_grams(t) for t in texts]
    links = [{i, j} for i in range(300) for j in range(max(0, i - 9), i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    docs = documents(list(enumerate(texts)))
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id, r.n_links, r.component_id) for r in got) == [(i, sum(i in p for p in links), 0) for i in range(300)]
    monkeypatch.setattr(near_duplicates, "CHAIN", 10**9)  # verified as a whole, with the same result
    assert sorted(near_duplicates.near_duplicate_classes(docs).collect()) == sorted(got)


def test_prefixes_are_as_short_as_the_links_ask_for():
    length = near_duplicates.prefix_length
    close = length(np.array([0.99]), np.array([1e9]))
    assert close == near_duplicates.DEPTH > length(np.array([0.8]), np.array([1e9])) >= length(np.zeros(0), np.zeros(0)) > 3
    for similarity in (0.8, 0.9):
        found = near_duplicates.found_share(similarity, length(np.array([similarity]), np.array([1e9])))
        assert found >= near_duplicates.RECALL


@pytest.mark.parametrize("crowd", [5000, 0])
def test_repeated_passages_match_brute_force(spark, documents, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)  # 0: every core counts its single windows
    rnd = random.Random(2)
    words = lambda k: [rnd.choice("abcdefgh") + str(rnd.randrange(60)) for _ in range(k)]
    shared = words(60)
    texts = [[*words(20), *shared[:45], *words(30)], [*words(5), *shared], shared[20:], words(34), ["x", "y"] * 40, words(50) * 2, words(200)]
    texts = ["  ".join(t) + "\n" for t in texts] + [None, "", "é ü \x0b z"]
    texts.append(texts[6])
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = [tuple(w[i: i + 35]) for w in split for i in range(len(w) - 34)]
    expect = {}
    for k, w in enumerate(split):
        gone = {j for i in range(len(w) - 34) if seen.count(tuple(w[i: i + 35])) > 1 for j in range(i, i + 35)}
        expect[k] = (len(w), len(gone), hashlib.sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest())
    got = repeated_passages.remove_repeats(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in got} == expect


def test_index_finds_what_counting_finds():
    text = np.append(np.random.default_rng(0).integers(1, 4, 400), 0)
    start = np.arange(390)
    runs = [tuple(text[s: s + 6]) for s in range(len(text) - 5)]
    assert FmIndex(text, 6).repeated(start, 6).tolist() == [runs.count(runs[s]) > 1 for s in start]
