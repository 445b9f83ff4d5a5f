"""Classifiers on invented texts: held-out accuracy and odd inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlake.llm import language, quality, toxicity

ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "12 34 !?"), (904, "word " * 30_000), (None, "some text"), (905, "same"), (905, "same")]


def _texts(seed, n=240):
    """Made-up prose; every third text is shouted junk, every fourth holds made-up insults."""
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        words = ["".join(rnd.choice(["ta", "ri", "no", "ke", "su"]) for _ in range(rnd.randint(1, 4))) for _ in range(rnd.randint(30, 90))]
        bad, toxic = k % 3 == 0, k % 4 == 0
        if toxic:
            for _ in range(4):
                words.insert(rnd.randrange(len(words)), rnd.choice(["zounderkite", "gobermouch"]))
        rows.append((k, " ".join(w.upper() + "!!" if bad else w for w in words) + ".", int(not bad), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = _texts(1)
    labels = spark.createDataFrame([(k, q, x) for k, _, q, x in rows], "doc_id long, quality int, toxic int")
    return spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), labels


def _accuracy(df, truth, expected):
    got = {r.doc_id: r.p for r in df.collect() if r.doc_id in truth}
    return sum((p >= 0.5) == bool(truth[k]) for k, p in got.items()) / len(got) >= expected


def test_quality_and_toxicity_on_new_texts(spark, corpus):
    fresh = _texts(2)
    docs = spark.createDataFrame([r[:2] for r in fresh] + ODD, "doc_id long, text string")
    model, field = quality.fit(*corpus), toxicity.fit(*corpus)
    good = docs.select("doc_id", quality.quality(model).alias("p"))
    found = docs.select("doc_id", "text", toxicity.toxicity(field).alias("f")).select("doc_id", "text", "f.spans", "f.score")
    assert _accuracy(good, {k: q for k, _, q, _ in fresh}, 0.97)
    assert _accuracy(found.withColumnRenamed("score", "p"), {k: x for k, _, _, x in fresh}, 0.97)
    assert all(0 <= r.p <= 1 for r in good.collect()) and good.count() == docs.count()
    insults = {r.text[s.start: s.end].strip("!").lower() for r in found.collect() for s in r.spans}
    assert {"zounderkite", "gobermouch"} & insults


def test_scores_follow_the_ratio_of_all_labels(spark, monkeypatch):
    monkeypatch.setattr(quality, "FIT_ROWS", 200)
    monkeypatch.setattr(toxicity, "FIT_ROWS", 200)
    # Made-up prose. One text in 12 is labelled bad and toxic. It looks like the others, but for a made-up
    # insult that all toxic texts hold and one in 20 of the clean ones: about 2 in 3 texts with it are toxic.
    plain = [(k, text) for k, text, good, toxic in _texts(5, 4800) if good and not toxic]
    insulting = {k for n, (k, _) in enumerate(plain) if n % 12 == 0 or n % 20 == 1}
    rows = [(k, text + " zounderkite" * 3 * (k in insulting)) for k, text in plain]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(n % 12 > 0), int(n % 12 == 0)) for n, (k, _) in enumerate(rows)], "doc_id long, quality int, toxic int")
    alike = spark.createDataFrame(plain, docs.schema)
    good = [r.s for r in alike.select(quality.quality(quality.fit(alike, labels)).alias("s")).collect()]
    toxic = [r.s for r in docs.where(F.col("doc_id").isin(insulting)).select(toxicity.toxicity(toxicity.fit(docs, labels))["score"].alias("s")).collect()]
    assert 0.8 < np.median(good) < 0.98 and 0.5 < np.median(toxic) < 0.8, (np.median(good), np.median(toxic))


def test_models_without_labels(spark, corpus):
    docs, labels = corpus
    none = labels.where("false")
    for column in (quality.quality(quality.fit(docs, none)), toxicity.toxicity(toxicity.fit(docs, none))["score"]):
        assert all(0 <= r.s <= 1 for r in docs.select(column.alias("s")).collect())
    assert docs.where("false").select(quality.quality(quality.fit(docs.where("false"), labels))).count() == 0


def test_language_of_new_texts(spark):
    rnd = random.Random(3)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "que", "ou"]}  # made-up languages
    text = lambda lang: " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(30))
    make = lambda n, at: [(at + k, text(lang), lang) for k, lang in enumerate(list(sounds) * n)]
    model = language.fit(spark.createDataFrame([*make(60, 0), (990, "x", None), (None, None, "aa")], "doc_id long, text string, lang string"))
    new = make(20, 0)
    docs = spark.createDataFrame([r[:2] for r in new] + ODD, "doc_id long, text string")
    got = {r.doc_id: r for r in docs.select("doc_id", language.language(model).alias("l")).select("doc_id", "l.*").collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang in new) >= 0.97 * len(new)
    assert {got[k].lang_pred for k in (900, 901, 902, 903)} == {"und"} and got[904].lang_pred in sounds
    assert all(0 <= r.score <= 1 for r in got.values())
