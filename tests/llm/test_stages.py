"""Stages of the corpus pipeline on odd rows. All texts are made up."""

import random

import corpus_pipeline
from transitlake.llm import language, mixing, near_duplicates, repeated_passages


def _text(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(0, 999)) for _ in range(n))


def test_one_of_several_near_copies_stays_whatever_their_ids(spark, documents):
    text = _text(1)
    near = [text + f" end{k}" for k in range(5)]
    rows = [(7, near[0]), (7, near[1]), (None, near[2]), (None, near[3]), (9, near[4]), (9, near[4]), (3, _text(2)), (None, _text(3)), (4, None), (5, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(rows), "").select("doc_id", "text").collect()
    groups = [(r.doc_id, r.text in near) for r in kept]
    assert sorted(groups, key=str) == sorted([(7, True), (3, False), (None, False), (4, False), (5, False)], key=str)


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(k, _text(k), "web", 999, "aim", [k], None) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target string, copies array<int>, copy int")
    out = mixing.repeat_documents(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        assert (r.size, r.target, r.copies) == (999, "aim", [r.doc_id])
        assert r.copy >= 1


def test_no_documents(spark, documents, data_dir):
    none = documents([(1, "x")]).where("doc_id > 1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, f"{data_dir}/sf0.001").count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert none.select(language.language(language.fit(none))).count() == 0
