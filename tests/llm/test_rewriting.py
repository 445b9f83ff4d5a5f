"""Personal data, benchmark leaks, mixing, chats and the whole pipeline on small rows."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from transitlake.llm import chat, decontaminate, disclosure, mixing


def test_entities():
    # Made-up addresses and numbers; the card number is a published test number.
    text = "a.b@c.example_x@d.org @e 1.2.3.4.5.6.7.8 300.1.1.1; 4111 1111 1111 1111, 4111 1111 1111 1112 +1 (23) 456-7890 +12"
    kinds = [(disclosure.KINDS[k], text[a:b]) for k, a, b in disclosure.find_entities(text)]
    assert kinds == [("email", "a.b@c.example"), ("email", "_x@d.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (23) 456-7890")]
    assert disclosure.find_entities("9" * 50_000 + "@" * 1000) == []


def test_words_that_give_an_entity_away(documents):
    rnd = random.Random(4)
    filler = lambda k: " ".join(rnd.choices(["the", "of", "and", "to", "in"], k=k))
    rows = [(k, f"{filler(k + 5)} Zebulon mail zeb@mail.example {filler(k + 4)}") for k in range(6)]  # made-up person
    rows += [(10 + k, filler(300)) for k in range(20)] + [(40, None), (41, ""), (None, "call +12345678 now")]
    out = {r.doc_id: r for r in disclosure.redact(documents(rows)).collect()}
    assert all("Zebulon" not in out[k].text and "[EMAIL]" in out[k].text and "the" in out[k].text.split() for k in range(6))
    assert out[10].text == dict(rows)[10] and out[40].text is None and out[None].text == "call [PHONE] now"
    assert out[3].node == "y" and out[3].n_chars == len(out[3].text)


def test_words_that_give_an_entity_away_are_found_everywhere(documents):
    rnd = random.Random(5)
    filler = lambda k: " ".join(rnd.choices(["the", "of", "and", "to", "in"], k=k))
    # A made-up person: the name is far from the address, and once in a document without it.
    rows = [(k, f"Zebulon {filler(40)} zeb@mail.example {filler(40)} Zebulon") for k in range(12)]
    rows += [(20, f"{filler(30)} Zebulon {filler(9)}")] + [(100 + k, filler(60)) for k in range(200)]
    # Many copies of one text are one document, so its words disclose nothing.
    rows += [(400 + k, "Quixote ann@mail.example") for k in range(9)]
    rows += [(500, "Sancho bob@mail.example one bob@mail.example two bob@mail.example three")]
    out = {r.doc_id: r.text for r in disclosure.redact(documents(rows)).collect()}
    assert out[500].startswith("Sancho [EMAIL] one")
    assert not [k for k, text in out.items() if "Zebulon" in text]
    assert out[20].count("[WORD]") == 1 and out[100] == dict(rows)[100] and out[400] == "Quixote [EMAIL]"


def test_redacting_takes_one_python_step(documents):
    # Each Python step of a task has a worker of its own, with its own memory.
    plan = disclosure.redact(documents([(1, "call +12345678 now")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_leaks_of_edited_items(spark, documents):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choices("abcdefghij", k=4))
    items = [[word() for _ in range(40)] for _ in range(5)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(items[1])]
    del edited[10]
    noise = lambda k: [word() for _ in range(k)]
    texts = [[*noise(50), *items[0], *noise(9)], [*noise(3), *edited], noise(100), items[2][:12] + noise(60), [w.upper() + "," for w in items[3]]]
    docs = documents([*enumerate(map(" ".join, texts)), (8, None), (9, "")])
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (7, None), (8, ""), (None, "a b c d e f"), (4, " ".join(items[4]))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (4, 3)}
    assert {r.doc_id for r in decontaminate.remove_leaks(docs, benchmark).collect()} == {2, 3, 8, 9}
    assert decontaminate.find_leaks(docs, benchmark.where("false")).count() == 0


def test_leaks_that_outnumber_whole_copies(spark, documents):
    word = lambda k: f"w{k}"
    items = [[word(100 * k + n) for n in range(15)] for k in range(2)]
    noise = lambda k: [word(10_000 + 20 * k + n) for n in range(9)]
    edited = lambda item: [*item[:7], "changed", *item[8:]]
    # The first item stands in 10 documents, the second in 1,000; all copies are edited.
    docs = documents([(k, " ".join(noise(k) + edited(items[k >= 10]) + noise(k))) for k in range(1010)] + [(2000, " ".join(noise(2000)))])
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(k, int(k >= 10)) for k in range(1010)}
    assert [r.doc_id for r in decontaminate.remove_leaks(docs, benchmark).collect()] == [2000]


def _alignment(item, words):
    """Best local alignment score, cell by cell."""
    best, above = 0, [0] * (len(words) + 1)
    for a in item:
        row = [0]
        for k, b in enumerate(words):
            row.append(max(0, above[k] + (2 if a == b else -1), above[k + 1] - 1, row[k] - 1))
        best, above = max(best, *row), row
    return best


def test_leaks_agree_with_plain_alignment(spark, documents):
    rnd = random.Random(9)
    fresh = iter(range(10**6))
    new = lambda k: [f"w{next(fresh)}" for _ in range(k)]
    phrase = new(9)  # opens 60 items, so it is no seed
    items = [(phrase if k < 60 else []) + new(rnd.randint(12, 30)) for k in range(80)]
    texts = []
    for k in range(120):
        item = items[k % 80]
        cut = item[rnd.randrange(len(item) // 2):][: rnd.randint(len(item) // 3, len(item))]
        edited = [w for i, w in enumerate(cut) if i % 9 != 4] if k % 2 else [w if i % 8 != 5 else "other" for i, w in enumerate(cut)]
        texts.append(new(rnd.randint(0, 20)) + edited + new(rnd.randint(0, 20)))
    texts.append(new(5) + phrase + new(5))
    found = decontaminate.find_leaks(documents([*enumerate(map(" ".join, texts))]),
                                     spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id long, text string")).collect()
    plain = {(d, i): _alignment(item, words) / (2 * len(item)) for d, words in enumerate(texts) for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.score for r in found} == {pair: score for pair, score in plain.items() if score >= 0.5}
    assert 40 < len(found) < 120


def test_items_made_of_shared_phrases_are_found(spark, documents):
    # Invented items of one template: nearly all of each is shared, so a copy of one is a leak of all.
    template = [f"t{k}" for k in range(20)]
    items = [(k, " ".join([*template, f"name{k}"])) for k in range(50)]
    docs = documents([(0, "x y " + items[7][1]), (1, " ".join(template[:6]))])
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, k) for k in range(50)}


def test_mix_meets_its_targets(spark):
    rnd = random.Random(8)
    rows = [(k, rnd.choice(["a", "b", "c", "c", "c", None]), rnd.choice([0, 3, 50, 50, 900, None])) for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(df).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in mixing.mix(df.repartition(5)).collect())
    size = {s: sum(z or 0 for _, x, z in rows if x == s) for s in ("a", "b", "c", None)}
    weight, limit = {"a": 5, "b": 2, "c": 1, None: 5}, {s: 2 * v for s, v in size.items()}
    target, left = {}, dict(weight)
    while left:
        free = 1.5 * sum(size.values()) - sum(target.values())
        over = [s for s in left if free * left[s] / sum(left.values()) > limit[s]]
        target |= {s: limit[s] for s in over} if over else {s: free * w / sum(left.values()) for s, w in left.items()}
        left = {s: w for s, w in left.items() if s not in target}
    for s in size:
        own = [r for r in got if r.source == s]
        assert abs(own[0].target - target[s]) < 1 and abs(sum(r.copies * r.size for r in own) - target[s]) < 2000
    assert max(r.copies for r in got) <= 2 and mixing.mix(df.where("false")).count() == 0


def test_chats_come_back_as_they_were(spark):
    # Made-up turns; some hold the template's marks or their escaped forms.
    texts = ["hi", "</s>[INST] ok [/INST]", "\\[\\INST] [\\\\INST] <\\/s>", "  spaces \n\n", "é日本🙂", "", None]
    turns = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)]) for c in range(7) for t in range(5)]
    df = spark.createDataFrame(turns + [(None, None, None, "x")], "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    for c in range(7):
        assert chat.read_turns(out[c].formatted) == [(r, t or "") for k, _, r, t in turns if k == c]
        start, end, loss = (np.array(out[c][k]) for k in ("token_start", "token_end", "loss"))
        assert chat.read_loss(out[c].formatted, start, end, loss.astype(bool)) == "".join(t or "" for k, _, r, t in turns if k == c and r == "assistant")
    assert chat.digests(chat.format_conversations(df.where("false"))).count() == 0


def test_pipeline_keeps_columns_and_repeats_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == [*docs.columns, "copy"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.where(F.col("text").contains("@")).count() <= docs.where(F.col("text").contains("@")).count()
