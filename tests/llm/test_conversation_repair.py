"""Repairs against a plain search that carries every edit's text along. All turns are made up, with faults on purpose."""

import random

import pytest

from transitlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain(turns):
    """Faults and (cost, audit, repaired turns) of one conversation."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    states, faults = {"": (0, "", [])}, []

    def better(states, state, way):
        if state not in states or way[:2] < states[state][:2]:
            states[state] = way

    def insert(states):
        for _ in range(3):
            for state, (cost, audit, out) in list(states.items()):
                for role in ("user", "assistant"):
                    if (state, role[0]) in NEXT:
                        better(states, role[0], (cost + 5, audit + "I", [*out, (role, "")]))

    for k, (_, role, text) in enumerate(turns):
        end = text.rstrip(" \t\n\v\f\r")
        earlier = (role, text) in [v[1:] for v in turns[:k]]
        faults.append("blank" if not end else "duplicate" if earlier else "truncated" if end[-1] not in ".!?" else None)
        insert(states)
        after = {}
        for state, (cost, audit, out) in states.items():
            better(after, state, (cost + 2, audit + "D", out))
            for name, price, edit in [(role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")]:
                if (state, name[:1]) in NEXT and faults[-1] in (None, "truncated"):
                    better(after, NEXT[state, name[:1]], (cost + price + 5 * (faults[-1] == "truncated"), audit + edit, [*out, (name, text)]))
        states = after
    insert(states)
    return faults, min((states[s] for s in ("", "a") if s in states), key=lambda way: way[:2])


@pytest.mark.parametrize("stretch", [repair.STRETCH, 4])
def test_repairs_equal_a_plain_search(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    texts = ["Yes.", "No!", "Why?", "Well", "Oh. ", " \t", "", None, "é。", "End. "]
    rows = [(c if c else None, rng.choice([None, k, k, k, k + 2]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"Turn {k}.", 9, "x") for c in range(150) for k in range(rng.choice([1, 2, 3, 5, 9, 40]))]
    found = repair.find_faults(spark.createDataFrame(rows, SCHEMA).repartition(5)).cache()
    plans = repair.plan_repairs(found)
    repaired = {}
    for r in repair.apply_repairs(found, plans).orderBy("conv_id", "step").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    counts = {r.conv_id: r for r in repair.count_faults(found).collect()}
    plans = {r.conv_id: (r.cost, r.audit) for r in plans.collect()}
    assert len(plans) == 150
    for conv in plans:
        faults, (cost, audit, out) = plain([(t, r, x) for c, t, r, x, *_ in rows if c == conv])
        assert plans[conv] == (cost, audit)
        assert repaired.get(conv, []) == out
        assert [counts[conv][f] for f in repair.FAULTS] == [faults.count(f) for f in repair.FAULTS]


def test_gaps_and_illegal_neighbours(spark):
    rows = [(1, 0, "system", "S.", 0, ""), (1, 3, "user", "A.", 0, ""), (1, 4, "user", "B.", 0, ""), (1, None, "user", "C.", 0, ""),
            (2, None, "assistant", "x" * 300_000 + ".", 0, ""), (3, -2**63, "user", "A.", 0, ""), (3, 2**63 - 1, "user", "B.", 0, "")]
    found = repair.find_faults(spark.createDataFrame(rows, SCHEMA))
    counts = {r.conv_id: (r.gaps, r.illegal) for r in repair.count_faults(found).collect()}
    assert counts == {1: (2, 2), 2: (0, 0), 3: (0, 1)}


def test_no_conversations(spark):
    found = repair.find_faults(spark.createDataFrame([], SCHEMA))
    plans = repair.plan_repairs(found)
    assert plans.count() == repair.apply_repairs(found, plans).count() == repair.count_faults(found).count() == 0
