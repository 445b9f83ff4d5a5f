"""Repairs conversations to a legal order of turns with as few changes as possible.

A legal conversation is an optional system turn and then user and assistant turns by
turns, or nothing at all. Turns can be kept, given another role, deleted or inserted, at
a cost each. What the cheapest repair is depends on roles and faults only, so each
conversation is written as one letter per turn, and what conversations have in common is
worked out once: frequent pairs of letters become a letter of their own, again and again
(Re-Pair), and each letter gets a table of the cheapest edits from every state to every
other. The table of a pair follows from those of its halves, by a min-plus product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import stored

#: Costs of the edits; a faulty end that stays costs CUT on top.
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
#: New letters are made in so many passes over the conversations, up to so many in each.
PASSES, PAIRS = 6, 40
#: Turns whose letters are put together first, so that no group of a long conversation is large.
STRETCH = 1 << 16
SPACE = r"\x20\x09-\x0D"
FAULTS = ("blank", "duplicate", "truncated")

# States: nothing yet, behind the system turn, behind a user turn, behind an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: Role that a turn gets in each state, if it gets one, and where that leads.
_GIVEN = [("u", 2), ("u", 2), ("a", 3), ("u", 2)]
#: Cheapest inserts from each state to a legal end.
_END = ["", "II", "I", ""]
_NEVER = 1 << 40
_FIRST_LETTER = 0x100
_ROLES = "sua-"
_STEP = pa.struct([("step", pa.int64()), ("edit", pa.string()), ("place", pa.int64()), ("due", pa.string())])


class Table(NamedTuple):
    """Cheapest edits of a stretch of turns from each state to each other.

    ``rank`` orders the edits from one state by their letters, so that equally cheap
    ones are told apart without comparing any text. ``halves`` has the letters it was
    made from, ``middle`` the state between them, and ``edits`` those of a single turn.
    """

    cost: np.ndarray
    rank: np.ndarray
    middle: np.ndarray | None = None
    halves: tuple[str, str] | None = None
    edits: dict[tuple[int, int], str] | None = None


def _turn(role: str, fault: str) -> Table:
    """The table of one turn; before it, turns may be inserted."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, inserts = start, ""
        for _ in range(4):
            found = [(DELETE, "D", state)]
            if fault not in ("blank", "duplicate"):
                stay = CUT if fault == "truncated" else 0
                found.append((REROLE + stay, "R", _GIVEN[state][1]))
                if (state, role) in _NEXT:
                    found.append((stay, "K", _NEXT[state, role]))
            for cost, edit, to in found:
                way = (cost + INSERT * len(inserts), inserts + edit)
                ways[start, to] = min(way, ways.get((start, to), way))
            state, inserts = _GIVEN[state][1], inserts + "I"
    cost = np.full((4, 4), _NEVER)
    for at, (c, _) in ways.items():
        cost[at] = c
    text = [[ways.get((i, j), (0, "~"))[1] for j in range(4)] for i in range(4)]
    return Table(cost, np.argsort(np.argsort(text, axis=1, kind="stable"), axis=1), edits={at: w for at, (_, w) in ways.items()})


def _product(tables: dict[str, Table], pair: str) -> Table:
    """The table of two letters. Of equally cheap edits the first by letter is taken.

    Edits of the same turns that lead to different states differ, and none is the
    beginning of another, so the first half decides the order, then the second.
    """
    a, b = tables[pair[0]], tables[pair[1]]
    total = a.cost[:, :, None] + b.cost[None]
    order = np.where(total == total.min(axis=1, keepdims=True), a.rank[:, :, None], 9)
    middle = order.argmin(axis=1)
    key = np.take_along_axis(a.rank, middle, axis=1) * 4 + b.rank[middle, np.arange(4)]
    return Table(np.minimum(total.min(axis=1), _NEVER), np.argsort(np.argsort(key, axis=1, kind="stable"), axis=1), middle, (pair[0], pair[1]))


def letter(role: str, fault: str | None) -> str:
    """The letter of a turn whose role starts with ``role``."""
    kind = {"blank": 1, "duplicate": 1, "truncated": 2}.get(fault or "", 0)
    return chr(_FIRST_LETTER + 3 * _ROLES.index(role if role and role in "sua" else "-") + kind)


class Grammar:
    """Letters of single turns and of frequent pairs, with their tables."""

    def __init__(self) -> None:
        self.pairs: dict[str, str] = {}
        self.tables = {letter(r, f): _turn(r, f) for r in _ROLES for f in ("", "blank", "truncated")}

    def add(self, pair: str) -> None:
        self.pairs[pair] = new = chr(_FIRST_LETTER + 12 + len(self.pairs))
        self.tables[new] = _product(self.tables, pair)

    def shorten(self, letters: str) -> str:
        for pair, new in self.pairs.items():
            letters = letters.replace(pair, new)
        return letters

    def _spell(self, symbol: str, start: int, end: int) -> Iterator[str]:
        """The edits of a letter between two states."""
        todo = [(symbol, start, end)]
        while todo:
            symbol, start, end = todo.pop()
            table = self.tables[symbol]
            if table.halves is None:
                yield table.edits[start, end]
            else:
                middle = int(table.middle[start, end])
                todo += [(table.halves[1], middle, end), (table.halves[0], start, middle)]

    def repair(self, letters: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a shortened conversation, the first by letter of equal ones."""
        if not letters:
            return 0, ""
        cost, ways = [INSERT * len(e) for e in _END], []
        for symbol in reversed(letters):
            table = self.tables[symbol]
            best = [min((int(table.cost[i, j]) + cost[j], int(table.rank[i, j]), j) for j in range(4)) for i in range(4)]
            cost = [c for c, _, _ in best]
            ways.append([j for _, _, j in best])
        state, edits = 0, []
        for symbol, way in zip(letters, reversed(ways), strict=True):
            edits += self._spell(symbol, state, way[state])
            state = way[state]
        return cost[0], "".join(edits) + _END[state]


def find_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault) for each row of (conv_id, turn, role, text).

    Turns stand in order of their number, null first, then of role and text. A turn's
    fault is the first of: blank, without anything but white space; duplicate, with role
    and text of an earlier one; truncated, not ending in a full stop, exclamation or
    question mark. Null roles and texts count as empty, rows without conv_id as one
    conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return (rows.repartition("conv_id").withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
            .withColumn("again", seen).select("conv_id", "place", "turn", "role", "text", fault.alias("fault")))


def _letters(found: DataFrame) -> DataFrame:
    """(conv_id, letters) of each conversation, put together in two steps."""
    known = F.create_map(*[F.lit(x) for r in _ROLES for f in ("", "blank", "duplicate", "truncated") for x in (r + f, letter(r, f))])
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    joined = lambda at, text: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(at, text))), lambda x: x[text]), "")
    rows = found.select("conv_id", "place", known[F.concat(role, F.coalesce("fault", F.lit("")))].alias("letter"), F.floor(F.col("place") / STRETCH).alias("stretch"))
    return (rows.groupBy("conv_id", "stretch").agg(joined("place", "letter").alias("part"))
            .groupBy("conv_id").agg(joined("stretch", "part").alias("letters")))


def learn_grammar(letters: DataFrame, passes: int = PASSES, pairs: int = PAIRS) -> Grammar:
    """Letters for the pairs that are most frequent in ``letters``, then in what these leave, and so on.

    How many there are changes how much work is shared, never a result.
    """
    grammar = Grammar()
    for _ in range(passes):
        def count(batches: Iterator[pa.RecordBatch], now: Grammar = grammar) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = now.shorten("\n".join(batch.column("letters").to_pylist()))
                code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
                both = code[:-1] << 32 | code[1:]
                pair, n = np.unique(both[(code[:-1] != 10) & (code[1:] != 10)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

        found = (letters.select("letters").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                 .where("n > 1").orderBy(F.desc("n"), "pair").limit(pairs).collect())
        if not found:
            break
        for row in found:
            grammar.add(chr(row.pair >> 32) + chr(row.pair & 0xFFFFFFFF))
    return grammar


def plan_repairs(found: DataFrame) -> DataFrame:
    """(conv_id, cost, audit) of the cheapest repair of each conversation in ``find_faults``' result.

    ``audit`` has a letter for each edit, in order: K keeps a turn, R gives it the role
    that is due, D deletes it, I inserts an empty turn. Blank and repeated turns are always deleted.
    """
    letters = stored(_letters(found))
    grammar = learn_grammar(letters)

    @F.arrow_udf("struct<cost:bigint,audit:string>")
    def repair(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()  # equal conversations are worked out once
        short = grammar.shorten("\n".join(coded.dictionary.to_pylist())).split("\n")
        plans = pa.array([dict(zip(("cost", "audit"), grammar.repair(s), strict=True)) for s in short],
                         pa.struct([("cost", pa.int64()), ("audit", pa.string())]))
        return plans.take(coded.indices)

    return letters.select("conv_id", repair("letters").alias("plan")).select("conv_id", "plan.*")


def _steps(audit: str) -> pa.StructArray:
    """For each edit its number, the turn it is for, and the role that is due there.

    A legal conversation has an odd number of turns only with a system turn in front.
    """
    edit = np.frombuffer(audit.encode(), np.uint8)
    turn = np.cumsum(edit != ord("D"))
    due = np.where((turn - turn[-1]) % 2 == 0, "assistant", "user")
    place = np.where(edit == ord("I"), 0, np.cumsum(edit != ord("I")))
    return pa.StructArray.from_arrays([pa.array(np.arange(1, len(edit) + 1)), pa.array(list(audit)), pa.array(place), pa.array(due, pa.string())],
                                      ["step", "edit", "place", "due"])


def apply_repairs(found: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, step, edit, role, text) of the turns that the plans leave; ``step`` counts deleted ones too."""
    @F.arrow_udf("array<struct<step:bigint,edit:string,place:bigint,due:string>>")
    def steps(audits: pa.Array) -> pa.Array:
        parts = [_steps(a) for a in audits.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(parts)) if parts else pa.array([], pa.list_(_STEP))

    edits = plans.select(F.col("conv_id").alias("id"), F.explode(steps("audit")).alias("e")).select("id", "e.*").where("edit <> 'D'")
    turns = found.select("conv_id", F.col("place").alias("at"), "role", "text")
    return (edits.join(turns, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("place") == F.col("at")), "left")
            .select(F.col("id").alias("conv_id"), "step", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("due")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def count_faults(found: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal) of each conversation in ``find_faults``' result.

    ``gaps`` is how many turn numbers are lacking between the first and the last, and
    ``illegal`` how many neighbours are no system and user, user and assistant, or
    assistant and user turn.
    """
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial)
    span = F.try_subtract(F.max("turn"), F.min("turn")) + 1 - F.count_distinct("turn")
    return (found.withColumn("pair", pair).groupBy("conv_id")
            .agg(F.coalesce(span, F.lit(0)).alias("gaps"), *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in FAULTS],
                 F.count_if(F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))).alias("illegal")))
