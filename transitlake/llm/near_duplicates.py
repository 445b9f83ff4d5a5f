"""Documents with nearly the same word sequences: an n-gram Jaccard join.

Candidates come from a forest of MinHash prefix tries. In each tree a document has a
signature of ``DEPTH`` labels of one byte, packed into one number, so the order of the
numbers is that of the trie, and documents that share the first labels are in one branch.
The longer the prefix, the fewer false candidates and the lower the recall. How similar
neighbours of the first tree are, by all their labels, tells how far prefixes must be
shortened until the forest finds the target share of the links in this collection.

Branches connect candidates into groups. A compact group is verified as a whole. A group
that is a long chain of documents, each like the next one only, is verified branch by
branch, so its cost grows with its length and not with the square of it. Every pair is
verified once, on the exact sets.

Words are compared without case and ASCII punctuation. Documents of fewer words than an
n-gram count as one n-gram; documents without words are like no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.links import TILE_RESULT, classes, tile_links
from transitlake.llm.words import gram_starts, grams, mix, pieces, read_words
from transitlake.operators.components import star_labels
from transitlake.session import stored

WORDS = 5
THRESHOLD = 0.8
TREES = 32
DEPTH = 8
RECALL = 0.99999
#: Most n-grams and documents of a block; a larger group is verified in several tiles.
BLOCK_GRAMS = 1 << 20
BLOCK_ROWS = 2048
#: Documents up to which a group is always verified as a whole.
CHAIN = 64
#: Odd numbers and offsets that make the hash functions of all labels.
_ODD = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, TREES, DEPTH) | np.uint32(1)


def found_share(similarity: np.ndarray, length: int) -> np.ndarray:
    """Share of the pairs of a similarity that share a prefix of ``length`` labels in some tree."""
    return 1 - (1 - similarity ** length) ** TREES


def prefix_length(similarity: np.ndarray, times: np.ndarray, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix with which the forest finds ``recall`` of the links.

    The links are known by their similarity, seen so many times in one tree at full
    depth. Similar pairs are seen there more often than others, which is made up for.
    One link at the threshold is added, so that few links never make the search careless.
    """
    similarity, times = np.append(np.maximum(similarity, threshold), threshold), np.append(times, 1)
    weight = times / similarity ** DEPTH
    length = DEPTH
    while length > 1 and (weight * found_share(similarity, length)).sum() < recall * weight.sum():
        length -= 1
    return length


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's distinct n-grams, sorted, and their bounds."""
    words = read_words(texts, fold=True)
    start, bound = gram_starts(words.first, WORDS)
    code = grams(words.code, WORDS)[start] if len(start) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bound))
    few = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(bound) == 0))
    short = [grams(words.code[words.first[k]: words.first[k + 1]], words.first[k + 1] - words.first[k])[0] for k in few]
    code, owner = np.append(code, np.array(short, np.uint64)), np.append(owner, few)
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sketch(texts: pa.Array) -> list[dict]:
    """For each text a code of its whole set, the set's size and its signature in each tree."""
    code, bound = shingles(texts)
    full = np.flatnonzero(np.diff(bound))
    if not len(full):
        return [{}] * len(texts)
    whole = np.add.reduceat(mix(code), bound[full])
    low, branch = (code >> np.uint64(32)).astype(np.uint32), np.zeros((len(full), TREES), np.uint64)
    for tree in range(TREES):
        for k in range(DEPTH):
            least = np.minimum.reduceat(low * _ODD[0, tree, k] + _ODD[1, tree, k], bound[full])
            branch[:, tree] = branch[:, tree] << np.uint64(8) | mix(least.astype(np.uint64)) >> np.uint64(56)
    out: list[dict] = [{}] * len(texts)
    for k, node, size, labels in zip(full, whole.view(np.int64), np.diff(bound)[full], branch.view(np.int64), strict=True):
        out[k] = {"node": node, "size": size, "labels": labels}
    return out


def _overlaps(code: np.ndarray, bound: np.ndarray, threshold: float):
    """A function for ``tile_links`` that tells which sets have a Jaccard similarity of ``threshold`` or more."""
    size = np.diff(bound)
    owner = np.repeat(np.arange(len(size)), size)
    _, name, times = np.unique(code, return_inverse=True, return_counts=True)
    shared = times[name] > 1  # n-grams of one set only add nothing to an overlap
    rank = np.cumsum(times > 1) - 1
    name, owner = rank[name[shared]], owner[shared]
    order = np.argsort(name, kind="stable")
    name, owner = name[order], owner[order]

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = np.zeros((len(a), len(b)), np.float32)
        place = np.full((2, len(size)), -1)
        place[0, a], place[1, b] = np.arange(len(a)), np.arange(len(b))
        mine = np.zeros(name[-1] + 1 if len(name) else 0, bool)
        mine[name[place[0, owner] >= 0]] = True
        column = (np.cumsum(mine) - 1)[name] if len(name) else name
        used = mine[name] if len(name) else np.zeros(0, bool)
        column, who = column[used], owner[used]
        for at in range(0, int(mine.sum()), 4096):
            part = slice(*np.searchsorted(column, [at, at + 4096]))
            sides = []
            for side, n in ((0, len(a)), (1, len(b))):
                row = place[side, who[part]]
                x = np.zeros((n, 4096), np.float32)
                x[row[row >= 0], column[part][row >= 0] - at] = 1
                sides.append(x)
            common += sides[0] @ sides[1].T
        either = size[a][:, None] + size[b] - common
        return common >= threshold * either - 1e-6

    return similar


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, n_links, component_id, kept) for each row of (doc_id, text).

    Rows are linked if their sets of n-grams have a Jaccard similarity of ``threshold``
    or more; equal sets are compared once. Rows without doc_id or without words are
    alone. Of each class the row with the smallest id is kept.
    """
    kind = pa.struct([("node", pa.int64()), ("size", pa.int64()), ("labels", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<node:bigint,size:bigint,labels:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([row for piece in pieces(texts) for row in _sketch(piece)], kind)

    docs = docs.select(F.col("doc_id").alias("id"), "text")
    rows = docs.select("id", F.xxhash64("text").alias("text_key"), sketch("text").alias("s")).select("id", "text_key", "s.*")
    rows = stored(rows.withColumn("node", F.when(F.col("id").isNotNull(), F.col("node"))))
    sets = stored(rows.where("node IS NOT NULL").groupBy("node")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "text_key", "size", "labels")).alias("one"))
                  .select("node", "copies", "one.*"))
    groups = _candidate_groups(sets, _measured_length(sets, threshold))
    chosen = _blocks(sets.join(groups, "node"), threshold)
    texts = docs.withColumn("text_key", F.xxhash64("text"))
    tiled = texts.join(chosen, ["id", "text_key"]).dropDuplicates(["group", "low", "high", "node"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            node, copies, block = (tile[c].to_numpy() for c in ("node", "copies", "block"))
            if tile["low"][0] == tile["high"][0] or (block != block[0]).any():
                similar = _overlaps(*shingles(tile["text"].combine_chunks()), threshold)
                tree = tile["tree"][0].as_py()
                yield tile_links(node, copies, block, similar if tree is None else _first_met(similar, tile["prefixes"].combine_chunks(), tree))

    key = ["group", "low", "high"]
    tiles = (tiled.select(*key, "block", "node", "copies", "tree", "prefixes", "text").repartition(*key).sortWithinPartitions(*key)
             .mapInArrow(verify, TILE_RESULT))
    return classes(rows.select("id", "node"), tiles).withColumnRenamed("id", "doc_id")


def _measured_length(sets: DataFrame, threshold: float) -> int:
    """The prefix length that the similarities of neighbours in the first tree ask for."""
    first = sets.select("node", F.col("labels")[0].alias("path"))
    centres = first.groupBy("path").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = first.join(centres, "path").where("node <> centre").select("node", "centre").join(sets.select("node", "labels"), "node")
    other = sets.select(F.col("node").alias("centre"), F.col("labels").alias("others"))
    equal = lambda a, b: sum((F.shiftright(a.bitwiseXOR(b), 8 * k).bitwiseAND(F.lit(255)) == 0).cast("int") for k in range(DEPTH))
    same = F.aggregate(F.zip_with("labels", "others", equal), F.lit(0), lambda x, y: x + y)
    seen = pairs.join(other, "centre").groupBy(same.alias("same")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    # Labels of one byte are equal by chance once in 256 times.
    similarity = (seen["same"].to_numpy(float) / (TREES * DEPTH) - 1 / 256) / (1 - 1 / 256)
    links = similarity >= threshold
    return prefix_length(similarity[links], seen["n"].to_numpy(float)[links], threshold)


def _candidate_groups(sets: DataFrame, length: int) -> DataFrame:
    """(node, group, tree, prefixes): the groups in which each node is verified.

    All nodes that branches connect are one group, without a tree, unless its branches
    have fewer pairs altogether; then each branch is a group, and ``prefixes`` tell in
    which tree two nodes meet first.
    """
    prefixes = F.transform("labels", lambda x, tree: F.xxhash64(F.shiftright(x, 8 * (DEPTH - length)), tree))
    known = sets.select("node", prefixes.alias("prefixes"))
    branches = known.select("node", F.explode("prefixes").alias("branch"))
    centres = branches.groupBy("branch").agg(F.min("node").alias("v"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n")).where("v < last")
    edges = branches.join(centres, "branch").where("node <> v").select(F.col("node").alias("u"), "v").distinct()
    whole = stored(star_labels(edges).withColumnRenamed("label", "group"))
    by_branch = centres.join(whole, F.col("v") == F.col("node")).groupBy("group").agg(F.sum(F.col("n") * F.col("n").cast("double")).alias("pairs"))
    chains = (whole.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHAIN).join(by_branch, "group")
              .where(F.col("pairs") < F.col("n") * F.col("n").cast("double")).select("group"))
    chains = stored(chains)
    compact = whole.join(chains, "group", "left_anti").select("node", "group", F.lit(None).cast("int").alias("tree"), F.lit(None).cast("array<bigint>").alias("prefixes"))
    linked = whole.join(chains, "group", "left_semi").select("node").join(known, "node")
    split = (linked.select("node", "prefixes", F.posexplode("prefixes").alias("tree", "group")).join(centres.select(F.col("branch").alias("group")), "group")
             .select("node", "group", "tree", "prefixes"))
    return compact.unionByName(split)


def _first_met(similar, prefixes: pa.ListArray, tree: int):
    """``similar`` for the pairs that share no branch of an earlier tree: those are verified there."""
    earlier = prefixes.flatten().to_numpy().reshape(len(prefixes), TREES)[:, :tree]

    def new(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = similar(a, b)
        row, column = np.nonzero(found)
        found[row, column] = ~(earlier[a[row]] == earlier[b[column]]).any(axis=1)
        return found

    return new


def _blocks(nodes: DataFrame, threshold: float) -> DataFrame:
    """Each node with the tiles (group, low, high) that it is verified in, and its block.

    A group that fits is one tile. A larger one is cut by size, in steps so wide that
    similar sets lie in the same or neighbouring steps, and each step into blocks.
    """
    step = F.floor(F.log(F.col("size")) / -np.log(threshold - 0.01)).cast("int")
    nodes = nodes.withColumn("step", step)
    need = F.ceil(F.greatest(F.sum("size") / BLOCK_GRAMS, F.count(F.lit(1)) / BLOCK_ROWS)).cast("int")
    steps = nodes.groupBy("group", "step").agg(need.alias("blocks"), F.sum("size").alias("grams"), F.count(F.lit(1)).alias("n"))
    plans = steps.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("step", "blocks"))).alias("blocks"),
        ((F.sum("grams") <= BLOCK_GRAMS) & (F.sum("n") <= BLOCK_ROWS)).alias("small"))
    at = lambda s: F.coalesce(F.try_element_at("blocks", s), F.lit(0))
    number = lambda s, k: s * F.lit(1 << 20) + k
    own = F.when(F.col("small"), F.lit(0)).otherwise(number(F.col("step"), F.pmod("node", at(F.col("step"))).cast("int")))
    others = lambda s: F.transform(F.filter(F.sequence(F.lit(0), at(s)), lambda k: k < at(s)), lambda k: number(s, k))
    partners = F.when(F.col("small"), F.array(F.lit(0))).otherwise(
        F.concat(*[others(F.col("step") + d) for d in (-1, 0, 1)]))
    return (nodes.join(plans, "group").withColumn("block", own.cast("long")).withColumn("other", F.explode(partners))
            .select("id", "text_key", "node", "copies", "group", "tree", "prefixes", "block",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile from batches that are sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("group", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and a == 0 and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in ("group", "low", "high")):
                yield pa.Table.from_batches(held)
                held = []
            if a and held:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
