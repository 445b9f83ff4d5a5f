"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's target
over its size. The expected copies are summed up along the source's documents, a
random offset is added, and a document is taken once for each whole number that its
step crosses. Documents stand in order of their size, so the words taken follow the
target closely whatever the sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
LIMIT = 2.0
#: A source's documents are counted in this many slices of each size class, so a prefix sum only meets the counts.
SLICES = 64


def word_count(text: str) -> F.Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   limit: float = LIMIT) -> DataFrame:
    """(source_no, source, source_size, target) from one row (source, source_size) per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times the whole size. No target passes ``limit`` times its source's size;
    what is cut goes to the others by weight. So every target is the smaller of that
    limit and ``level * weight``. With the sources sorted by limit over weight, the
    first k are at their limit for the smallest k whose level fits the next source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fit = Window.orderBy("_ratio", "source_no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("source_no", F.row_number().over(order) - 1)
            .withColumn("_weight", weight)
            .withColumn("_cap", F.lit(limit) * F.col("source_size"))
            .withColumn("_ratio", F.col("_cap") / F.col("_weight")))
    whole = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(
        F.sum("_cap").over(fit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(fit.rowsBetween(0, Window.unboundedFollowing)))
    first = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "source_no", "_level"))).over(whole)["_level"]
    target = F.least("_cap", F.coalesce(first, F.lit(float("inf"))) * F.col("_weight"))
    return rows.select("source_no", "source", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents with size, source_size, target and copies, how often the mix takes them.

    ``docs`` has doc_id, source and size, and any other columns; one named like a result
    gives way. Null sources are one source. Documents without words are taken like the
    others and add nothing. Equal rows may swap their copies. Runs agree with each other.
    """
    docs = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("of"),
                       F.coalesce("size", F.lit(0)).cast("long").alias("words"))
    sizes = docs.groupBy(F.col("of").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes)
    kind = F.floor(4 * F.log2(F.col("words") + 1)).cast("int")
    docs = (docs.join(targets, F.col("of").eqNullSafe(F.col("source")))
            .withColumn("kind", kind).withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(SLICES)).cast("int")))
    cell = ["source_no", "kind", "slice"]
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("kind", "slice")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    cells = docs.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).select(*cell, before.alias("before"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("words", "id")) + F.col("before")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    up_to = lambda n: F.floor(offset + n * F.col("rate"))
    out = (docs.join(cells, cell).withColumn("rate", rate).withColumn("place", place)
           .withColumn("copies", up_to(F.col("place")) - up_to(F.col("place") - 1)))
    own = {"size": "words", "source_size": "source_size", "target": "target", "copies": "copies"}
    kept = [c for c in docs.schema["row"].dataType.names if c not in own]
    return out.select(*[F.col("row")[c].alias(c) for c in kept], *[F.col(v).alias(k) for k, v in own.items()])


def repeat_documents(docs: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it, with all columns it had plus copy, counted from 1.

    A column that is named copy gives way.
    """
    kept = [c for c in docs.columns if c != "copy"]
    mixed = mix(docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*kept).alias("document")))
    return (mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("document.*", "copy"))
