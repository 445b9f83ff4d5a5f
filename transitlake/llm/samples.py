"""Bounded training samples, the same ones on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, key: str, by: str, per_value: int) -> DataFrame:
    """About ``per_value`` rows of each value of ``by``, chosen by a hash of ``key``; null values are left out."""
    share = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = rows.groupBy(F.col(by).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    return (rows.join(counts, F.col(by) == F.col("_value"))
            .where(share * F.col("_rows") < per_value).drop("_value", "_rows"))


def _known(labels: DataFrame, label: str) -> DataFrame:
    return labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)").distinct()


def class_sizes(docs: DataFrame, labels: DataFrame, label: str) -> tuple[int, int]:
    """How many of all labelled documents are of class 0 and 1; a sample doesn't tell, as it evens them out."""
    found = docs.select("doc_id").join(_known(labels, label), "doc_id").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()
    size = {r.label: r.n for r in found}
    return size.get(0, 0), size.get(1, 0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """(text, label) of a bounded number of labelled documents of each class.

    The sample of the labels has at most ``4 * per_value`` rows, so it is broadcast
    and the texts are only scanned.
    """
    few = balanced_sample(_known(labels, label), "doc_id", "label", per_value).limit(4 * per_value)
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "label")
