"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the documents that the stage before it kept and the folder
with the other tables, and returns documents. ``run`` writes every stage's result to the
shared checkpoint folder and reads it back, so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import decontaminate, disclosure, mixing, near_duplicates, quality
from transitlake.session import fresh_run_dir

#: Score below which a document is rejected.
GOOD = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality(model) >= GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; repeated rows count as one.

    Each text of an id is a document of its own, and so is each text without an id.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    found = near_duplicates.near_duplicate_classes(docs.select(key.alias("doc_id"), "text"))
    gone = found.where("NOT kept").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct("*").alias("document"))
    return rows.join(gone, "key", "left_anti").dropDuplicates(["key"]).select("document.*")  # one shuffle for both


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return disclosure.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
