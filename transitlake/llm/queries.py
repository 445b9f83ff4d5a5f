"""The operators applied to whole tables in a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import decontaminate, disclosure, embeddings, language, mixing, near_duplicates, quality, repeated_passages, toxicity, vector_codes, web_archive
from transitlake.session import fresh_run_dir, stored


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _remainder(n: int) -> F.Column:
    """Splits documents into n parts by the checksum of their id; held-out scores need a fixed split."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labels outside one quarter of the ids."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    model = quality.fit(docs.where(~held_out), _read(spark, folder, "labels"))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document and its toxic spans, learned from the labels outside one fifth of the ids."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    field = toxicity.fit(docs.where(~held_out), _read(spark, folder, "labels"))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(field).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents outside one quarter of the ids."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    model = language.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language(model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = stored(_read(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of each kind, a checksum of the pattern matches, and all spans."""
    found = disclosure.find_personal_data(_read(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(k) for k in disclosure.KINDS])
    line = lambda kind, s: F.concat_ws(":", kind, s["start"], s["end"])
    base = F.transform(F.array_sort("base"), lambda s: line(F.element_at(kinds, s["kind"] + 1), s))
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[number(k).alias(f"n_{name}") for k, name in enumerate(disclosure.KINDS)],
        F.sha2(F.concat_ws(",", base).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", base, F.transform("revealing", lambda s: line(F.lit("word"), s))).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how complete it is."""
    return decontaminate.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of each embedding among all embeddings."""
    return embeddings.embedding_classes(_read(spark, folder, "embeddings"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of each document among all documents, by shared word sequences."""
    return near_duplicates.near_duplicate_classes(_read(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many repeated passages take away, and a checksum of the others."""
    kept = repeated_passages.remove_repeats(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code as hex digits, its error, that of its label, and a checksum of the codebooks."""
    coded, codebooks = vector_codes.encode_vectors(_read(spark, folder, "embeddings"))
    return vector_codes.label_errors(stored(coded)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_checksum(codebooks)).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back from them: size, digest and kind of each record."""
    archives = fresh_run_dir(spark, "pages")
    web_archive.write_archives(_read(spark, folder, "pages"), archives)
    return web_archive.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
