"""The operators applied to whole tables of a folder.

Each function takes a session and the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm import (benchmark_leaks, languages, near_documents, near_vectors, page_text, quality_grades,
                        repeated_passages, sharding, target_sampling, tokens, toxicity, whitening)
from curato.sources.tables import read_table



def held_out() -> Column:
    """Whether a document's labels only serve to measure a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and choice of every embedding at a cosine of 0.98."""
    return near_vectors.near_vectors(read_table(spark, tables, "embeddings"), least=0.98)


def documents_in_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    found = sharding.shards_of_equal_bytes(read_table(spark, tables, "documents"), shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE tokens of every document."""
    return tokens.token_counts(read_table(spark, tables, "documents"), tokens.vocabulary_path("byte_bpe_50k.json"), limit=512)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected quality grade of every document, the probability of grade 1 or better, and whether it is selected."""
    docs, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    return quality_grades.document_grades(docs, quality_grades.quality_model(docs, labels), least=1)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents that share 85 percent of their five-word runs."""
    return near_documents.near_documents(read_table(spark, tables, "documents"), percent=85)


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    return page_text.page_texts(read_table(spark, tables, "pages"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    model = toxicity.toxicity_model(docs, labels.where(~held_out()))
    scored = toxicity.toxicity_scores(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    found = repeated_passages.without_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", "removed_words", "removed_runs")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token sequences with power-of-two lengths, described by their checksums."""
    found = tokens.pack(read_table(spark, tables, "documents"), tokens.vocabulary_path("word_bpe_49k.json"), end_id=2)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                        F.lit(0).cast("long").alias("offset"), "bucket")


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding on the four leading principal components, scaled to unit variance."""
    found = whitening.whitened_vectors(read_table(spark, tables, "embeddings"), components=4, steps=256)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a third of them is held out to measure it."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = languages.text_languages(docs, languages.language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score",
                        F.size("spans").alias("n_spans"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Weight of every document, and the rank of the twentieth drawn because their words are commoner in the benchmark."""
    return target_sampling.resampled(*(read_table(spark, tables, t) for t in ("documents", "benchmark")), percent=5)
