"""From raw documents to training sequences in five stages, each written as Parquet before the next begins.

Run it with ``run(spark, folder)`` on a folder that holds the tables documents, labels and benchmark. Stages keep the
columns of documents; the last one returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm import benchmark_leaks, near_documents, quality_grades, repeated_passages, tokens
from curato.llm.work import stored
from curato.sources.tables import read_table

# The lowest quality grade in labels that is good enough to learn from.
GOOD_GRADE = 1


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of a good grade is at least one half."""
    model = quality_grades.quality_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_grades.of_good_quality(docs, model, least=GOOD_GRADE)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left without text go."""
    cut = repeated_passages.without_repeated_passages(docs)
    left = cut.where((F.col("removed_runs") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_runs") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_documents.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = benchmark_leaks.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return tokens.pack(docs, tokens.vocabulary_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", cut_repeats),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
