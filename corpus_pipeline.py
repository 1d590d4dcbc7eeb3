"""From raw documents to a training mix.

Five stages, each working on what the one before it kept: rule-based quality
filter, removal of repeated lines, near-duplicate documents, documents that
hold benchmark questions, and mixing the sources to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm import decontamination, line_dedup, quality_rules, simhash_dedup, source_mixing
from urbanflow.llm.text import read_table, words
from urbanflow.operators.materialise import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    verdicts = quality_rules.judge(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without repeated lines; those left without a word go."""
    cut = line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text"))
    return cut.where((F.col("n_removed") == 0) | (F.size(words(F.col("text"))) > 0)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash_dedup.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = decontamination.leaked_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each copy of a document, with its position, in training order."""
    return source_mixing.mix_documents(docs, source_mixing.mixing_plan(docs, F.size(words(F.col("text")))))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
