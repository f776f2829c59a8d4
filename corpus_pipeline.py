"""Turn a folder of documents into a training set: five stages, each a library operator.

Every stage takes ``(spark, docs, base_dir)``, works on all rows that the one
before it kept, and returns a DataFrame. ``run`` writes each result as Parquet to
the session's shared folder and reads it back as the next stage's documents, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.llm.decontamination import without_benchmark
from linetally.llm.mixing import mixed_documents
from linetally.llm.quality import kept_documents
from linetally.llm.simhash import one_per_group
from linetally.llm.texts import read
from linetally.llm.token_files import token_report, tokenizer_text
from linetally.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return kept_documents(docs, read(spark, base_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without_benchmark(docs, read(spark, base_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the token files and report each document's place in them."""
    return token_report(docs, tokenizer_text())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is that of the last."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
