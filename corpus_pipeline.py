"""The corpus pipeline: from raw documents to a training mix.

Each stage reads the documents that the one before kept and writes its own, so
a job that breaks off can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.decontamination import drop_contaminated
from eventide.llm.line_duplicates import drop_repeated_lines
from eventide.llm.mixing import mix_documents
from eventide.llm.near_duplicates import drop_near_duplicates
from eventide.llm.scratch import materialize
from eventide.llm.toxicity import drop_toxic, train_on_folder


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, does not reject."""
    return drop_toxic(docs, train_on_folder(docs, data_dir))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with repeated passages left only where they stand first; those with hardly anything else go."""
    return drop_repeated_lines(docs, keep_emptied=False, min_left=0.2)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the folder's benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document once per pass that takes it, numbered in ``epoch``."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
