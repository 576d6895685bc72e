"""Clean a document collection and pack it into training sequences.

Every stage takes ``(spark, docs, source_dir)`` and all that the stage before
it kept; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import decontamination, ngram_join, packing, substring_dedup, toxicity
from reviewhouse.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that are less than 30 % likely to be toxic, judged by the labelled ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model, spark) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word n-grams are 80 % alike."""
    groups = ngram_join.near_duplicates(docs, words=5, percent=80)
    # Joined by equal ids, texts are already dealt by doc_id when repeated rows are dropped, and move once.
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return kept.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL").dropDuplicates(["text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return substring_dedup.remove_repeats(docs, window=50)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``, storing what each one keeps."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
