"""The operators applied to the tables of a source folder.

Every job takes ``(spark, source_dir)`` and covers its whole table.
Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import (
    decontamination, fingerprints, language_id, ngram_join, packing, substring_dedup, token_counts, toxicity, url_filters,
    vector_codes, vector_dedup, warc,
)
from reviewhouse.session import new_work_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept for evaluation: a quarter of all, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out()))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "cost", "accepted")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrase fingerprints of every document, of an edited copy, and their likeness to the next document."""
    return fingerprints.neighbour_fingerprints(_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filters.judge_urls(_table(spark, source_dir, "pages"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item or a passage nearly like one."""
    return decontamination.find_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by three-word n-gram sets that are at least 90 % alike."""
    found = ngram_join.near_duplicates(_table(spark, source_dir, "documents"), words=3, percent=90)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages that an earlier one holds."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return substring_dedup.cut_repeats(docs, window=13).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report every record as read back."""
    pages = _table(spark, source_dir, "pages")
    path = new_work_dir(spark, "archives")
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).where("problem IS NULL").select(
        F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type),
    )


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as 16 code bytes, with its coding error and that of its label."""
    return vector_codes.encode(_table(spark, source_dir, "embeddings"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings of one label grouped by cosines of 0.93 and more."""
    return vector_dedup.near_duplicates(_table(spark, source_dir, "embeddings"), least_cosine=0.93)
