"""Helpers for the tests of the document operators."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from ``(doc_id, text)`` pairs, with columns that could clash."""

    def make(rows, partitions=3):
        full = [(doc_id, text, "en", "made-up", 0) for doc_id, text in rows]
        table = spark.createDataFrame(full, DOCUMENTS).repartition(partitions)
        return table.selectExpr("*", "1 AS n_tokens", "'x' AS score", "2 AS word", "3 AS label", "4 AS component_id")

    return make


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_texts(spark, data_root) -> list[tuple[int, str | None]]:
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    return [tuple(row) for row in table.select("doc_id", "text").collect()]
