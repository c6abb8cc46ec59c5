"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.odd_corpus import generate_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def document_rows() -> list[tuple]:
    return generate_edge_case_documents()[0]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    documents, labels = generate_edge_case_documents()
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


@pytest.fixture(scope="session")
def documents(spark_at_scale: SparkSession, corpus_dir: str) -> DataFrame:
    """Load the edge-case corpus in a session that treats every table as large."""
    return spark_at_scale.read.parquet(f"{corpus_dir}/documents.parquet")
