"""Pipeline that turns raw documents into packed training sequences using the `tillwise.llm` operators.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the schema of `docs`. `sf_dir` is the directory containing the `documents` and `labels` tables.

Edge-case rows need no preprocessing. Texts are never truncated, extra columns are passed through
until the packing stage, and empty input produces empty output. See each stage's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.language_id import filter_by_language, train_language_filters
from tillwise.llm.mixing import mix_sources
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.quality import filter_by_quality, train_quality_model
from tillwise.llm.queries import MIN_QUALITY, pack_documents, read_corpus_table
from tillwise.sources.scratch import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents scoring below `MIN_QUALITY`.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there are
    no labels, all documents are dropped.
    """
    return filter_by_quality(
        docs,
        train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text does not match any language in the corpus.

    This includes texts that are null, empty or contain no letters. Rows with a null `lang` are excluded
    from training but still classified, and duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Duplicate rows collapse to one row, as do all null and empty texts. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by resampling: each document appears as many times as it is sampled, possibly zero.

    Null is its own source, null or empty text counts as one token, and duplicate rows are sampled together.
    """
    return mix_sources(docs).rows


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each sampled document to a position in a training sequence.

    Pieces retain their token `ids`, so the result is the only input `assemble_sequences` needs.
    Every row is packed, including duplicates and rows with a null ID. Null or empty text yields only the EOS token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
