"""Queries that run the corpus operators with standard parameters on the tables in an input directory."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.embedding_duplicates import cluster_embeddings
from tillwise.llm.language_id import train_language_filters
from tillwise.llm.language_model import train_language_model
from tillwise.llm.mixing import mix_sources
from tillwise.llm.near_duplicates import cluster_near_duplicates
from tillwise.llm.nearest import quantise, top_inner_products
from tillwise.llm.packing import tokenize_into_pieces, pack_pieces
from tillwise.llm.quality import train_quality_model
from tillwise.llm.token_store import TokenStore
from tillwise.llm.tokenizer import Vocabulary
from tillwise.llm.warc import WebArchive
from tillwise.operators.batches import Batches, map_batches
from tillwise.sources.scratch import create_temporary_folder
from tillwise.sources.tables import table_path

SEQUENCE_TOKENS = 4096
MIN_QUALITY = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the evaluation fold, one of `n_folds`. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with its `ids`, checksum and position."""
    vocabulary = Vocabulary.load(
        documents.sparkSession, "word_bpe_49k.json", 1, tokenizer_dir
    )
    pieces = tokenize_into_pieces(documents, vocabulary, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ("sequence_id", "offset", "from_pattern")
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", checksum, *placement_cols, "ids"
    )


def pattern_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence, offset and token id checksum of every packed document piece."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def log_bilinear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh of the documents held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out(7)))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = model.score(documents)
    return scores.select(
        "doc_id",
        is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with nearly balanced sources, returning one row per document and epoch."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents")).documents


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and connected component at a cosine similarity of at least 0.9."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a similarity of at least 0.8 over five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained with a quarter of the documents held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    filters = train_language_filters(documents.filter(~is_held_out(4)))
    predictions = documents.select("doc_id", filters.identify("text").alias("found"))
    return predictions.select(
        "doc_id", is_held_out(4), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ORC, then read back each document's position, length and checksum."""
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", 2, tokenizer_dir)
    store = TokenStore(
        spark, output_dir or str(create_temporary_folder(spark, "tokens"))
    )
    stored_tokens = store.write(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).read()
    return map_batches(
        stored_tokens,
        _checksum_ids,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive, then read back each record's type, size and digest."""
    archive = WebArchive(
        spark, output_dir or str(create_temporary_folder(spark, "archive"))
    )
    records = archive.write(read_corpus_table(spark, data_dir, "pages")).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a quarter of the labels held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(4))
    )
    scores = documents.select(
        "doc_id", is_held_out(4), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantised inner product for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def _checksum_ids(batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        lengths = batch["ids"].value_lengths().to_numpy()
        ids_per_document = np.split(
            batch["ids"].flatten().to_numpy().astype("<i4", copy=False),
            np.cumsum(lengths)[:-1],
        )
        yield batch["doc_id"], batch["start"], lengths, [
            zlib.crc32(ids) for ids in ids_per_document
        ]
