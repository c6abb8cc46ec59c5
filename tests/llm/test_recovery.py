"""Test that corpus jobs return the same rows when the worker holding their shuffle files is repeatedly lost."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.llm.odd_corpus import generate_edge_case_documents, write_corpus
from tests.support import assert_same_rows, create_large_table_session, collect_rows
from tillwise.llm import queries

# The pipeline covers the other five operators.
JOBS = [
    corpus_pipeline.run,
    queries.embedding_duplicates,
    queries.log_bilinear_scores,
    queries.nearest_embeddings,
    queries.token_store_round_trip,
    queries.web_archive_round_trip,
]
# Spark aborts a stage after four consecutive failures, so injected failures are spaced this many shuffles apart.
SHUFFLES_PER_FAILURE = 3


def run_with_shuffle_failures(
    spark: SparkSession, job: Callable[[], list[tuple]]
) -> tuple[list[tuple], int]:
    """Run `job` while repeatedly marking all completed shuffle output as lost. Return its rows and the failure count."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    shuffle_id, n_failures = sc.newShuffleId() + 1, 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.005).not_done:
            if tracker.getNumAvailableOutputs(shuffle_id):
                sc.dagScheduler().workerRemoved("worker", host, "lost for the test")
                shuffle_id, n_failures = (
                    shuffle_id + SHUFFLES_PER_FAILURE,
                    n_failures + 1,
                )
            elif tracker.containsShuffle(shuffle_id + 1) or tracker.containsShuffle(
                shuffle_id + SHUFFLES_PER_FAILURE
            ):
                shuffle_id += 1
        return future.result(), n_failures


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    documents, labels = generate_edge_case_documents()
    embeddings = list(
        enumerate(np.random.default_rng(19).normal(size=(400, 6)).tolist())
    )
    # The pages and their URLs are synthetic.
    pages = [
        (page_id, f"https://example.org/{page_id}", f"body {page_id % 70}")
        for page_id in range(100)
    ]
    tables = {
        "documents": documents,
        "labels": labels,
        "embeddings": embeddings,
        "pages": pages,
    }
    return write_corpus(tmp_path_factory.mktemp("recovery"), **tables)


@pytest.fixture(scope="module")
def undisturbed(spark: SparkSession, folder: str) -> dict[Callable, list[tuple]]:
    with ThreadPoolExecutor(3) as pool:
        return dict(
            zip(
                JOBS,
                pool.map(
                    lambda job: collect_rows(
                        job(create_large_table_session(spark), folder)
                    ),
                    JOBS,
                ),
            )
        )


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark_at_scale, folder, undisturbed, job
):
    rows, n_failures = run_with_shuffle_failures(
        spark_at_scale, lambda: collect_rows(job(spark_at_scale, folder))
    )
    assert rows and n_failures
    assert_same_rows(rows, undisturbed[job])
