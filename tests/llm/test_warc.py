"""Test that WARC archives contain valid records and the index locates each one. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_corpus import run_corpus_sql, table, write_corpus
from tests.support import assert_same_rows
from tillwise.llm import queries, statements
from tillwise.llm.warc import WebArchive, coalesce_ranges
from tillwise.llm.warc_records import (
    Capture,
    CorruptRecordError,
    compute_digest,
    build_page_record,
    parse_record,
)

BODIES = [
    None,
    "",
    "<p>Ünï 🚲</p>",
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    "long " * 400_000,
]
URLS = [
    None,
    "http://example.org/a b\r\nWARC-Type: revisit",
    "https://example.org/é?q=1",
]
PAGES = [
    *((page_id, URLS[page_id % 3], body) for page_id, body in enumerate(BODIES, -2)),
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            "copy" if page_id % 2 else f"own {page_id}",
        )
        for page_id in range(9, 200)
    ),
]


def test_archive_records_match_reference_sql(spark_at_scale, tmp_path):
    folder = write_corpus(tmp_path, pages=PAGES)
    expected = run_corpus_sql(folder, statements.ARCHIVE_RECORDS_SQL)
    assert_same_rows(queries.web_archive_round_trip(spark_at_scale, folder), expected)


def test_pages_round_trip_across_multiple_files(spark, tmp_path):
    pages = [*PAGES, PAGES[-1], (None, None, "copy"), (None, None, "alone")]
    folder = tmp_path / "an archive"
    archive = WebArchive(spark, str(folder)).write(
        spark.createDataFrame(table("pages", pages)), 1, file_bytes=20_000
    )
    # Simulate a partial file left by a failed task.
    (folder / "records" / "lost.warc.gz").write_bytes(b"torn")

    index = archive.index().collect()
    assert len({entry.file for entry in index}) > 3
    response_page_ids = [
        entry.page_id for entry in index if entry.record_type == "response"
    ]
    assert_same_rows(
        zip(response_page_ids), zip([*range(-2, 3), *range(10, 200, 2), 199, 199, None])
    )
    for entry in index:
        content = Path(folder, "records", entry.file).read_bytes()
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )

    assert_same_rows(
        archive.pages(), [(page_id, url, html or "") for page_id, url, html in pages]
    )
    assert_same_rows(
        archive.pages(F.col("url").endswith("/11")),
        [(11, "https://example.org/11", "copy")],
    )


def test_coalesce_ranges_respects_max_gap_and_max_bytes():
    ranges = [(0, 10), (10, 5), (18, 2), (30, 5), (35, 100), (135, 1)]
    assert list(coalesce_ranges(ranges, max_gap=3, max_bytes=50)) == [
        ranges[:3],
        ranges[3:4],
        ranges[4:5],
        ranges[5:],
    ]


@pytest.mark.parametrize("replacement", [b"paylaod", b"pay"])
def test_parse_record_raises_on_corrupt_payload(replacement):
    record = build_page_record(
        Capture(1, None),
        b"payload",
        compute_digest(b"payload"),
        "2020-01-01T00:00:00Z",
        None,
    )
    assert parse_record(record).payload == b"payload"
    with pytest.raises(CorruptRecordError):
        parse_record(
            gzip.compress(gzip.decompress(record).replace(b"payload", replacement))
        )
