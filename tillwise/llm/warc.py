"""Read and write indexed WARC web archives.

An archive is a directory. `records` holds `.warc.gz` files, and the Parquet table `index` holds the
file, offset, length, URL and digest of every record. Readers filter the index first and then
fetch only the matching byte ranges, coalescing nearby ranges into one request.

Tasks open the files through PyArrow, so the directory must be on a shared mount, HDFS or an object
store that PyArrow supports. Each task attempt writes uniquely named files and Spark commits the
index, so files left by failed or duplicate attempts are never indexed or read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.tasks import (
    repartition_and_sort,
    iter_key_runs,
    text_or_empty,
    split_text_batches,
)
from tillwise.llm.warc_records import (
    Capture,
    compute_digest,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from tillwise.operators.batches import Batches, map_batches
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.sources.files import Location
from tillwise.sources.scratch import materialize

INDEX_SCHEMA = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary"
)

# Files are split into scan ranges of this size, so that many tasks can read a large file in parallel.
SCAN_RANGE_BYTES = 32 << 20
# Reading through a gap of up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10
MAX_REQUEST_BYTES = 4 << 20


class WebArchive:
    """An indexed WARC archive stored in the directory `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = Location(spark, path).qualified()

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
    ) -> WebArchive:
        """Write one record per (`page_id`, `url`, `html`) row. The archive must not exist yet.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
        written as a response and its duplicates as revisits. Ties for the largest id are all
        written as responses. Null html becomes an empty payload, a null URL becomes about:blank,
        and null ids sort lowest. Other columns are ignored. Empty input produces an empty archive.
        """
        records_dir = f"{self.path}/records"
        warc_date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_files(batches: Batches) -> Iterator[Sequence]:
            rows = (
                row
                for batch in split_text_batches(batches)
                for row in batch.to_pylist()
            )
            for first_row in rows:
                yield zip(
                    *_write_file(
                        records_dir, chain([first_row], rows), warc_date, file_bytes
                    )
                )

        Location(self._spark, records_dir).create_folder()
        index = map_batches(
            _with_originals(pages, min_revisit_bytes), write_files, INDEX_SCHEMA
        )
        index.write.parquet(f"{self.path}/index")
        return self

    def index(self) -> DataFrame:
        """Read the index, which has one row per record and follows `INDEX_SCHEMA`."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def records(self, condition: Column | None = None) -> DataFrame:
        """Read and parse the records whose index rows match `condition`, verifying payload digests.

        The result follows `RECORD_SCHEMA`. For a revisit, `payload` is null and `refers_to`
        is the page id of the original response.
        """
        return self._fetch(self._select(condition))

    def pages(self, condition: Column | None = None) -> DataFrame:
        """Return `page_id`, `url` and `html` for the index rows matching `condition`, resolving revisits."""
        selected = self._select(condition).select("page_id", "url", "payload_digest")
        responses = self.index().filter(F.col("record_type") == "response")
        ranges = responses.groupBy("payload_digest").agg(
            F.min(F.struct("file", "offset", "length")).alias("place")
        )
        ranges_to_fetch = ranges.join(
            selected.select("payload_digest").distinct(), "payload_digest"
        ).select("place.*")
        payloads = materialize(
            self._fetch(ranges_to_fetch).select("payload_digest", "payload")
        )
        joined = lookup(
            selected,
            payloads,
            "payload_digest",
            find_hot_keys(selected, "payload_digest"),
        )
        return joined.select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )

    def _select(self, condition: Column | None) -> DataFrame:
        return self.index() if condition is None else self.index().filter(condition)

    def _fetch(self, entries: DataFrame) -> DataFrame:
        records_dir = f"{self.path}/records"

        def read_ranges(batches: Batches) -> Iterator[Sequence]:
            fs, root = _open_folder(records_dir)
            for (file_name,), run in iter_key_runs(batches, "file"):
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    for request in coalesce_ranges(
                        zip(run["offset"].to_pylist(), run["length"].to_pylist())
                    ):
                        start, end = request[0][0], sum(request[-1])
                        buffer = file.read_at(end - start, start)
                        yield zip(
                            *(
                                parse_record(buffer[pos - start : pos - start + size])
                                for pos, size in request
                            )
                        )

        ranges = entries.select(
            "file",
            "offset",
            "length",
            F.expr(f"offset div {SCAN_RANGE_BYTES}").alias("stretch"),
        )
        return map_batches(
            repartition_and_sort(ranges, ["file", "stretch"], "offset"),
            read_ranges,
            RECORD_SCHEMA,
        )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_REQUEST_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that each group can be fetched in a single request."""
    request = []
    for offset, length in ranges:
        if request and (
            offset - sum(request[-1]) > max_gap
            or offset + length - request[0][0] > max_bytes
        ):
            yield request
            request = []
        request.append((offset, length))
    if request:
        yield request


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `text` and, for duplicated payloads, the canonical page as `original`."""
    keyed = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), text_or_empty("html")
    )
    keyed = keyed.withColumn("content", F.sha2("text", 256))
    dedup_candidates = materialize(
        keyed.filter(F.octet_length("text") >= min_revisit_bytes).drop("text")
    )
    canonical_page = F.max(F.struct("page_id", "url"))
    content_groups = dedup_candidates.groupBy("content").agg(
        canonical_page.alias("original"), F.count("*").alias("n")
    )
    originals = materialize(content_groups.filter(F.col("n") > 1).drop("n"))
    joined = lookup(
        keyed, originals, "content", find_hot_keys(dedup_candidates, "content"), "left"
    )
    return joined.select("page_id", "url", F.col("text").cast("binary"), "original")


def _write_file(
    records_dir: str, rows: Iterable[dict], warc_date: str, file_bytes: int
) -> list[tuple]:
    """Write rows to a new WARC file until it reaches `file_bytes`, and return their index entries."""
    fs, root = _open_folder(records_dir)
    file_name, entries = f"{uuid4().hex}.warc.gz", []
    with fs.open_output_stream(
        f"{root}/{file_name}.open", compression=None, buffer_size=1 << 20
    ) as file:
        offset = file.write(build_warcinfo_record(file_name, warc_date))
        for row in rows:
            page, digest = Capture(row["page_id"], row["url"]), compute_digest(
                row["text"]
            )
            is_revisit = (
                row["original"] is not None
                and row["original"]["page_id"] != page.page_id
            )
            original = Capture(**row["original"]) if is_revisit else None
            length = file.write(
                build_page_record(page, row["text"], digest, warc_date, original)
            )
            entries.append(
                (
                    *page,
                    "revisit" if is_revisit else "response",
                    digest,
                    file_name,
                    offset,
                    length,
                )
            )
            offset += length
            if offset >= file_bytes:
                break
    fs.move(f"{root}/{file_name}.open", f"{root}/{file_name}")
    return entries


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))
