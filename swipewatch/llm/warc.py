"""WARC storage for web pages, with an index for byte-range reads of selected records.

An archive is a directory containing `records/*.warc.gz` and the Parquet table `index`. The index is
the source of truth: each task attempt writes uniquely named files, and Spark commits the index rows
of only one attempt, so orphaned files from a lost executor are never read.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from swipewatch.llm.batches import split_batches
from swipewatch.llm.frames import encode_utf8, workspace
from swipewatch.llm.warc_records import decode_record, encode_record
from swipewatch.operators.joins import skew_aware_join
from swipewatch.storage import parent_and_name

TASK_BYTES = 1 << 25

METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
}
INDEX_SCHEMA = pa.schema(
    METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(METADATA_FIELDS | {"payload": pa.binary()})

ByteRange = tuple[str, int, int]


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if urlsplit(location).scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _write_files(
    pages: Iterator[dict], location: str, date: str, file_bytes: int, compression: int
) -> Iterator[dict]:
    """Write pages to WARC files, rolling over at `file_bytes`, and yield their index entries."""
    for first_page in pages:
        filesystem, directory = _resolve_filesystem(location)
        filesystem.create_dir(directory)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with filesystem.open_output_stream(
            f"{directory}/{filename}.open", None, 1 << 20
        ) as out:
            for page in chain([first_page], pages):
                length = out.write(encode_record(page, date, compression))
                yield page | {
                    "payload": None,
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break
        filesystem.move(f"{directory}/{filename}.open", f"{directory}/{filename}")


def _write_partition(
    batches: Iterator[pa.RecordBatch], **settings
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(batches, "payload", 1 << 22)
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for entries in batched(_write_files(pages, **settings), 4096):
        yield pa.RecordBatch.from_pylist(list(entries), INDEX_SCHEMA)


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Group sorted (file, offset, length) ranges so that nearby ones are fetched in one read."""
    group: list[ByteRange] = []
    for file, offset, length in ranges:
        if group:
            (_, start, _), (last_file, last_offset, last_length) = group[0], group[-1]
            is_near = (
                file == last_file and offset - last_offset - last_length <= max_gap
            )
            if not is_near or offset + length - start > max_read:
                yield group
                group = []
        group.append((file, offset, length))
    if group:
        yield group


def _read_partition(
    batches: Iterator[pa.RecordBatch], location: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _resolve_filesystem(location)
    ranges = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    records, buffered_bytes = [], 0
    for group in coalesce_ranges(ranges, max_gap, max_read):
        (file, start, _), (_, last_offset, last_length) = group[0], group[-1]
        with filesystem.open_input_file(f"{directory}/{file}") as source:
            data = source.read_at(last_offset + last_length - start, start)
        for _, offset, length in group:
            records.append(
                decode_record(data[offset - start : offset - start + length])
            )
            buffered_bytes += length + len(records[-1]["payload"] or b"")
            if buffered_bytes >= max_read:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


class WarcArchive:
    """An indexed WARC archive at a path accessible to Spark and to Arrow on every executor."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._index, self._records = (
            "/".join(parent_and_name(spark, f"{path}/{subdir}"))
            for subdir in ("index", "records")
        )

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        compression: int = 3,
    ) -> None:
        """Create the archive, with one record per row of `page_id`, `url` and `html`.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
        `page_id` is written as a response record and the others as revisit records. Null ids sort
        last, and rows tied for the lowest id are all responses.

        Null html becomes an empty payload, and large payloads are not truncated. The index stores
        the URL unchanged; the record escapes spaces and control characters, and uses `about:blank`
        for a missing URL. Empty input produces an empty index. Other columns are ignored.
        """
        payload = encode_utf8("html")
        hashed_pages = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            F.length(payload).cast("long").alias("payload_bytes"),
            coalesce(sha2(payload, 256), lit("")).alias("payload_digest"),
            payload.alias("payload"),
        )
        is_revisit = expr(
            "original IS NOT NULL AND page_id IS DISTINCT FROM original"
        ) & (col("payload_bytes") >= min_revisit_bytes)
        write = partial(
            _write_partition,
            location=self._records,
            date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            file_bytes=file_bytes,
            compression=compression,
        )
        with workspace(self._spark) as scratch:
            duplicates = scratch.store(
                hashed_pages.groupBy("payload_digest")
                .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
                .where("copies > 1")
            )
            records = skew_aware_join(
                hashed_pages, duplicates, ["payload_digest"], "copies", "left"
            ).withColumns(
                {
                    "record_type": when(is_revisit, "revisit").otherwise("response"),
                    "refers_to": when(is_revisit, col("original")),
                    "payload": when(~is_revisit, col("payload")),
                }
            )
            entries = records.select(RECORD_SCHEMA.names).mapInArrow(
                write, from_arrow_schema(INDEX_SCHEMA)
            )
            entries.write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return each record's metadata, including its `file`, `offset` and `length`."""
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._index
        )

    def read(
        self, entries: DataFrame, max_gap: int = 1 << 16, max_read: int = 1 << 23
    ) -> DataFrame:
        """Read and parse the records for the given index `entries`. Revisits have a null `payload`.

        Records at most `max_gap` bytes apart are fetched together, up to `max_read` bytes per read.
        """
        read = partial(
            _read_partition, location=self._records, max_gap=max_gap, max_read=max_read
        )
        # Index rows are much smaller than their records, so AQE must not coalesce the partitions.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            entries.select("file", "offset", "length")
            .repartition(num_partitions, "file", floor(col("offset") / TASK_BYTES))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))
        )
