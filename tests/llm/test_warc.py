import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from swipewatch.llm import jobs, jobs_sql
from swipewatch.llm.warc import WarcArchive, coalesce_ranges
from tests.comparing import assert_matches_sql
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
COPIED, BRIEF = "é" * 50, "x" * 99
# Synthetic URL and payload that attempt to inject WARC headers.
FORGED_URL = "https://example.org/a b\r\nWARC-Type: revisit"
FORGED_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    (0, "https://example.org/0", COPIED),
    (0, "https://example.org/0", COPIED),
    (None, "https://example.org/none", COPIED),
    *((page_id, "https://example.org/copy", COPIED) for page_id in range(100, 400)),
    (1, None, BRIEF),
    (2, "", BRIEF),
    (3, "https://example.org/ü", None),
    (4, "https://example.org/4", ""),
    (5, FORGED_URL, FORGED_HTML),
    (6, "https://example.org/long", generate_text(6, 100_000)),
    (None, None, generate_text(7, 100)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("warc") / "an archive"


@pytest.fixture(scope="module")
def archive(spark, folder) -> WarcArchive:
    warc_archive = WarcArchive(spark, str(folder))
    warc_archive.write(
        with_conflicting_columns(spark.createDataFrame(ROWS, PAGE_SCHEMA).coalesce(3)),
        file_bytes=20_000,
    )
    return warc_archive


def test_round_trip_with_edge_case_rows_and_conflicting_columns(archive):
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        is_revisit = html == COPIED and page_id != 0
        content = ("revisit", 0, None) if is_revisit else ("response", None, payload)
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *content
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    records = archive.read(archive.index(), max_read=5000).select(*columns).collect()
    assert Counter(map(tuple, records)) == expected


def test_index_ranges_cover_files_with_contiguous_gzip_members(archive, folder):
    file_sizes = Counter()
    for entry in archive.index().orderBy("offset").collect():
        assert entry.offset == file_sizes[entry.file]
        file_sizes[entry.file] += entry.length
        member = (folder / "records" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header_prefix = f"WARC/1.1\r\nWARC-Type: {entry.record_type}"
        assert gzip.decompress(member).decode().startswith(header_prefix)
    assert file_sizes == {
        file.name: file.stat().st_size for file in (folder / "records").iterdir()
    }
    assert len(file_sizes) > 4


def test_reads_only_selected_records(archive):
    selected_df = archive.index().filter("page_id IN (1, 3, 5, 150)")
    assert dict(archive.read(selected_df).select("page_id", "url").collect()) == {
        1: "about:blank",
        3: "https://example.org/ü",
        5: "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        150: "https://example.org/copy",
    }


def test_coalesce_ranges_respects_file_boundaries_max_gap_and_max_read():
    range_groups = [
        [("a", 0, 10), ("a", 10, 10), ("a", 25, 10)],
        [("a", 41, 10)],
        [("a", 51, 500)],
        [("a", 551, 10)],
        [("b", 561, 10)],
    ]
    assert (
        list(coalesce_ranges(sum(range_groups, []), max_gap=5, max_read=100))
        == range_groups
    )


def test_round_trip_with_empty_input(spark, tmp_path):
    empty_archive = WarcArchive(spark, tmp_path.as_uri())
    empty_archive.write(spark.createDataFrame([], PAGE_SCHEMA))
    assert empty_archive.read(empty_archive.index()).collect() == []


def test_archived_pages_job_matches_sql(spark, data_dir):
    result = jobs.archived_pages(spark, data_dir).toArrow()
    assert_matches_sql(result, jobs_sql.ARCHIVED_PAGES, data_dir)
