"""Tests for WARC archives: file format, write/read round trip and selective reads."""

import gzip
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from quarterbook.errors import MissingInputError
from quarterbook.llm import jobs, warc
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    inject_task_failure,
    sort_rows,
    generate_text,
    sql_result,
)

SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
JUST_ENOUGH, TOO_SHORT = "é" * 50, "x" * 99
PAGES = [
    *((page_id, None, html) for page_id, html in EDGE_CASE_ROWS),
    (
        20,
        "http://a.example/é x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    *(
        (page_id, f"http://b.example/{page_id}", JUST_ENOUGH)
        for page_id in (31, 30, 30, 32, None)
    ),
    *((page_id, "", TOO_SHORT) for page_id in (40, 41)),
    *(
        (page_id, "http://c.example/", generate_text(page_id, 100))
        for page_id in range(100, 200)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc")
    pages = inject_task_failure(make_documents(spark, PAGES, SCHEMA))
    warc.write_archives(pages, str(path), CAPTURED_AT, max_file_bytes=5000)
    return path


@pytest.fixture
def index(spark, folder):
    return warc.read_index(spark, str(folder))


def test_round_trip_preserves_all_pages(index, folder):
    records = warc.resolve_revisits(
        warc.read_records(index, str(folder), stripe_bytes=2000)
    )
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in PAGES]
    assert collect_tuples(records, "page_id", "url", "payload") == sort_rows(expected)
    revisits = records.filter("record_type = 'revisit' OR refers_to IS NOT NULL")
    assert collect_tuples(revisits, "page_id", "refers_to") == [
        (None, 30),
        (31, 30),
        (32, 30),
    ]


def test_files_can_be_read_sequentially_without_index(index, folder):
    headers = []
    for (file_name,) in set(collect_tuples(index, "file")):
        buffer = gzip.decompress((folder / file_name).read_bytes())
        assert buffer.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while buffer:
            header, buffer = buffer.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]+)", header.decode("ascii")))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and buffer[length : length + 4] == b"\r\n\r\n"
            )
            buffer = buffer[length + 4 :]
    assert {header["WARC-Date"] for header in headers} == {"2025-01-02T03:04:05Z"}
    assert sum(
        header["WARC-Type"] in ("response", "revisit") for header in headers
    ) == len(PAGES)
    referenced_ids = {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    }
    assert referenced_ids == {
        header["WARC-Record-ID"] for header in headers if header.get("Page-ID") == "30"
    }


def test_selection_includes_responses_referenced_by_revisits(index, folder):
    selection = warc.add_referenced_responses(
        index.filter("page_id IN (31, 40)"), index
    )
    records = warc.resolve_revisits(warc.read_records(selection, str(folder)))
    expected = [
        (30, JUST_ENOUGH.encode()),
        (31, JUST_ENOUGH.encode()),
        (40, TOO_SHORT.encode()),
    ]
    assert sorted(set(collect_tuples(records, "page_id", "payload"))) == expected


def test_coalesces_nearby_byte_ranges():
    locations = [
        ("a", 0, 0),
        ("a", 0, 10),
        ("a", 0, 25),
        ("a", 0, 41),
        ("a", 1, 51),
        ("b", 1, 61),
    ]
    entries = [
        dict(zip(["file", "stripe", "offset"], location), length=10)
        for location in locations
    ]
    reads = [
        [entry["offset"] for entry in read] for read in warc.coalesce_ranges(entries, 5)
    ]
    assert reads == [[0, 10, 25], [41], [51], [61]]


def test_corrupt_record_raises_only_when_read(spark, tmp_path):
    pages = make_documents(spark, PAGES[-3:], SCHEMA).coalesce(1)
    index = warc.write_archives(pages, str(tmp_path), CAPTURED_AT)
    target_entry = index.filter("page_id = 198").first()
    content = bytearray((tmp_path / target_entry.file).read_bytes())
    content[target_entry.offset + target_entry.length // 2] ^= 1
    (tmp_path / target_entry.file).write_bytes(content)
    intact_records = warc.read_records(index.filter("page_id != 198"), str(tmp_path))
    assert collect_tuples(intact_records, "page_id") == [(197,), (199,)]
    with pytest.raises(PythonException, match="DamagedRecordError"):
        warc.read_records(index, str(tmp_path)).collect()


def test_allows_empty_archive_and_rejects_overwrite(spark, tmp_path):
    with pytest.raises(MissingInputError):
        warc.read_index(spark, str(tmp_path))
    index = warc.write_archives(
        make_documents(spark, [], SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert (
        warc.resolve_revisits(warc.read_records(index, str(tmp_path))).collect() == []
    )
    with pytest.raises(AnalysisException):
        warc.write_archives(
            make_documents(spark, PAGES[:1], SCHEMA), str(tmp_path), CAPTURED_AT
        )


def test_archived_pages_match_sql_reference_on_sample_data(spark, sample_dir):
    expected = sql_result(sample_dir, "archived_pages")
    assert_same_rows(jobs.archived_pages(spark, sample_dir), expected)
