"""Test ledger archive ingestion against a reference reader."""

import io
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from quarterbook.errors import MissingInputError, StorageError
from quarterbook.plans.ingest import file_reports, landing
from quarterbook.sources.folders import StoredFile, scan_folder
from quarterbook.sources.headers import LEDGER_COLUMNS
from quarterbook.sources.ledger_archives import LEDGER_LAYOUT
from quarterbook.sources.records import parse_records
from quarterbook.sources.unpacking import iter_file_blocks, unpack_files
from tests import brute_force
from tests.helpers import (
    add_rows,
    assert_same_rows,
    write_files,
    collect_dicts,
    table_rows,
    make_zip,
)
from tests.sample_files import ARCHIVES, edge_case_archives


@pytest.fixture(scope="module", params=["sample", "odd"])
def files(request, test_data):
    if request.param == "odd":
        return edge_case_archives()
    return table_rows(test_data / "sf0.01", "archives")


@pytest.fixture
def data_dir(spark, files, tmp_path):
    return add_rows(tmp_path / "data", "archives", files)


@pytest.fixture
def landing_dir(files, tmp_path):
    return write_files(
        tmp_path / "in box", {file["file_name"]: file["content"] for file in files}
    )


def test_raw_lines(spark, files, landing_dir):
    lines = landing.read_archive_lines(spark, landing_dir)
    assert_same_rows(lines, brute_force.archive_lines(files))


def test_consolidated_lines(spark, files, landing_dir):
    lines = landing.consolidate_archives(spark, landing_dir)
    assert_same_rows(lines, brute_force.consolidated(files))


@pytest.mark.parametrize("from_folder", [False, True])
def test_ingest_report(spark, files, data_dir, landing_dir, from_folder):
    expected = []
    for archive in brute_force.open_archives(files):
        header, records = archive.get("header"), archive.get("records", [])
        expected.append(
            {
                "file_name": archive["file_name"],
                "status": archive["status"],
                "member": archive.get("member"),
                "rows_read": len(records),
                "rows_skipped": sum(len(record) > len(header) for record in records),
                "rows_kept": len(brute_force.consolidated([archive])),
                "has_amount": header
                and "amount" in map(brute_force.ledger_target, header),
                "message": archive["status"] != "ok",
            }
        )
    input_dir = landing_dir if from_folder else None
    report = file_reports.archive_ingest_report(spark, data_dir, input_dir)
    assert_same_rows(report.withColumn("message", col("message").isNotNull()), expected)


def test_header_drift(spark, files, data_dir):
    counts = Counter(
        (archive["year"], archive["quarter"], name, brute_force.ledger_target(name))
        for archive in brute_force.open_archives(files)
        for name in set(archive.get("header", []))
    )
    drift = file_reports.ledger_header_drift(spark, data_dir)
    assert_same_rows(
        drift, [dict(zip(drift.columns, (*key, n))) for key, n in counts.items()]
    )


def test_duplicates(spark, files, data_dir):
    archives = brute_force.open_archives(files)
    non_empty = [file for file in archives if brute_force.archive_lines([file])]
    non_empty.sort(key=lambda file: (file["landed_at"], file["file_name"]))
    expected = [
        {
            "file_name": duplicate["file_name"],
            "original_name": group[0]["file_name"],
            "copies": len(group),
        }
        for _, group in brute_force.group_rows(non_empty, "data")
        for duplicate in group[1:]
    ]
    assert expected
    assert_same_rows(file_reports.duplicate_archives(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 7, 100])
def test_block_size_does_not_affect_records(spark, tmp_path, block_bytes):
    input_dir = write_files(
        tmp_path, {file["file_name"]: file["content"] for file in edge_case_archives()}
    )
    archives = scan_folder(spark, input_dir).filter(col("file_name").endswith(".zip"))

    def read_records(layout):
        parsed = parse_records(
            unpack_files(archives, layout), LEDGER_COLUMNS, ["file_name"]
        )
        return parsed.dropna(subset="row_no")

    small_block_layout = replace(LEDGER_LAYOUT, block_bytes=block_bytes)
    assert_same_rows(
        read_records(small_block_layout), collect_dicts(read_records(LEDGER_LAYOUT))
    )


def test_large_archive_is_parsed_in_parallel(spark, tmp_path, as_on_a_cluster):
    text = "reg_ans;descricao\n" + "".join(
        f"{n};{'x' * 60}\n" for n in range(1, 200_001)
    )
    input_dir = write_files(tmp_path, {"2024_1T_large.zip": make_zip({"a.csv": text})})
    lines = landing.read_archive_lines(spark, input_dir).filter("registry_id = row_no")
    partition_sizes = [
        row["count"] for row in lines.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 100_000


def test_storage_error_is_not_treated_as_corrupt_archive():
    class UnreachableFile(io.BytesIO):
        def size(self):
            return 1000

        def read_at(self, nbytes, offset):
            raise OSError("connection reset")

    with pytest.raises(StorageError):
        list(
            iter_file_blocks(
                "a.zip", io.BufferedReader(StoredFile(UnreachableFile())), LEDGER_LAYOUT
            )
        )


def test_consolidation_writes_staging_csv_and_report(spark, tmp_path, caplog):
    archives = ARCHIVES | {"2025_2T_b.zip": make_zip({"a.csv": "reg_ans\né;\nçã\n"})}
    with caplog.at_level("INFO", "quarterbook"):
        landing.consolidate_archives(
            spark, write_files(tmp_path / "in", archives), str(tmp_path)
        )
    (part_file,) = (tmp_path / "consolidated").glob("*.csv")
    header, *lines = part_file.read_text(encoding="utf-8").splitlines()
    assert header == "registry_id;year;quarter;amount"
    assert {"1002.0;2024;4;2500.50", "1003;2025;1;", "çã;2025;2;"} < set(lines)
    for message in (
        "Skipped 2 bad archives",
        "1 archives have no amount",
        "Consolidated 11 rows",
    ):
        assert message in caplog.text
    assert len(table_rows(tmp_path, "ingest_report")) == 5


@pytest.mark.parametrize("content", [{}, {"2025_3T_a.zip": b"junk"}, None])
def test_writes_no_output_without_valid_archives(spark, tmp_path, content):
    input_dir = (
        str(tmp_path / "in")
        if content is None
        else write_files(tmp_path / "in", content)
    )
    with pytest.raises(MissingInputError):
        landing.consolidate_archives(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
