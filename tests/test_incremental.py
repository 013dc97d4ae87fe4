"""Streams and incremental loads give the same result for any batching, order and stop."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from quarterbook.plans.ingest.incremental import ArchiveStore, ingest_new_archives
from quarterbook.streaming import ledger
from quarterbook.streaming.files import stream_consolidate_archives
from tests import brute_force
from tests.helpers import (
    Stopped,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    write_files,
    table_rows,
    collect_tuples,
    utc,
)
from tests.odd_tables import write_edge_case_tables
from tests.sample_files import ARCHIVES, edge_case_archives

LEDGER_STREAMS = [
    ledger.stream_state_totals,
    ledger.stream_distinct_lines,
    ledger.stream_current_statements,
    ledger.stream_late_arrivals,
]


def land_archives(folder, archives):
    return write_files(
        folder / "in", {file["file_name"]: file["content"] for file in archives}
    )


def delete_last_commit(output_dir):
    """Leave a stream as if it had stored its last batch and died before noting that."""
    (commits,) = output_dir.glob("_*.progress/commits")
    last = max(int(commit.name) for commit in commits.glob("[0-9]*"))
    for file in [*commits.glob(f"{last}*"), *commits.glob(f".{last}*")]:
        file.unlink()


@pytest.mark.parametrize("stream", LEDGER_STREAMS)
def test_ledger_streams_survive_stops_and_replays(
    spark, tmp_path, stop_at_write, stream
):
    write_edge_case_tables(tmp_path / "all", seed=2)
    lines = table_rows(tmp_path / "all", "ledger_lines")
    random.Random(2).shuffle(lines)
    data_dir = add_rows(
        tmp_path / "in", "insurers", table_rows(tmp_path / "all", "insurers")
    )
    add_rows(tmp_path / "in", "insurer_registry", [])
    output_dir = tmp_path / "out"

    def run():
        return stream(spark, data_dir, str(output_dir), files_per_batch=1)

    add_rows(tmp_path / "in", "ledger_lines", lines[0::3])
    assert_matches_sql(run(), data_dir, stream.__name__)
    add_rows(tmp_path / "in", "ledger_lines", lines[1::3])
    stop_at_write(1)
    with pytest.raises(StreamingQueryException):
        run()
    add_rows(tmp_path / "in", "ledger_lines", [])
    add_rows(tmp_path / "in", "ledger_lines", lines[2::3])
    run()
    delete_last_commit(output_dir)
    assert_matches_sql(run(), data_dir, stream.__name__)


def test_a_running_stream_takes_up_new_files(spark, tmp_path):
    def deliver(line_id):
        return add_rows(
            tmp_path, "ledger_lines", [(line_id, 1, utc("2025-01-05"), 2024, line_id)]
        )

    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"_daily_arrivals.progress/commits/{number}").exists():
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    data_dir = deliver(4)
    with ThreadPoolExecutor() as pool:
        job = ledger.stream_late_arrivals
        running = pool.submit(job, spark, data_dir, data_dir, every="1 second")
        try:
            wait_for_batch(0)
            deliver(1)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(running.result()) == [(date(2025, 1, 5), 2, 1, 4)]


def test_the_archive_stream_stores_each_file_once(spark, tmp_path, stop_at_write):
    archives = edge_case_archives()
    output_dir = tmp_path / "out"
    stream_consolidate_archives(
        spark, land_archives(tmp_path, archives[::2]), str(output_dir)
    )
    landing_dir = land_archives(tmp_path, archives[1::2])
    # The first stop hits the empty archive that is taken up at the start, the second a batch.
    stop_at_write(named="finished_files")
    with pytest.raises(Stopped):
        stream_consolidate_archives(spark, landing_dir, str(output_dir))
    stop_at_write(2, named="finished_files")
    with pytest.raises(StreamingQueryException):
        stream_consolidate_archives(
            spark, landing_dir, str(output_dir), files_per_batch=8
        )
    stream_consolidate_archives(spark, landing_dir, str(output_dir), files_per_batch=8)
    delete_last_commit(output_dir)
    result = stream_consolidate_archives(spark, landing_dir, str(output_dir))

    assert_same_rows(result, brute_force.consolidated_by_quarter(archives))
    recorded = collect_tuples(
        ArchiveStore(spark, str(output_dir)).finished_files(), "file_name", "status"
    )
    opened = brute_force.open_archives(archives)
    assert recorded == sorted((file["file_name"], file["status"]) for file in opened)


@pytest.mark.parametrize("write", [1, 2, 3])
def test_each_run_adds_only_new_archives(spark, tmp_path, stop_at_write, write):
    archives = edge_case_archives()
    output_dir = str(tmp_path / "out")
    ingest_new_archives(spark, land_archives(tmp_path, archives[:5]), output_dir)
    stop_at_write(write)
    with pytest.raises(Stopped):
        ingest_new_archives(spark, land_archives(tmp_path, archives[5:20]), output_dir)
    stored = ArchiveStore(spark, output_dir).lines().drop("run_no")
    assert_same_rows(stored, brute_force.consolidated(archives[:5]))
    ingest_new_archives(spark, land_archives(tmp_path, archives), output_dir)

    # Were a finished file opened again, its new content would show.
    sound = ARCHIVES["2025_1T_1T2025.zip"]
    landing_dir = land_archives(
        tmp_path, [file | {"content": sound} for file in archives]
    )
    expected = [
        group | {"run_no": run_no} | brute_force.lines_and_total(rows)
        for run_no, files in [(1, archives[:5]), (2, archives[5:])]
        for group, rows in brute_force.group_rows(
            brute_force.consolidated(files), "file_name", "year", "quarter"
        )
    ]
    assert_same_rows(ingest_new_archives(spark, landing_dir, output_dir), expected)


def test_empty_and_hidden_archives_are_recorded_without_any_batch(spark, tmp_path):
    files = {"_bad.zip": b"junk", "2025_1T_empty.zip": b"", "_notes.txt": b"no archive"}
    for _ in range(2):
        stream_consolidate_archives(
            spark, write_files(tmp_path / "in", files), str(tmp_path)
        )
    recorded = collect_tuples(
        ArchiveStore(spark, str(tmp_path)).finished_files(), "file_name", "status"
    )
    assert recorded == [("2025_1T_empty.zip", "error"), ("_bad.zip", "bad_name")]


def test_a_replaced_bad_archive_is_loaded_once_on_request(spark, tmp_path):
    name = "2025_1T_1T2025.zip"
    output_dir = str(tmp_path)
    ingest_new_archives(
        spark, write_files(tmp_path / "in", {name: b"cut off"}), output_dir
    )
    landing_dir = write_files(tmp_path / "in", {name: ARCHIVES[name]})
    assert ingest_new_archives(spark, landing_dir, output_dir).isEmpty()
    lines = len(
        brute_force.consolidated([{"file_name": name, "content": ARCHIVES[name]}])
    )
    for _ in range(2):
        stored = ingest_new_archives(spark, landing_dir, output_dir, retry_failed=True)
        assert collect_tuples(stored, "file_name", "run_no", "lines") == [
            (name, 3, lines)
        ]


def test_an_empty_folder_gives_an_empty_store(spark, tmp_path):
    assert ingest_new_archives(spark, land_archives(tmp_path, [])).isEmpty()
    assert stream_consolidate_archives(spark, land_archives(tmp_path, [])).isEmpty()
