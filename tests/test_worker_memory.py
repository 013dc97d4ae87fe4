"""Test that Python worker memory stays bounded while loading archives. The files are synthetic."""

import shutil
import zipfile

import pyarrow as pa
import pytest

from quarterbook.plans.ingest.incremental import ingest_new_archives
from quarterbook.plans.ingest.landing import read_archive_lines
from quarterbook.plans.warehouse.pipeline import archives_to_warehouse
from quarterbook.session import overridden, limit_arrow_batch_size
from quarterbook.sources import records, unpacking
from quarterbook.sources.deliveries import repartition_by_file_size
from quarterbook.sources.ledger_archives import HEADER_LAYOUT, LEDGER_LAYOUT
from quarterbook.streaming.files import stream_consolidate_archives
from tests.helpers import write_files, collect_tuples, make_zip

MIB = 1 << 20
LINES = 20_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def no_batch_size_set(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture
def landing_dir(tmp_path, configure):
    """Create a landing directory with an archive of 20 MB of text, parsed by a single task."""
    configure({"spark.sql.shuffle.partitions": "1"})
    text = "reg_ans;descricao;valor\n" + f"1;EVENTOS {'x' * 1000};2,00\n" * LINES
    return write_files(tmp_path / "in", {"2024_1T_a.zip": make_zip({"a.csv": text})})


@pytest.fixture
def limit_parser(monkeypatch):
    """Return a function that patches the parser to fail when ``size_fn(blocks) > max_size``."""
    original_parse = records.parse_blocks

    def set_limit(size_fn, max_size):
        def parse_with_limit(blocks, *args):
            if size_fn(blocks) > max_size:
                raise MemoryError(f"{size_fn(blocks)} bytes at once")
            return original_parse(blocks, *args)

        monkeypatch.setattr(records, "parse_blocks", parse_with_limit)

    return set_limit


def test_large_batch_is_parsed_in_slices(
    spark, landing_dir, tmp_path, configure, limit_parser
):
    configure({BATCH_BYTES_SETTING: "64m"})
    limit_parser(lambda blocks: blocks.nbytes, 4 * MIB)
    registry_dir = write_files(
        tmp_path / "registry", {"a.csv": b"registro_ans;uf\n1;SP\n"}
    )
    published = archives_to_warehouse(spark, landing_dir, registry_dir)
    assert collect_tuples(published, "state", "lines", "total") == [
        ("SP", LINES, 2 * LINES)
    ]


def test_stream_limits_bytes_per_parser_batch(spark, landing_dir, limit_parser):
    limit_parser(lambda blocks: blocks["text"].get_total_buffer_size(), 8 * MIB)
    stored = stream_consolidate_archives(spark, landing_dir)
    assert collect_tuples(stored, "files", "lines", "total") == [(1, LINES, 2 * LINES)]


def test_explicit_batch_size_overrides_default_while_set(spark):
    with overridden(spark, {BATCH_BYTES_SETTING: "1m"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1m"
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "4m"


def test_row_numbers_are_preserved_across_slices(spark, landing_dir, limit_parser):
    limit_parser(lambda blocks: blocks.nbytes, 4 * MIB)
    row_numbers = collect_tuples(read_archive_lines(spark, landing_dir), "row_no")
    assert row_numbers == list(zip(range(1, LINES + 1)))


def test_unpacking_input_batches_are_bounded(spark, monkeypatch):
    def report_batch_size(files, *_):
        return ((index, {"records": files.nbytes}) for index in range(len(files)))

    monkeypatch.setattr(unpacking, "_batch_blocks", report_batch_size)
    content = make_zip({"a.csv": "x" * MIB}, zipfile.ZIP_STORED)
    files = spark.createDataFrame(
        [("a.zip", content)] * 20, "file_name string, content binary"
    )
    batch_sizes = collect_tuples(
        unpacking.unpack_files(files.coalesce(1), HEADER_LAYOUT), "records"
    )
    assert len(batch_sizes) == 20 and max(batch_sizes)[0] < 8 * MIB


def test_every_incremental_run_parses_in_slices(
    spark, landing_dir, tmp_path, limit_parser
):
    limit_parser(lambda blocks: blocks.nbytes, 4 * MIB)
    ingest_new_archives(spark, landing_dir, str(tmp_path))
    shutil.copy(f"{landing_dir}/2024_1T_a.zip", f"{landing_dir}/2024_1T_b.zip")
    stored = ingest_new_archives(spark, landing_dir, str(tmp_path))
    assert collect_tuples(stored, "run_no", "lines") == [(1, LINES), (2, LINES)]


@pytest.mark.parametrize(
    "text",
    [
        "reg_ans;valor\n" + "1;2,00\n" * 15_000,
        "reg_ans;" + ";".join(["x" * 1000] * 100),
    ],
    ids=["many records", "only a wide header"],
)
def test_unpacking_output_batches_are_bounded(text):
    content = make_zip({"a.csv": text})
    files = pa.record_batch({"file_name": ["a.zip"] * 100, "content": [content] * 100})
    blocks = unpacking._batch_blocks(files, "content", LEDGER_LAYOUT, None)
    batches = [
        [index for index, _ in batch] for batch in unpacking._iter_block_batches(blocks)
    ]
    assert {index for batch in batches for index in batch} == set(range(100))
    assert max(len(set(batch)) for batch in batches) * len(text) < 2 * MIB


@pytest.mark.parametrize("step", [unpacking, records], ids=["unpacking", "parsing"])
def test_worker_releases_memory_incrementally(spark, landing_dir, monkeypatch, step):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(step, "release_memory", lambda: release_count.add(1))
    assert read_archive_lines(spark, landing_dir).count() == LINES
    assert release_count.value >= 8


def test_stream_limits_short_records_per_parser_batch(
    spark, tmp_path, configure, limit_parser
):
    configure({"spark.sql.shuffle.partitions": "1"})
    content = make_zip({f"{'m' * 200}.csv": "reg_ans;valor\n" + "1;2\n" * 2000})
    input_dir = write_files(
        tmp_path / "in", {f"2024_1T_{n}.zip": content for n in range(30)}
    )
    limit_parser(lambda blocks: sum(blocks["records"].to_pylist()) * 200, 4 * MIB)
    stored = stream_consolidate_archives(spark, input_dir)
    assert collect_tuples(stored, "files", "lines", "total") == [(30, 60_000, 120_000)]


def test_large_archive_of_short_records_is_parsed_in_slices(
    spark, tmp_path, limit_parser
):
    content = make_zip({"a.csv": "reg_ans;valor\n" + "12;3,00\n" * 200_000})
    limit_parser(lambda blocks: sum(blocks["records"].to_pylist()), 70_000)
    lines = read_archive_lines(
        spark, write_files(tmp_path / "in", {"2024_1T_a.zip": content})
    )
    stats = lines.selectExpr(
        "count(*)", "count(DISTINCT row_no)", "min(row_no)", "max(row_no)"
    )
    assert tuple(stats.first()) == (200_000, 200_000, 1, 200_000)


@pytest.mark.parametrize("size", [0, 100])
def test_many_small_files_are_distributed_across_partitions(spark, size):
    files = spark.range(100_000).selectExpr("string(id) AS path", f"{size} AS size")
    partition_ids = repartition_by_file_size(files).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 2_500
