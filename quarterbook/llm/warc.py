"""Indexed WARC archives: filter the index first, then read only the matching byte ranges.

Tasks open the archives directly through Arrow file systems, because Spark's readers can neither
report record offsets nor fetch byte ranges.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    expr,
    floor,
    make_valid_utf8,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook import storage
from quarterbook.errors import MissingInputError
from quarterbook.llm import warc_format
from quarterbook.llm.documents import materialize_lookup, text_or_empty
from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import materialize
from quarterbook.session import get_shuffle_partitions
from quarterbook.sources.folders import FileSystems

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"offset": pa.int64(), "length": pa.int64(), "file": pa.string()}
)
_RECORD_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})

# Bound task memory: a task buffers the index entries of its open file and one batch of payloads.
RECORDS_PER_FILE = 100_000
_BATCH_BYTES = 8 << 20


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark pages with duplicate payloads as revisits and drop their payloads."""
    hashed = pages.withColumns(
        {
            "payload_digest": sha2("payload", 256),
            "payload_bytes": octet_length("payload"),
        }
    )
    duplicates = (
        hashed.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
    )
    is_revisit = expr("original IS NOT NULL AND original IS DISTINCT FROM page_id")
    return join_skewed(
        hashed, materialize_lookup(duplicates), ["payload_digest"], "left"
    ).select(
        *("url", "payload_bytes", "page_id"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("original")).alias("refers_to"),
        "payload_digest",
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _write_file(
    rows: Iterable[tuple], folder: str, date: str, max_bytes: int
) -> pa.RecordBatch:
    """Write rows until the file is full, and return their index entries.

    The file is written to a temporary path and renamed to its content hash once complete, so a
    retried task never corrupts a file that the index refers to.
    """
    file_system, base_path = FileSystems().locate(folder)
    temp_path = f"{base_path}/_{uuid.uuid4().hex}.open"
    entries, content_hash = [], hashlib.sha256()
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for url, payload_bytes, *fields in rows:
            record = warc_format.Record(*fields)
            member = warc_format.build_page_member(record, url, payload_bytes, date)
            if not entries:
                file.write(warc_format.build_warcinfo_member(date, member))
            metadata = (record.page_id, url, record.record_type, record.refers_to)
            entries.append((*metadata, record.payload_digest, file.tell(), len(member)))
            file.write(member)
            content_hash.update(member)
            if file.tell() >= max_bytes or len(entries) >= RECORDS_PER_FILE:
                break
    name = f"{content_hash.hexdigest()[:32]}.warc.gz"
    file_system.move(temp_path, f"{base_path}/{name}")
    return pa.record_batch(
        [*map(list, zip(*entries)), [name] * len(entries)], schema=_INDEX_SCHEMA
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write a record per page to ``folder``, which must hold no archive yet, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is a ``response`` and each of the others is a ``revisit`` of it. The index has ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``offset``, ``length`` and
    ``file``. Spark commits the index, so it only lists files from successful tasks.

    Null HTML becomes an empty payload. A null URL is ``about:blank`` in the record and null in the
    index. Duplicate rows are all written, and a page with a null id is never a revisit target.
    """
    spark = pages.sparkSession
    root = storage.qualify_path(spark, folder).rstrip("/")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for first_row in rows:
            yield _write_file(chain([first_row], rows), root, date, max_file_bytes)

    payloads = pages.select(
        col(id_col).cast("bigint").alias("page_id"),
        make_valid_utf8(url_col).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    records = _deduplicate_payloads(payloads, min_revisit_bytes)
    index = records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    index.write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(f"{root}/index")
    return read_index(spark, root)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that :func:`write_archives` wrote to ``folder``."""
    if not storage.is_write_complete(spark, f"{folder}/index"):
        raise MissingInputError(f"There is no finished archive at {folder}")
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def coalesce_ranges(entries: Iterable[dict], max_gap: int) -> Iterator[list[dict]]:
    """Group sorted entries into range reads within one ``stripe``, with gaps up to ``max_gap``."""
    group: list[dict] = []
    for entry in entries:
        if group:
            last = group[-1]
            gap = entry["offset"] - last["offset"] - last["length"]
            if (entry["file"], entry["stripe"]) != (
                last["file"],
                last["stripe"],
            ) or gap > max_gap:
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _fetch_records(entry_groups: Iterable[list[dict]], folder: str) -> Iterator[dict]:
    file_system, base_path = FileSystems().locate(folder)
    for entries in entry_groups:
        name = entries[0]["file"]
        start = entries[0]["offset"]
        with file_system.open_input_file(f"{base_path}/{name}") as file:
            data = file.read_at(
                entries[-1]["offset"] + entries[-1]["length"] - start, start
            )
        for entry in entries:
            rel_offset = entry["offset"] - start
            try:
                record = warc_format.parse_member(
                    data[rel_offset : rel_offset + entry["length"]]
                )
                if record.payload_digest != entry["payload_digest"]:
                    raise warc_format.DamagedRecordError(
                        "The index gives another digest"
                    )
            except warc_format.DamagedRecordError as error:
                error.add_note(f"at byte {entry['offset']} of {folder}/{name}")
                raise
            yield record._asdict() | {"url": entry["url"]}


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += len(record["payload"] or b"") + len(record["payload_digest"])
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_records(
    selection: DataFrame,
    folder: str,
    max_gap: int = 64 << 10,
    stripe_bytes: int = 8 << 20,
) -> DataFrame:
    """Fetch the records for the selected index rows.

    Files are partitioned across tasks in stripes of ``stripe_bytes``, which also bounds the size
    of a read. Within a stripe, entries are sorted and those at most ``max_gap`` bytes apart are
    coalesced into a single read.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
    ``payload``, which is null for a revisit. A corrupt record fails the job.
    """
    spark = selection.sparkSession
    root = storage.qualify_path(spark, folder).rstrip("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        return _batch_records(_fetch_records(coalesce_ranges(entries, max_gap), root))

    stripe = floor(col("offset") / stripe_bytes).alias("stripe")
    ranges = selection.select(
        "file", stripe, "offset", "length", "url", "payload_digest"
    )
    partitioned = ranges.repartition(get_shuffle_partitions(spark), "file", "stripe")
    sorted_ranges = partitioned.sortWithinPartitions("file", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def add_referenced_responses(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Extend ``selection`` with any missing responses that its revisits refer to."""
    only_revisits = every(col("record_type") == "revisit").alias("lacking")
    digests = selection.groupBy("payload_digest").agg(only_revisits)
    responses = index.where("record_type = 'response'")
    missing = join_skewed(
        responses, digests.where("lacking"), ["payload_digest"], "left_semi"
    )
    return selection.select(index.columns).unionByName(missing)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, or with null if it is not in ``records``.

    To reduce shuffle size, derive the columns you need and drop the payloads first.
    """
    materialized = materialize(records)
    responses = materialized.where("record_type = 'response'")
    revisits = materialized.where("record_type = 'revisit'")
    originals = responses.select("payload_digest", *columns).dropDuplicates(
        ["payload_digest"]
    )
    resolved = join_skewed(
        revisits.drop(*columns), originals, ["payload_digest"], "left"
    )
    return responses.unionByName(resolved)
