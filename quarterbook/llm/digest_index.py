"""A distributed index of the live digests in a corpus, with cuckoo filters as a prefilter.

Digests are partitioned into buckets by prefix. Each bucket stores one filter and its keys: the
full digests with their reference counts. A filter miss guarantees that a digest is new. A hit is
verified against the stored keys, which are also used to rebuild a larger filter on overflow. A
task holds one bucket in memory at a time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, substring

from quarterbook import storage
from quarterbook.errors import MissingInputError
from quarterbook.llm.cuckoo import CuckooFilter
from quarterbook.scratch import materialize

DIGESTS_PER_BUCKET = 1024

_ENTRIES = "bucket int, digest binary, copies bigint, filter binary"
_ARROW_ENTRIES = pa.schema(
    {
        "bucket": pa.int32(),
        "digest": pa.binary(),
        "copies": pa.int64(),
        "filter": pa.binary(),
    }
)


class _IndexEntry(NamedTuple):
    """A bucket's serialized filter, a stored key, or an update or lookup request for a digest."""

    bucket: int
    digest: bytes | None
    copies: int | None
    filter: bytes | None
    is_request: bool


def _entries(batch: pa.RecordBatch) -> Iterator[_IndexEntry]:
    return map(_IndexEntry, *(batch[name].to_pylist() for name in _IndexEntry._fields))


def _count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate digest counts so that a hot key shuffles only one row per batch."""
    for batch in batches:
        yield pa.record_batch(
            batch["digest"].value_counts().flatten(), ["digest", "copies"]
        )


def _update_bucket(bucket: int, entries: Iterable[_IndexEntry]) -> pa.RecordBatch:
    cuckoo_filter, counts = CuckooFilter(), {}
    for _, digest, copies, stored_filter, is_request in entries:
        if stored_filter:
            cuckoo_filter = CuckooFilter.from_bytes(stored_filter)
        elif not is_request:
            counts[digest] = copies
        elif digest in cuckoo_filter and digest in counts:
            counts[digest] += copies
            if counts[digest] <= 0:
                del counts[digest]
                cuckoo_filter.remove(digest)
        elif copies > 0:
            counts[digest] = copies
            if not cuckoo_filter.add(digest):
                cuckoo_filter = cuckoo_filter.resized(counts)
    filters = [None] * len(counts) + [cuckoo_filter.to_bytes()]
    columns = [
        [bucket] * len(filters),
        [*counts, None],
        [*counts.values(), None],
        filters,
    ]
    return pa.record_batch(columns, schema=_ARROW_ENTRIES)


def _apply_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in _entries(batch))
    for bucket, bucket_entries in groupby(entries, lambda entry: entry.bucket):
        yield _update_bucket(bucket, bucket_entries)


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bucket, cuckoo_filter = None, CuckooFilter()
    for batch in batches:
        hits = []
        for entry in _entries(batch):
            if entry.filter:
                bucket = entry.bucket
                cuckoo_filter = CuckooFilter.from_bytes(entry.filter)
            elif entry.bucket == bucket and entry.digest in cuckoo_filter:
                hits.append(entry.digest)
        yield pa.record_batch({"digest": pa.array(hits, pa.binary())})


@dataclass(frozen=True)
class DigestIndex:
    """An immutable snapshot of the index. An update writes a new one and leaves this one usable.

    Methods take a DataFrame with a binary ``digest`` column, one row per copy; nulls are ignored.
    """

    buckets: int
    entries: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_digests: int) -> Self:
        """Create an empty index sized for ``expected_digests``. Any more just grow the buckets."""
        num_buckets = max(1, math.ceil(expected_digests / DIGESTS_PER_BUCKET))
        return cls(num_buckets, spark.createDataFrame(_ARROW_ENTRIES.empty_table()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the index that :meth:`save` wrote to ``path``."""
        num_buckets = storage.read_marker(spark, f"{path}/_buckets")
        if not num_buckets:
            raise MissingInputError(f"There is no finished digest index at {path}")
        return cls(int(num_buckets), spark.read.schema(_ENTRIES).parquet(path))

    def save(self, path: str) -> None:
        """Write this snapshot to ``path``, which must not already exist."""
        self.entries.write.parquet(path)
        storage.write_marker(
            self.entries.sparkSession, f"{path}/_buckets", str(self.buckets)
        )

    @property
    def keys(self) -> DataFrame:
        """Every live ``digest`` with its number of ``copies``."""
        return self.entries.filter(col("digest").isNotNull()).select("digest", "copies")

    def insert(self, digests: DataFrame) -> Self:
        """Increment the counts of the given digests, adding any that are new."""
        return self._changed(digests, 1)

    def delete(self, digests: DataFrame) -> Self:
        """Decrement counts and remove digests that reach zero. Unknown digests are ignored."""
        return self._changed(digests, -1)

    def lookup(self, digests: DataFrame) -> DataFrame:
        """Return the :attr:`keys` matching ``digests``. Only filter hits are joined to the keys."""
        filters = self.entries.filter(col("filter").isNotNull())
        probes = self._after(filters, digests.select("digest").dropna().distinct())
        return self.keys.join(
            probes.mapInArrow(_probe_filters, "digest binary"), "digest"
        )

    def _changed(self, digests: DataFrame, sign: int) -> Self:
        non_null = digests.select("digest").dropna()
        counts = non_null.mapInArrow(_count_per_batch, "digest binary, copies bigint")
        changes = self._after(
            self.entries, counts.withColumn("copies", sign * col("copies"))
        )
        return replace(
            self, entries=materialize(changes.mapInArrow(_apply_changes, _ENTRIES))
        )

    def _after(self, stored: DataFrame, requests: DataFrame) -> DataFrame:
        """Partition by bucket and sort each bucket's requests after its stored entries."""
        bucketed = requests.withColumns(
            {"bucket": self._bucket(), "is_request": lit(True)}
        )
        combined = stored.withColumn("is_request", lit(False)).unionByName(
            bucketed, True
        )
        return combined.repartition("bucket").sortWithinPartitions(
            "bucket", "is_request"
        )

    def _bucket(self) -> Column:
        prefix = conv(F.hex(substring("digest", 1, 7)), 16, 10).cast("bigint")
        return (prefix % self.buckets).cast("int")
