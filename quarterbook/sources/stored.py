"""Parquet tables with crash-safe in-place updates."""

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StructType

from quarterbook import storage
from quarterbook.operators.joins import broadcast_if_small
from quarterbook.schemas import EXPENSES_SCHEMA, INSURERS_SCHEMA, PERIOD_COLUMNS
from quarterbook.scratch import materialized, staging_folder
from quarterbook.sources.tables import pending_marker_path, table_path, write_parquet

_CREATING = "creating"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table that supports read-modify-write updates.

    An interrupted overwrite would permanently lose the existing rows. New rows are therefore
    written to a staging folder next to the table, recorded in a pending marker, and only then
    copied into place. A job that finds the marker completes the copy before continuing, without
    needing the failed job's scratch space. The table remains plain Parquet.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The path to the table's data."""
        return table_path(self.folder, self.name)

    def exists(self) -> bool:
        """Return whether the table has been fully written, first completing any pending commit."""
        marker = storage.read_marker(
            self.spark, pending_marker_path(self.folder, self.name)
        )
        if marker == _CREATING:
            return False
        if marker:
            self._copy_over(**json.loads(marker))
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        schema = StructType.fromDDL(self.schema)
        if self.exists():
            return (
                self.spark.read.schema(schema).parquet(self.path).select(schema.names)
            )
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def mark_unfinished(self) -> None:
        """Mark the table as unavailable to readers until the next :meth:`overwrite` completes."""
        self._note(_CREATING)

    def overwrite(self, df: DataFrame) -> None:
        """Create or overwrite the table. ``df`` must not be derived from the table itself."""
        self.mark_unfinished()
        write_parquet(df, self.path, self.partition_by)
        self._note("")

    def replace(
        self, df: DataFrame, partitions: Sequence[Sequence[int]] | None = None
    ) -> None:
        """Replace the whole table, or only the given ``partitions``, with ``df``."""
        if not self.exists():
            self.overwrite(df)
            return
        if partitions is not None and not self._has_partition_folders():
            # An externally written table needs a one-time full rewrite to partition it.
            df = df.unionByName(self.read().filter(~self._among(partitions)))
            partitions = None
        with staging_folder(
            self.spark, f"{self.folder}/_{self.name}.staged-"
        ) as staging_dir:
            write_parquet(df, f"{staging_dir}/rows", self.partition_by)
            pending_commit = {
                "staged_name": posixpath.basename(staging_dir),
                "partitions": partitions,
            }
            self._note(json.dumps(pending_commit))
            self._copy_over(**pending_commit)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``source`` on ``keys``, replacing matched rows with ``merge_fn(matched, source)``.

        Only partitions present in ``source`` are read and rewritten. If ``source`` is small
        enough to broadcast, the unmatched rows in those partitions are not shuffled.
        """
        with materialized(source) as updates:
            partitions = [
                list(row)
                for row in updates.select(*self.partition_by).distinct().collect()
            ]
            if partitions:
                existing = self.read().filter(self._among(partitions))
                update_keys = broadcast_if_small(updates.select(*keys))
                merged = merge_fn(
                    existing.join(update_keys, list(keys), "left_semi"), updates
                )
                unmatched = existing.join(update_keys, list(keys), "left_anti")
                self.replace(unmatched.unionByName(merged), partitions)

    def _among(self, partitions: Sequence[Sequence[int]]) -> Column:
        return array(*self.partition_by).isin(
            [lit(list(values)) for values in partitions]
        )

    def _has_partition_folders(self) -> bool:
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return storage.count_glob_matches(self.spark, self.path, pattern) > 0

    def _note(self, text: str) -> None:
        storage.write_marker(
            self.spark, pending_marker_path(self.folder, self.name), text
        )

    def _copy_over(
        self, staged_name: str, partitions: Sequence[Sequence[int]] | None
    ) -> None:
        staged_path = f"{self.folder}/{staged_name}/rows"
        df = self.spark.read.schema(self.schema).parquet(staged_path)
        write_parquet(df, self.path, self.partition_by, partitions is not None)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for values in partitions or ():
            partition_dir = "/".join(
                f"{name}={value}" for name, value in zip(self.partition_by, values)
            )
            if not storage.exists(self.spark, f"{staged_path}/{partition_dir}"):
                write_parquet(
                    df.drop(*self.partition_by).limit(0), f"{self.path}/{partition_dir}"
                )
        self._note("")


def get_insurers_table(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the insurer dimension table in ``warehouse_dir``."""
    return StoredTable(spark, warehouse_dir, "insurers", INSURERS_SCHEMA)


def get_expenses_table(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the expense fact table in ``warehouse_dir``, partitioned by year and quarter."""
    return StoredTable(
        spark, warehouse_dir, "expenses", EXPENSES_SCHEMA, PERIOD_COLUMNS
    )
