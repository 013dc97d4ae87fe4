"""Incremental ingestion of archives that no completed run has processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook import storage
from quarterbook.operators.archives import (
    consolidate,
    ingest_report,
    flag_expense_records,
)
from quarterbook.operators.warehouse import totals_by
from quarterbook.plans.ingest.landing import log_ingest
from quarterbook.schemas import CONSOLIDATED_SCHEMA, PERIOD_COLUMNS
from quarterbook.scratch import materialized, resolve_output_dir
from quarterbook.sources.deliveries import scan_archives
from quarterbook.sources.ledger_archives import read_ledger_records
from quarterbook.sources.stored import StoredTable
from quarterbook.sources.tables import write_parquet

_LINES_SCHEMA = f"file_name string, row_no bigint, {CONSOLIDATED_SCHEMA}, run_no int"
_FILES_SCHEMA = (
    "file_name string, status string, member string, rows_read bigint, rows_skipped bigint, "
    "rows_kept bigint, has_amount boolean, message string, run_no int"
)


class ArchiveStore:
    """Store for the ``consolidated_lines`` and ``finished_files`` tables, partitioned by run.

    A run writes its lines first and its ingest report last, and is committed only once the report
    is fully written. The next run reuses an interrupted run's number and overwrites its partial
    output, so each archive's lines are stored exactly once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._lines = StoredTable(
            spark, base_dir, "consolidated_lines", _LINES_SCHEMA, ["run_no"]
        )
        self._files = StoredTable(
            spark, base_dir, "finished_files", _FILES_SCHEMA, ["run_no"]
        )

    def runs(self) -> int:
        """Return the number of committed runs."""
        return storage.count_glob_matches(
            self._spark, self._files.path, "run_no=*/_SUCCESS"
        )

    def lines(self) -> DataFrame:
        """Return the expense lines from all committed runs."""
        return self._lines.read().filter(col("run_no") <= self.runs())

    def finished_files(self) -> DataFrame:
        """Return the ingest report for all committed runs, including failed archives."""
        return self._files.read().filter(col("run_no") <= self.runs())

    def unfinished(self, files: DataFrame, retry_failed: bool = False) -> DataFrame:
        """Return unprocessed files by name, plus those with no stored lines if ``retry_failed``."""
        processed_files = self.finished_files()
        if retry_failed:
            processed_files = processed_files.filter(col("rows_kept") > 0)
        return files.join(processed_files, "file_name", "left_anti")

    def ingest(self, files: DataFrame, retry_failed: bool = False) -> None:
        """Ingest the :meth:`unfinished` files in a single run, without opening the others."""
        run_partition = f"run_no={self.runs() + 1}"
        pending_files = self.unfinished(files, retry_failed)
        with materialized(
            flag_expense_records(read_ledger_records(pending_files))
        ) as flagged_records:
            write_parquet(
                consolidate(flagged_records), f"{self._lines.path}/{run_partition}"
            )
            write_parquet(
                ingest_report(flagged_records), f"{self._files.path}/{run_partition}"
            )
        log_ingest(self.finished_files().filter(run_partition))


def ingest_new_archives(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Append each newly landed archive to the consolidated lines table exactly once.

    Set ``retry_failed`` to reprocess archives that yielded no lines, as required after downloading
    them again. Returns every file that has stored lines, with the run that ingested it.
    """
    store = ArchiveStore(spark, resolve_output_dir(spark, output_dir))
    store.ingest(scan_archives(spark, landing_dir), retry_failed)
    return totals_by(store.lines(), "file_name", *PERIOD_COLUMNS, "run_no").drop(
        "amounts"
    )
