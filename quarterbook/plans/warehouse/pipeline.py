"""Resumable end-to-end pipeline from the landing directories to the published tables."""

import json
import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quarterbook import storage
from quarterbook.operators.dashboard import top_lines
from quarterbook.operators.warehouse import quarterly_totals
from quarterbook.plans.ingest.landing import read_latest_registry, write_consolidated
from quarterbook.plans.warehouse import loading
from quarterbook.schemas import ATTRIBUTES, ENRICHED_SCHEMA, KEY, STATEMENT_KEY
from quarterbook.scratch import materialize, resolve_output_dir
from quarterbook.session import run_concurrently
from quarterbook.sources.deliveries import fingerprint, scan_archives, scan_downloads
from quarterbook.sources.tables import read_tables
from quarterbook.sources.text import read_stage

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the paths they write under the output directory.
STAGE_OUTPUTS = {
    "consolidate": ["consolidated"],
    "enrich": ["enriched", "summary"],
    "publish": ["insurers.parquet", "expenses.parquet"],
}


@dataclass(frozen=True)
class Pipeline:
    """Warehouse load with one method per stage. Stages pass data only through persisted output."""

    spark: SparkSession
    landing_dir: str
    registry_dir: str
    folder: str
    encoding: str | None = None

    @cached_property
    def archives(self) -> DataFrame:
        """The landed archives, listed once so the file set is consistent throughout a run."""
        return scan_archives(self.spark, self.landing_dir)

    @cached_property
    def downloads(self) -> DataFrame:
        """The registry downloads, listed once so the file set is consistent throughout a run."""
        return scan_downloads(self.spark, self.registry_dir)

    @cached_property
    def registry(self) -> DataFrame:
        """The latest valid registry snapshot, materialized once."""
        return materialize(
            read_latest_registry(self.downloads, self.folder, self.encoding)
        )

    def consolidate(self) -> DataFrame:
        """Extract the archives into the consolidated stage."""
        return write_consolidated(self.archives, self.folder)

    def enrich(self) -> DataFrame:
        """Join the consolidated stage to the latest valid registry and sum by name and state."""
        lines = loading.read_consolidated(self.spark, f"{self.folder}/consolidated")
        write_args = (lines, self.registry, self.folder)
        enriched, _ = run_concurrently(
            self.spark,
            lambda: loading.write_enriched(*write_args),
            lambda: loading.write_summary(*write_args),
        )
        return enriched

    def publish(self) -> DataFrame:
        """Overwrite the dimension and fact tables, and log the largest lines as a sanity check."""
        enriched = read_stage(self.spark, f"{self.folder}/enriched", ENRICHED_SCHEMA)
        loading.refresh_tables(enriched, self.folder)
        for line in top_lines(*self._tables()).collect():
            log.info(
                "Largest line %d: %s, %s", line.position, line.legal_name, line.amount
            )
        return self.published_totals()

    def published_totals(self) -> DataFrame:
        """Return fact table totals by insurer and quarter, joined to the dimension attributes."""
        expenses, insurers = self._tables()
        totals = quarterly_totals(expenses).join(insurers, KEY)
        return totals.select(*STATEMENT_KEY, *ATTRIBUTES, "lines", "total")

    def run_stage(self, stage: str) -> DataFrame:
        """Run a single stage. This resets progress, so the next full run starts from the beginning."""
        if stage not in STAGE_OUTPUTS:
            raise ValueError(
                f"The stage must be one of {list(STAGE_OUTPUTS)}, not {stage!r}"
            )
        self._record_progress(None, 0)
        return getattr(self, stage)()

    def run(self) -> DataFrame:
        """Run the stages in order, resuming at the first incomplete stage for the current inputs."""
        input_fingerprint = f"{fingerprint(self.archives)} {fingerprint(self.downloads)} {self.encoding}"
        completed_count = self._finished_stages(input_fingerprint)
        for index, stage in enumerate(STAGE_OUTPUTS):
            if index < completed_count:
                log.info("Stage %s is up to date", stage)
                continue
            self._record_progress(input_fingerprint, index)
            if stage == "consolidate":
                # The registry does not depend on the archives, so load it concurrently.
                run_concurrently(self.spark, self.consolidate, lambda: self.registry)
            else:
                getattr(self, stage)()
        self._record_progress(input_fingerprint, len(STAGE_OUTPUTS))
        return self.published_totals()

    def _tables(self) -> list[DataFrame]:
        return read_tables(self.spark, self.folder, "expenses", "insurers")

    def _record_progress(
        self, input_fingerprint: str | None, completed_count: int
    ) -> None:
        progress = json.dumps(
            {"inputs": input_fingerprint, "finished": completed_count}
        )
        storage.write_marker(self.spark, f"{self.folder}/_progress", progress)

    def _finished_stages(self, input_fingerprint: str) -> int:
        progress = json.loads(
            storage.read_marker(self.spark, f"{self.folder}/_progress") or "{}"
        )
        completed_count = (
            progress["finished"] if progress.get("inputs") == input_fingerprint else 0
        )
        for index, outputs in enumerate(list(STAGE_OUTPUTS.values())[:completed_count]):
            output_paths = [f"{self.folder}/{name}" for name in outputs]
            if not all(
                storage.is_write_complete(self.spark, path) for path in output_paths
            ):
                return index
        return completed_count


def archives_to_warehouse(
    spark: SparkSession,
    landing_dir: str,
    registry_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Load the warehouse from landed archives and registry downloads.

    Runs the consolidate, enrich and publish stages, or only ``stage`` if given. After an
    interruption, a rerun resumes at the incomplete stage. The stored tables are left unchanged
    if there is no valid archive or no valid registry file.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    pipeline = Pipeline(spark, landing_dir, registry_dir, target_dir, encoding)
    return pipeline.run_stage(stage) if stage else pipeline.run()
