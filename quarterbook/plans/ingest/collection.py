"""Jobs that plan downloads from fetched index pages. Fetching is left to an external HTTP client."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.functions.periods import recent_periods
from quarterbook.operators import discovery
from quarterbook.plans.ingest.file_reports import load_archive_files
from quarterbook.scratch import checkpoint, resolve_output_dir
from quarterbook.sources.ledger_archives import HEADER_LAYOUT, read_ledger_blocks
from quarterbook.sources.tables import (
    read_table,
    ensure_min_parallelism,
    write_findings,
    write_table,
)

log = logging.getLogger(__name__)


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from all fetched index pages, in page order."""
    return discovery.extract_links(
        ensure_min_parallelism(read_table(spark, data_dir, "listings"))
    )


def pick_registry_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the registry file to download from each site."""
    return discovery.registry_links(
        ensure_min_parallelism(read_table(spark, data_dir, "listings"))
    )


def plan_archive_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date,
    quarters: int = 3,
    include_current: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Find the archives for recent quarters on the index pages and flag those pending download.

    Landed files are read from ``landing_dir`` if given, otherwise from the ``archives`` table.
    Writes the ``download_manifest``, and reports ``failed_fetches`` and ``unoffered_quarters``.
    """
    periods = recent_periods(as_of, quarters, include_current)
    pages = read_table(spark, data_dir, "listings")
    landed_files = load_archive_files(spark, data_dir, landing_dir)
    listings = discovery.year_listings(ensure_min_parallelism(pages), periods)
    available_archives = discovery.match_period_archives(
        discovery.extract_links(listings), periods
    )
    plan = checkpoint(discovery.flag_pending(available_archives, landed_files))
    unavailable_periods = discovery.find_unavailable_periods(listings, plan, periods)

    output_path = resolve_output_dir(spark, output_dir)
    write_table(discovery.pending_archives(plan), output_path, "download_manifest")
    write_findings(discovery.failed_fetches(pages), output_path, "failed_fetches")
    write_findings(unavailable_periods, output_path, "unoffered_quarters")
    log.info("Wrote the download manifest to %s", output_path)
    return plan


def plan_redownloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """List unusable landed archives with the URLs to download them again.

    The download plan matches on file name, so it never retries a truncated file or a saved error
    page. Writes the ``redownload_manifest``; ``file_url`` is null if no index page lists the file.
    """
    links = discovery.extract_links(
        ensure_min_parallelism(read_table(spark, data_dir, "listings"))
    )
    archives = read_ledger_blocks(
        load_archive_files(spark, data_dir, landing_dir), HEADER_LAYOUT
    )
    manifest = discovery.find_replacement_archives(
        archives, discovery.find_available_archives(links)
    )
    return write_table(
        manifest, resolve_output_dir(spark, output_dir), "redownload_manifest"
    )
