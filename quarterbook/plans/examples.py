"""Example invocations of jobs that need a date or search term, ready to run on a data directory.

They write only to scratch space, so they cannot modify a warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.plans.ingest import collection
from quarterbook.plans.serving import directory
from quarterbook.plans.warehouse import derived, merging


def plan_archive_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the downloads for 2024 Q4 to 2025 Q2."""
    return collection.plan_archive_downloads(spark, data_dir, as_of=date(2025, 9, 30))


def keep_recent_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 2023 Q4 to 2024 Q2 from the fact table."""
    return derived.keep_recent_quarters(spark, data_dir, as_of=date(2024, 8, 15))


def reload_recent_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild 2024 Q2 to Q4 in a copy of the fact table."""
    return merging.reload_recent_quarters(spark, data_dir, as_of=date(2025, 2, 15))


def search_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find limited companies with "saude" in their name, with or without an accent on the "u"."""
    return directory.search_insurers(spark, data_dir, "sa_de%ltda")
