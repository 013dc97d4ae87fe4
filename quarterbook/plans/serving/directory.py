"""Insurer directory queries: search, lookup, expense history and paginated listing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import directory
from quarterbook.schemas import KEY
from quarterbook.sources.tables import read_table

log = logging.getLogger(__name__)


def search_insurers(spark: SparkSession, data_dir: str, term: str = "") -> DataFrame:
    """Find insurers whose name or tax ID contains ``term``, with ``%`` and ``_`` as wildcards."""
    return directory.filter_insurers(read_table(spark, data_dir, "insurers"), term)


def search_page(
    spark: SparkSession,
    data_dir: str,
    term: str = "",
    page: int = 1,
    page_size: int = directory.PAGE_SIZE,
) -> DataFrame:
    """Return one page of insurers matching ``term``, with full records and pagination metadata."""
    return directory.get_search_page(
        read_table(spark, data_dir, "insurers"), term, page, page_size
    )


def lookup_insurer(spark: SparkSession, data_dir: str, identifier: str) -> DataFrame:
    """Look up an insurer by registry ID or tax ID, with or without punctuation."""
    return directory.find_insurer(read_table(spark, data_dir, "insurers"), identifier)


def expense_history(spark: SparkSession, data_dir: str, registry_id: str) -> DataFrame:
    """List one insurer's expense lines, newest quarter first."""
    return directory.insurer_history(
        read_table(spark, data_dir, "expenses"), registry_id
    )


def page_insurer_directory(
    spark: SparkSession,
    data_dir: str,
    page: int | None = None,
    page_size: int = directory.PAGE_SIZE,
    term: str = "",
) -> DataFrame:
    """Paginate insurers, optionally filtered by ``term``, and return all pages or only ``page``."""
    matches = search_insurers(spark, data_dir, term).select(
        KEY, "cnpj", "legal_name", "state"
    )
    if page is not None:
        # Log the pagination metadata separately, since an out-of-range page has no rows to hold it.
        metadata = directory.page_metadata(matches, page, page_size).first()
        log.info(
            "Page %d of %d; %d insurers in all",
            page,
            metadata.total_pages,
            metadata.total,
        )
    return directory.paginate(matches, [KEY], page, page_size)
