"""Warehouse export jobs. Each reads back and returns its output for round-trip verification."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.cleaning import conform_schema
from quarterbook.operators.directory import PAGE_SIZE, insurer_profiles
from quarterbook.operators.search_pages import all_search_pages
from quarterbook.operators.warehouse import join_fact_dimension
from quarterbook.schemas import EXTRACT_SCHEMA
from quarterbook.scratch import resolve_output_dir
from quarterbook.sources.tables import read_tables
from quarterbook.sources.text import export_csv, export_json, read_stage


def export_and_reload_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the denormalized warehouse to ``extract`` as CSV and read it back with its schema.

    Most CSV readers cannot distinguish empty strings from nulls, so both are written as null.
    """
    joined = join_fact_dimension(*read_tables(spark, data_dir, "expenses", "insurers"))
    extract_dir = f"{resolve_output_dir(spark, output_dir)}/extract"
    export_csv(conform_schema(joined, EXTRACT_SCHEMA).replace("", None), extract_dir)
    return read_stage(spark, extract_dir, EXTRACT_SCHEMA)


def export_insurer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per insurer to ``profiles`` for a dashboard to serve directly."""
    profiles = insurer_profiles(*read_tables(spark, data_dir, "insurers", "expenses"))
    return export_json(profiles, f"{resolve_output_dir(spark, output_dir)}/profiles")


def export_search_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write one JSON document per result page of every logged search term to ``search_pages``.

    Use the ``search_page`` job to get a single page for an arbitrary term.
    """
    pages = all_search_pages(
        *read_tables(spark, data_dir, "api_requests", "insurers"), page_size
    )
    return export_json(pages, f"{resolve_output_dir(spark, output_dir)}/search_pages")
