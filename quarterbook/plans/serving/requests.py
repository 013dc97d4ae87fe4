"""Build responses in batch for the requests in the ``api_requests`` log."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import requests
from quarterbook.operators.search_pages import build_search_responses
from quarterbook.sources.tables import read_tables


def answer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of matching insurers and pagination metadata for each logged search."""
    return build_search_responses(
        *read_tables(spark, data_dir, "api_requests", "insurers")
    )


def answer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged lookup to an insurer by tax ID or registry ID."""
    return requests.build_lookup_responses(
        *read_tables(spark, data_dir, "api_requests", "insurers")
    )


def answer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full expense history of each requested insurer."""
    return requests.build_history_responses(
        *read_tables(spark, data_dir, "api_requests", "expenses")
    )


def recoverable_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lookups that failed only because of padding or punctuation to the intended insurer."""
    return requests.near_miss_lookups(
        *read_tables(spark, data_dir, "api_requests", "insurers")
    )
