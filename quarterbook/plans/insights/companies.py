"""Entity resolution jobs for the insurer registry."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import entities
from quarterbook.sources.tables import read_table, read_tables


def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group insurers by shared tax ID roots and names, and sum expenses per corporate group."""
    registry, expenses = read_tables(spark, data_dir, "insurer_registry", "expenses")
    return entities.resolve_company_groups(registry, expenses)


def similar_insurer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of legal names, which split one company across ranking entries."""
    return entities.find_similar_names(read_table(spark, data_dir, "insurer_registry"))
