"""Quarterly trend reports by insurer."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import trends
from quarterbook.sources.tables import read_table, read_tables


def quarter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert year-to-date balances into quarterly expenses for each insurer."""
    return trends.quarterly_flows_from_ytd(read_table(spark, data_dir, "expenses"))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each insurer's quarterly expenses with the same quarter of the previous year."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return trends.yearly_growth(expenses, insurers)


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive quarters in which an insurer has no stored expenses."""
    return trends.missing_quarters(read_table(spark, data_dir, "expenses"))


def above_average_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insurers with above-average expenses in at least two of the last three quarters."""
    return trends.often_above_average(read_table(spark, data_dir, "expenses"))


def peer_outliers(spark: SparkSession, data_dir: str, fence: float = 3.0) -> DataFrame:
    """Flag outliers in quarter-over-quarter growth among insurers of the same modality."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return trends.growth_outliers(expenses, insurers, fence)
