"""Market reports on expenses by insurer and state."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import market
from quarterbook.operators.registry import point_in_time_state_totals
from quarterbook.plans.ingest.file_reports import load_registry_downloads
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.tables import read_table, read_tables


def top_insurers_per_state(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the top insurers by expenses for each state and quarter."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return market.top_spenders_by_state(expenses, insurers, count)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration of expenses among insurers for each state and quarter."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return market.compute_market_concentration(expenses, insurers)


def cumulative_spending_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all insurers by expenses and compute their cumulative share of the total."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return market.cumulative_shares(expenses, insurers)


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down expenses for insurers that share a name and are therefore merged in rankings."""
    insurers, expenses = read_tables(spark, data_dir, "insurers", "expenses")
    return market.duplicate_name_shares(insurers, expenses)


def name_state_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean quarterly and annual expenses and their dispersion by insurer name and state."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return market.expense_stats_by_name_and_state(expenses, insurers)


def state_totals_as_of(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Sum expenses by each insurer's point-in-time state, so relocations do not alter past totals."""
    snapshots = read_registry(load_registry_downloads(spark, data_dir, registry_dir))
    return point_in_time_state_totals(
        read_table(spark, data_dir, "expenses"), snapshots
    )
