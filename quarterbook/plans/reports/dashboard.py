"""Dashboard metrics and standard rankings."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import dashboard
from quarterbook.operators.warehouse import filter_latest_period
from quarterbook.scratch import resolve_output_dir
from quarterbook.sources.tables import read_tables, write_table


def dashboard_statistics(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the overall total, mean line amount, insurer count and top insurer names."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return dashboard.build_kpi_summary(expenses, insurers, count)


def top_lines_latest_quarter(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the largest individual expense lines in the latest quarter."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return dashboard.top_lines(filter_latest_period(expenses), insurers, count)


def top_lines_overall(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Rank the largest expense lines across all periods, which helps spot amount parsing errors."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return dashboard.top_lines(expenses, insurers, count)


def top_names_by_mean(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Rank insurer names by their mean amount per line."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return dashboard.top_by_mean(dashboard.insurer_totals(expenses), insurers, count)


def latest_year_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by their expenses in the latest year."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return dashboard.latest_year_state_ranking(expenses, insurers)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of line amounts to complement the mean."""
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    return dashboard.amount_quantiles(expenses, insurers)


def expense_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write precomputed aggregates for every combination of state, modality and period."""
    cube = dashboard.build_expense_cube(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )
    return write_table(cube, resolve_output_dir(spark, output_dir), "expense_cube")
