"""Accounting metrics and reconciliation checks on the raw ledger."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import accounting
from quarterbook.operators.statements import (
    filing_record,
    restated_accounts,
    revision_history,
)
from quarterbook.sources.tables import read_table, read_tables


def leaf_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each statement's leaf accounts, excluding parent accounts to avoid double counting."""
    return accounting.leaf_totals(read_table(spark, data_dir, "ledger_lines"))


def parent_account_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent accounts whose balance differs from the sum of their children."""
    return accounting.unbalanced_parents(read_table(spark, data_dir, "ledger_lines"))


def balance_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    return accounting.broken_balances(read_table(spark, data_dir, "ledger_lines"))


def restatement_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each insurer's first and latest delivery for a quarter."""
    return restated_accounts(read_table(spark, data_dir, "ledger_lines"))


def quarter_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each quarter's total by day to show the impact of late filings."""
    return revision_history(read_table(spark, data_dir, "ledger_lines"))


def claims_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of claims to premiums for each modality and quarter."""
    ledger, registry = read_tables(spark, data_dir, "ledger_lines", "insurer_registry")
    return accounting.claims_against_premiums(ledger, registry)


def approx_distinct_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of insurers reporting each account by quarter, year and overall."""
    return accounting.filers_per_account(read_table(spark, data_dir, "ledger_lines"))


def filing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each insurer's late filings and resubmissions, which make recent totals provisional."""
    return filing_record(read_table(spark, data_dir, "ledger_lines"))
