"""Row-level transformations that clean and type raw ledger and registry data without shuffling."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import StructType

from quarterbook.functions.accounts import (
    EXPENSE_KEYWORDS,
    account_code,
    is_expense,
    contains_any_keyword,
)
from quarterbook.functions.numbers import canonical_key, parse_amount
from quarterbook.functions.periods import in_periods, recent_periods
from quarterbook.functions.tax_ids import cnpj_digits, cnpj_validation_status
from quarterbook.schemas import KEY, UNKNOWN_DEFAULTS


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown on it.

    Use this for expensive expressions that are later filtered or joined on. Spark pushes filters
    below a projection by inlining its expression, which evaluates it twice. Filters on a
    generator's output are not pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_expense_lines(
    lines: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS
) -> DataFrame:
    """Keep lines whose ``description`` contains any of the keywords, ignoring case."""
    return lines.filter(contains_any_keyword(col("description"), keywords))


def parse_amounts(lines: DataFrame, columns: Sequence[str] = ("amount",)) -> DataFrame:
    """Parse Brazilian-formatted amounts as decimals. Unparseable amounts become null."""
    return lines.withColumns({name: parse_amount(col(name)) for name in columns})


def canonicalize_keys(df: DataFrame) -> DataFrame:
    """Convert ``registry_id`` to its canonical form and drop rows where it is not numeric."""
    return with_column_no_pushdown(df, KEY, canonical_key(col(KEY))).filter(
        col(KEY).isNotNull()
    )


def with_account_codes(lines: DataFrame) -> DataFrame:
    """Strip padding from ``account`` and drop lines without an account code."""
    return lines.withColumn("account", account_code()).dropna(subset="account")


def clean_lines(ledger: DataFrame) -> DataFrame:
    """Canonicalize keys and parse closing amounts, dropping ledger lines without a valid key."""
    return parse_amounts(canonicalize_keys(ledger))


def clean_expense_lines(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to expense lines and apply :func:`clean_lines`."""
    return clean_lines(filter_expense_lines(ledger))


def parse_amounts_where(lines: DataFrame, condition: Column) -> DataFrame:
    """Parse ``amount`` where ``condition`` is true. Other lines skip parsing and get null."""
    return lines.withColumn("amount", when(condition, parse_amount(col("amount"))))


def flag_expenses(ledger: DataFrame) -> DataFrame:
    """Keep lines with a valid key and add an ``expense`` flag. Non-expense amounts become null."""
    flagged = with_column_no_pushdown(
        canonicalize_keys(ledger), "expense", is_expense()
    )
    return parse_amounts_where(flagged, col("expense"))


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str] = UNKNOWN_DEFAULTS
) -> DataFrame:
    """Fill null values and missing columns with their defaults."""
    missing = {
        name: lit(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing).fillna(dict(defaults))


def with_cnpj_validation(df: DataFrame) -> DataFrame:
    """Validate ``cnpj``, adding its ``digits``, a ``cnpj_valid`` flag and a ``reason`` code."""
    with_digits = with_column_no_pushdown(df, "digits", cnpj_digits(col("cnpj")))
    validated = with_digits.withColumn(
        "reason", cnpj_validation_status(col("cnpj"), col("digits"))
    )
    is_valid = (col("reason") == "ok").alias("cnpj_valid")
    return validated.select(*df.columns, "digits", is_valid, "reason")


def flag_cnpj(df: DataFrame) -> DataFrame:
    """Add ``cnpj_valid`` without dropping rows or modifying the tax ID."""
    return with_cnpj_validation(df).drop("digits", "reason")


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (col(field.name) if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def union_periods(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. Missing columns become null and duplicates are kept."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def filter_recent_quarters(
    df: DataFrame, as_of: date, num_quarters: int = 3, include_current: bool = False
) -> DataFrame:
    """Keep the most recent calendar quarters. Quarters with no data still count toward the limit."""
    return df.filter(in_periods(recent_periods(as_of, num_quarters, include_current)))
