"""Enrich expense lines with registry attributes and aggregate them by name and state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from quarterbook.functions.numbers import sum_money, sum_or_zero
from quarterbook.operators.cleaning import (
    canonicalize_keys,
    conform_schema,
    fill_defaults,
    flag_cnpj,
)
from quarterbook.operators.joins import join_skewed
from quarterbook.schemas import ATTRIBUTES, ENRICHED_SCHEMA, KEY


def enrich_with_registry(keyed_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join lines to the raw registry, filling missing attributes with defaults.

    Duplicate registry keys fan out the matching lines. Tax IDs are validated before the join so
    the check runs once per registry row rather than once per line.
    """
    registry_lookup = flag_cnpj(canonicalize_keys(registry)).select(
        KEY, col("row_no").alias("registry_row"), *ATTRIBUTES, "cnpj_valid"
    )
    joined = join_skewed(keyed_lines.drop(*ATTRIBUTES), registry_lookup, [KEY], "left")
    return fill_defaults(joined).fillna({"cnpj_valid": False})


def enrich(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the enriched stage from expense lines with parsed amounts and raw keys."""
    return conform_schema(
        enrich_with_registry(canonicalize_keys(consolidated), registry), ENRICHED_SCHEMA
    )


def totals_by_name_state(enriched: DataFrame) -> DataFrame:
    """Sum amounts by legal name and state, largest total first. Null amounts count as zero."""
    totals = enriched.groupBy("legal_name", "state").agg(
        sum_or_zero("amount").alias("total")
    )
    return totals.orderBy(desc("total"), "legal_name", "state")


def summarize(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute :func:`totals_by_name_state` of :func:`enrich`, pre-aggregating before the join."""
    key_totals = consolidated.groupBy(KEY).agg(sum_money("amount").alias("amount"))
    return totals_by_name_state(
        enrich_with_registry(canonicalize_keys(key_totals), registry)
    )
