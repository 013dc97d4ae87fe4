"""Batch processing of logged lookup and history requests using joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    when,
)

from quarterbook.functions.tax_ids import cnpj_digits
from quarterbook.operators.directory import normalize_identifier, newest_first
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import first_per_key, rank_rows
from quarterbook.schemas import ATTRIBUTES, KEY, PERIOD_COLUMNS
from quarterbook.scratch import materialize


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(col("route") == route)


def build_lookup_responses(requests: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return one row per lookup with its matching insurer, breaking ties by the lowest key."""
    lookups = _filter_by_route(requests, "lookup").select(
        "request_id", normalize_identifier(col("insurer_ref")).alias("identifier")
    )
    insurer_identifiers = insurers.withColumn("identifier", explode(array("cnpj", KEY)))
    index = first_per_key(insurer_identifiers, ["identifier"], [KEY])
    responses = join_skewed(lookups.distinct(), index, ["identifier"], "left")
    return responses.select(
        "request_id", col(KEY).isNotNull().alias("found"), KEY, *ATTRIBUTES
    )


def _normalize_registry_number(number: Column) -> Column:
    """Strip punctuation and leading zeros, returning null if the result is not numeric."""
    return nullif(
        regexp_extract(normalize_identifier(number), r"\A0*([1-9]\d*+|0)\z", 1), lit("")
    )


def _explode_match_keys(
    df: DataFrame, tax_id: Column, *registry_numbers: Column
) -> DataFrame:
    """Explode candidate join keys, ranked by ``reading``: full tax id, then registry numbers."""
    digits = cnpj_digits(tax_id)
    match_keys = array(when(length(digits) == 14, digits), *registry_numbers)
    exploded = df.select("*", posexplode(match_keys).alias("reading", "cleaned"))
    key_type = when(col("reading") == 0, "cnpj").otherwise(KEY)
    return exploded.dropna(subset="cleaned").withColumn("matched_on", key_type)


def near_miss_lookups(requests: DataFrame, insurers: DataFrame) -> DataFrame:
    """Find failed lookups that match once padding and punctuation are stripped from both sides.

    Dots are treated as punctuation, as in a regular lookup. A trailing ``.0`` is dropped as a
    spreadsheet artifact only if that yields no match.
    """
    unmatched = build_lookup_responses(requests, insurers).filter(~col("found"))
    lookups = _filter_by_route(requests, "lookup").select("request_id", "insurer_ref")
    stripped_ref = regexp_replace("insurer_ref", r"\s", "")
    registry_numbers = _normalize_registry_number(
        stripped_ref
    ), _normalize_registry_number(regexp_replace(stripped_ref, r"\.0\z", ""))
    lookup_keys = _explode_match_keys(
        lookups.join(unmatched, "request_id", "left_semi"),
        stripped_ref,
        *registry_numbers
    )
    join_keys = ["matched_on", "cleaned"]
    insurer_keys = _explode_match_keys(insurers, col("cnpj"), col(KEY)).select(
        *join_keys, KEY
    )
    matches = join_skewed(
        lookup_keys, first_per_key(insurer_keys, join_keys, [KEY]), join_keys
    )
    best_matches = first_per_key(matches, ["request_id"], ["reading"])
    return best_matches.select(*lookups.columns, "matched_on", KEY)


def build_history_responses(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return the expense lines of each insurer with a history request, ranked newest first."""
    requested_keys = _filter_by_route(requests, "history").select(
        col("insurer_ref").alias(KEY)
    )
    lines = join_skewed(
        expenses, materialize(requested_keys.distinct()), [KEY], "left_semi"
    )
    ranked = rank_rows(lines, newest_first(), [KEY])
    return ranked.select(KEY, "position", "id", *PERIOD_COLUMNS, "amount")
