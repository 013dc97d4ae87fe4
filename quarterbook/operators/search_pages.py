"""Batch pagination of search results for many terms.

Insurers are range-partitioned by key into slices. Counting a term's matches per slice gives its
total and each slice's offset. Matches are ranked only within a slice, and only in slices that
overlap a requested page, which avoids a global sort of any term's results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    when,
)

from quarterbook.operators.directory import (
    PAGE_SIZE,
    SEARCHED_COLUMNS,
    validate_pagination,
    page_count,
    collect_insurer_rows,
)
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.wildcard_join import normalize_term, wildcard_join
from quarterbook.schemas import KEY
from quarterbook.scratch import checkpoint, materialize
from quarterbook.session import get_shuffle_partitions

_PAGE_COLUMNS = ("term", "page", "page_size")
_SLICE_COLUMNS = ("term", "slice")


def _parse_search_requests(requests: DataFrame) -> DataFrame:
    raw_term = coalesce("search_term", lit(""))
    searches = requests.filter(col("route") == "search")
    return searches.withColumns(
        {"search_term": raw_term, "term": normalize_term(raw_term)}
    )


def _match_insurers(terms: DataFrame, insurers: DataFrame) -> DataFrame:
    """Join each ``term`` to its matching insurers, with their range partition id as ``slice``."""
    partitioned = insurers.repartitionByRange(
        get_shuffle_partitions(insurers.sparkSession), KEY
    )
    sliced = checkpoint(partitioned.withColumn("slice", spark_partition_id()))
    return wildcard_join(terms, sliced, KEY, SEARCHED_COLUMNS)


def _compute_slice_offsets(matches: DataFrame) -> DataFrame:
    """Compute each term's match ``count`` and offset (``before``) per slice, and its ``total``."""
    term_window = Window.partitionBy("term")
    offset = F.sum("count").over(term_window.orderBy("slice")) - col("count")
    counts = matches.groupBy(*_SLICE_COLUMNS).count()
    return counts.withColumns(
        {"before": offset, "total": F.sum("count").over(term_window)}
    )


def _rank_within_slice(matches: DataFrame) -> DataFrame:
    return matches.withColumn(
        "place", row_number().over(Window.partitionBy(*_SLICE_COLUMNS).orderBy(KEY))
    )


def _parse_paging_param(raw_value: Column, default: int) -> Column:
    """Parse a page number or size as a positive integer: ``default`` if absent, null if invalid."""
    parsed = when(
        raw_value.rlike(r"\A\d{1,9}\z"), nullif(raw_value.try_cast("bigint"), lit(0))
    )
    return when(raw_value.isNull(), default).otherwise(parsed)


def _page_keys(
    pages: DataFrame, slice_offsets: DataFrame, matches: DataFrame
) -> DataFrame:
    """Collect the ``registry_ids`` of each non-empty page.

    Each page is exploded into the positions it covers, turning a range join into an equi-join.
    """
    page_end = col("page") * col("page_size") - col("before")
    first = greatest(page_end - col("page_size") + 1, lit(1))
    last = least(page_end, "count")
    page_slices = join_skewed(pages, slice_offsets, ["term"]).filter(first <= last)
    positions = page_slices.withColumn(
        "place", explode(sequence(first.cast("int"), last.cast("int")))
    )
    ranked = _rank_within_slice(
        join_skewed(
            matches, page_slices.select(*_SLICE_COLUMNS), _SLICE_COLUMNS, "left_semi"
        )
    )
    page_rows = join_skewed(positions, ranked, [*_SLICE_COLUMNS, "place"])
    return page_rows.groupBy(*_PAGE_COLUMNS).agg(
        sort_array(collect_list(KEY)).alias("registry_ids")
    )


def build_search_responses(requests: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return each search's page of keys and pagination metadata, or nulls if it is not ``valid``.

    Equivalent terms and repeated page requests are deduplicated, so each term is matched once
    and each page is built once.
    """
    searches = _parse_search_requests(requests).select(
        "request_id",
        "term",
        _parse_paging_param(col("page"), 1).alias("page"),
        _parse_paging_param(col("page_size"), PAGE_SIZE).alias("page_size"),
    )
    is_valid = col("page").isNotNull() & col("page_size").isNotNull()
    pages = checkpoint(searches.filter(is_valid).select(*_PAGE_COLUMNS).distinct())
    matches = materialize(_match_insurers(pages, insurers).select(*_SLICE_COLUMNS, KEY))
    slice_offsets = checkpoint(_compute_slice_offsets(matches))
    totals = slice_offsets.filter(col("before") == 0).select("term", "total")
    with_totals = join_skewed(searches.distinct(), totals, ["term"], "left")
    total = when(is_valid, coalesce("total", lit(0)))
    return join_skewed(
        with_totals, _page_keys(pages, slice_offsets, matches), _PAGE_COLUMNS, "left"
    ).select(
        "request_id",
        is_valid.alias("valid"),
        total.alias("total"),
        page_count(total, col("page_size")).alias("total_pages"),
        when(is_valid, coalesce("registry_ids", array())).alias("registry_ids"),
    )


def all_search_pages(
    requests: DataFrame, insurers: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return all pages per logged ``search_term``, with full ``insurers`` and pagination metadata.

    A term with no matches gets a single empty page.
    """
    validate_pagination(None, page_size)
    page_size_col = lit(page_size)
    terms = checkpoint(
        _parse_search_requests(requests).select("search_term", "term").distinct()
    )
    matches = materialize(_match_insurers(terms, insurers))
    page = page_count(col("before") + col("place"), page_size_col).alias("page")
    pages = (
        join_skewed(
            _rank_within_slice(matches), _compute_slice_offsets(matches), _SLICE_COLUMNS
        )
        .groupBy("term", page, "total")
        .agg(collect_insurer_rows().alias("insurers"))
    )
    total = coalesce("total", lit(0))
    unmatched_terms = join_skewed(
        terms, matches.select("term").distinct(), ["term"], "left_anti"
    )
    all_pages = join_skewed(pages, terms, ["term"]).unionByName(
        unmatched_terms, allowMissingColumns=True
    )
    return all_pages.select(
        "search_term",
        coalesce("page", lit(1)).alias("page"),
        total.alias("total"),
        page_count(total, page_size_col).alias("total_pages"),
        coalesce("insurers", array()).alias("insurers"),
    )
