"""Insurer search, lookup, history and pagination for individual requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    translate,
)

from quarterbook.operators.ranking import Order, rank_rows
from quarterbook.operators.warehouse import quarterly_totals
from quarterbook.operators.wildcard_join import matches_term
from quarterbook.schemas import ATTRIBUTES, KEY, PERIOD_COLUMNS

PAGE_SIZE = 10
SEARCHED_COLUMNS = ("legal_name", "cnpj")


def newest_first() -> Order:
    """Return the sort order for expense history: latest quarter first, then by ``id``."""
    return [desc("year"), desc("quarter"), "id"]


def normalize_identifier(identifier: Column) -> Column:
    """Strip dots, slashes and dashes from a tax ID or registry number."""
    return translate(identifier, "./-", "")


def page_count(row_count: Column, page_size: Column) -> Column:
    """Return ``ceil(row_count / page_size)`` using integer arithmetic."""
    return call_function("div", row_count + page_size - 1, page_size)


def collect_insurer_rows() -> Column:
    """Aggregate insurers and their attributes into an array of structs sorted by key."""
    return sort_array(collect_list(struct(KEY, *ATTRIBUTES)))


def filter_insurers(insurers: DataFrame, term: str = "") -> DataFrame:
    """Keep insurers whose name or tax ID contains ``term``. An empty term matches all insurers."""
    return (
        insurers.filter(matches_term(lit(term), SEARCHED_COLUMNS)) if term else insurers
    )


def find_insurer(insurers: DataFrame, identifier: str) -> DataFrame:
    """Look up an insurer by tax ID or registry number, returning at most one row."""
    lookup_id = normalize_identifier(lit(identifier))
    return (
        insurers.filter((col("cnpj") == lookup_id) | (col(KEY) == lookup_id))
        .orderBy(KEY)
        .limit(1)
    )


def insurer_history(expenses: DataFrame, registry_id: str) -> DataFrame:
    """Return all expense lines for one insurer, latest quarter first."""
    lines = expenses.filter(col(KEY) == registry_id)
    return lines.orderBy(*newest_first()).select(*PERIOD_COLUMNS, "amount")


def validate_pagination(page: int | None, page_size: int) -> None:
    """Raise ``ValueError`` if the page or page size is less than 1."""
    if page is not None and page < 1:
        raise ValueError(f"The page must be at least 1, not {page}")
    if page_size < 1:
        raise ValueError(f"The page size must be at least 1, not {page_size}")


def page_metadata(
    df: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row of pagination metadata, even if ``page`` is past the last page."""
    validate_pagination(page, page_size)
    return df.agg(
        lit(page).alias("page"),
        lit(page_size).alias("page_size"),
        count("*").alias("total"),
        page_count(count("*"), lit(page_size)).alias("total_pages"),
    )


def _get_page(df: DataFrame, order_by: Order, page: int, page_size: int) -> DataFrame:
    """Return one page in the format of :func:`rank_rows`. Each task emits only its top rows."""
    total, offset = df.count(), (page - 1) * page_size
    page_df = df.limit(0)
    if offset < total:
        page_df = df.orderBy(*order_by).offset(offset).limit(min(page_size, total))
    position = row_number().over(Window.orderBy(*order_by)) + lit(offset).cast("bigint")
    return page_df.withColumns(
        {"position": position, "group_size": lit(total).cast("bigint")}
    )


def paginate(
    df: DataFrame, order_by: Order, page: int | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate rows in the given order, returning one ``page`` or all pages if it is ``None``.

    Adds ``page``, ``position`` within the page, the ``total`` row count and ``total_pages``.
    """
    validate_pagination(page, page_size)
    size = lit(page_size)
    ranked = (
        rank_rows(df, order_by)
        if page is None
        else _get_page(df, order_by, page, page_size)
    )
    return ranked.select(
        *df.columns,
        page_count(col("position"), size).alias("page"),
        ((col("position") - 1) % size + 1).cast("int").alias("position"),
        col("group_size").alias("total"),
        page_count(col("group_size"), size).alias("total_pages"),
    )


def get_search_page(
    insurers: DataFrame, term: str, page: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a page of search results as one row. ``insurers`` is empty past the last page."""
    matches = filter_insurers(insurers, term)
    page_items = (
        paginate(matches, [KEY], page, page_size).agg(collect_insurer_rows()).scalar()
    )
    return page_metadata(matches, page, page_size).select(
        lit(term).alias("search_term"),
        col("page").cast("bigint"),
        "total",
        "total_pages",
        page_items.alias("insurers"),
    )


def insurer_profiles(insurers: DataFrame, expenses: DataFrame) -> DataFrame:
    """Add a ``history`` array to each insurer: one entry per quarter with lines, latest first."""
    quarters = collect_list(struct(*PERIOD_COLUMNS, "lines", "total"))
    histories = (
        quarterly_totals(expenses)
        .groupBy(KEY)
        .agg(sort_array(quarters, asc=False).alias("history"))
    )
    profiles = insurers.join(histories, KEY, "left")
    return profiles.withColumn("history", coalesce("history", array()))
