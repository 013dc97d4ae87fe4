"""Discover files to download from fetched index pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    struct,
)

from quarterbook.functions.markup import extract_hrefs, decode_entities
from quarterbook.functions.numbers import extract_int
from quarterbook.functions.periods import Period, in_periods
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import first_per_key
from quarterbook.schemas import PERIOD_COLUMNS

PARENT_LINK = "../"

_ARCHIVE_LINK = r"([1-4])T(\d{4})\.zip\z"
_REGISTRY_LINK = r"(?s)\A(?=.*(?i:relatorio|cadop)).*\.(?:csv|zip)\z"


def _is_successful_fetch() -> Column:
    return col("status").eqNullSafe(200)


def _parse_links() -> Column:
    """Parse ``html`` into an array of links, excluding the parent directory link."""
    return array_remove(decode_entities(extract_hrefs(col("html"))), PARENT_LINK)


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per link on each successfully fetched page, with its 1-based ``pos``."""
    links = pages.filter(_is_successful_fetch()).select(
        "page_id", "url", posexplode(_parse_links()).alias("index", "href")
    )
    return links.select("page_id", (col("index") + 1).alias("pos"), "url", "href")


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Return fetches with a non-200 status, or a null status from a connection failure."""
    return pages.filter(~_is_successful_fetch()).select(
        "page_id", "url", "fetched_at", "status"
    )


def registry_links(pages: DataFrame) -> DataFrame:
    """Return the first registry file link from the latest fetch of each registry index."""
    index_pages = pages.filter(col("url").endswith("/cadastro/")).withColumn(
        "links", _parse_links()
    )
    link = get(F.filter("links", lambda href: href.rlike(_REGISTRY_LINK)), 0).alias(
        "link"
    )
    latest_fetch = F.max(struct("fetched_at", "page_id", link))
    latest_pages = index_pages.groupBy("url").agg(latest_fetch.alias("last"))
    return latest_pages.select(
        "url",
        "last.page_id",
        concat("url", "last.link").alias("file_url"),
        col("last.link").endswith(".zip").alias("zipped"),
    )


def _listing_year() -> Column:
    return extract_int(col("url"), r"/(\d{4})/\z")


def year_listings(pages: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return successfully fetched index pages for the years in ``periods``."""
    return pages.filter(
        _is_successful_fetch()
        & _listing_year().isin(sorted({year for year, _ in periods}))
    )


def find_available_archives(links: DataFrame) -> DataFrame:
    """Return distinct links ending in ``{quarter}T{year}.zip`` that match their listing's year."""
    with_period = links.withColumns(
        {
            "year": extract_int(col("href"), _ARCHIVE_LINK, 2),
            "quarter": extract_int(col("href"), _ARCHIVE_LINK, 1),
        }
    )
    archive_links = with_period.filter(col("year") == _listing_year())
    return archive_links.select(
        col("url").alias("listing_url"),
        concat("year", lit("_"), "quarter", lit("T_"), "href").alias("file_name"),
        *PERIOD_COLUMNS,
        concat("url", "href").alias("file_url"),
    ).distinct()


def match_period_archives(links: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter the output of :func:`find_available_archives` to the requested quarters."""
    return find_available_archives(links).filter(in_periods(periods))


def find_replacement_archives(
    landed_archives: DataFrame, available_archives: DataFrame
) -> DataFrame:
    """Return corrupt or empty landed archives, each with its first download URL, if any."""
    invalid_archives = landed_archives.filter(col("status").isin("error", "no_member"))
    urls = first_per_key(
        available_archives.select("file_name", "file_url"), ["file_name"], ["file_url"]
    )
    return invalid_archives.join(urls, "file_name", "left").select(
        "file_name", *PERIOD_COLUMNS, "status", "file_url"
    )


def flag_pending(available_archives: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Add a ``pending`` flag that is true unless a file with exactly the same name has landed."""
    landed_names = landed_files.select("file_name", lit(False).alias("pending"))
    flagged = join_skewed(
        available_archives, landed_names, ["file_name"], "left"
    ).fillna({"pending": True})
    return flagged.select(*available_archives.columns, "pending")


def pending_archives(flagged_archives: DataFrame) -> DataFrame:
    """Build the download manifest: deduplicate pending files by name, keeping the first URL."""
    pending = flagged_archives.filter("pending").select(
        "file_name", *PERIOD_COLUMNS, "file_url"
    )
    return first_per_key(pending, ["file_name"], ["file_url"])


def find_unavailable_periods(
    listings: DataFrame, available_archives: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return requested quarters that have no archive in any fetch of their year's listing."""
    expected = (
        listings.select(col("url").alias("listing_url"), _listing_year().alias("year"))
        .distinct()
        .withColumn("quarter", explode(lit([1, 2, 3, 4])))
        .filter(in_periods(periods))
    )
    available = available_archives.select(expected.columns).distinct()
    return expected.join(available, expected.columns, "left_anti")
