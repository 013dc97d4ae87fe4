"""Calendar quarter utilities."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    unix_seconds,
)

from quarterbook.functions.numbers import extract_int

Period = tuple[int, int]

# Each quarter's filing is due in the following quarter.
EXPECTED_FILING_LAG = 1

_SECONDS_PER_DAY = 86_400
_FILE_PERIOD = r"\A(\d{4})_[TQ]*([1-4])[TQ]*_"


def recent_periods(
    as_of: date, num_quarters: int = 3, include_current: bool = False
) -> list[Period]:
    """Return the most recent calendar quarters as ``(year, quarter)``, oldest first."""
    if num_quarters < 1:
        raise ValueError(
            f"The number of quarters must be at least 1, not {num_quarters}"
        )
    current = as_of.year * 4 + (as_of.month - 1) // 3
    end = current + 1 if include_current else current
    return [(index // 4, index % 4 + 1) for index in range(end - num_quarters, end)]


def in_periods(periods: Iterable[Period]) -> Column:
    """Build a predicate that matches ``year`` and ``quarter`` against the given periods.

    Uses simple comparisons to enable partition and row group pruning.
    """
    quarters_by_year = defaultdict(list)
    for year, quarter in periods:
        quarters_by_year[year].append(quarter)
    predicates = [
        (col("year") == year) & col("quarter").isin(quarters)
        for year, quarters in quarters_by_year.items()
    ]
    return reduce(or_, predicates, lit(False))


def period_index() -> Column:
    """Convert ``year`` and ``quarter`` to an index where consecutive quarters differ by one."""
    return col("year").cast("bigint") * 4 + col("quarter") - 1


def year_of(index: Column) -> Column:
    """Return the year of a :func:`period_index`."""
    return floor(index / 4).cast("int")


def quarter_of(index: Column) -> Column:
    """Return the quarter (1 to 4) of a :func:`period_index`."""
    return (pmod(index, 4) + 1).cast("int")


def period_index_of(date_col: Column) -> Column:
    """Return the :func:`period_index` of the quarter containing a date."""
    return F.year(date_col).cast("bigint") * 4 + F.quarter(date_col) - 1


def filing_lag(filing_date: Column) -> Column:
    """Return the number of calendar quarters from a row's period to that of ``filing_date``."""
    return period_index_of(filing_date) - period_index()


def period_end() -> Column:
    """Return the last day of a row's ``year`` and ``quarter``."""
    return last_day(make_date("year", col("quarter") * 3, lit(1)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def parse_file_period(file_name: Column) -> dict[str, Column]:
    """Parse ``year`` and ``quarter`` from a name like ``2025_1T_x.zip`` or ``2025_Q1_x.zip``.

    Both are null if the name does not match.
    """
    return {
        "year": extract_int(file_name, _FILE_PERIOD, 1),
        "quarter": extract_int(file_name, _FILE_PERIOD, 2),
    }
