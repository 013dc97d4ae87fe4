"""Chart of accounts and rules for classifying ledger lines as expenses."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, trim

# Keywords in an account description that identify an expense.
EXPENSE_KEYWORDS = ("EVENTO", "SINISTRO", "DESPESA")

# Account codes are hierarchical: a code's prefixes are its parent accounts.
INCOME_PREFIX = "3"
PREMIUMS_PREFIX = "31"
COSTS_PREFIX = "4"
CLAIMS_PREFIX = "41"


def contains_any_keyword(description: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text contains any keyword (case-insensitive); false for null."""
    pattern = "|".join(re.escape(keyword) for keyword in keywords)
    flags = "(?i)" if pattern.isascii() else "(?iu)"
    return description.isNotNull() & description.rlike(flags + pattern)


def is_expense() -> Column:
    """Return whether ``description`` contains an expense keyword."""
    return contains_any_keyword(col("description"), EXPENSE_KEYWORDS)


def account_code() -> Column:
    """Return the trimmed ``account``, or null if it is blank."""
    return nullif(trim("account"), lit(""))
