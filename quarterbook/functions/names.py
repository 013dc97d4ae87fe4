"""Search, normalization and mojibake repair for company names."""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    concat,
    encode,
    length,
    lit,
    log2,
    regexp_replace,
    sequence,
    struct,
    translate,
    try_validate_utf8,
    when,
)

_NON_ASCII_LATIN_1 = r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z"


def lowercase_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving accented letters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def search_pattern(term: Column) -> Column:
    """Convert a LIKE-style search term to a regex that matches it anywhere in a string.

    ``%`` matches any sequence of characters and ``_`` a single one. Only ASCII letters are
    case-insensitive. Each segment between ``%`` wildcards is an atomic group that commits to its
    first occurrence, which prevents catastrophic backtracking on terms with many wildcards.
    """
    escaped = regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = regexp_replace(translate(escaped, "_", "."), "%+", ")(?>.*?")
    return concat(lit(r"(?is)\A(?>.*?"), segments, lit(")"))


def _normalize_nfd(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFD")


def bare_spelling(name: Column) -> Column:
    """Normalize a name to uppercase ASCII letters and digits, stripping accents."""
    decomposed = arrow_udf(_normalize_nfd, "string")(name)
    alphanumeric = regexp_replace(decomposed, "[^A-Za-z0-9]+", "")
    return translate(alphanumeric, string.ascii_lowercase, string.ascii_uppercase)


def _redecode_as_utf8(name: Column) -> Column:
    """Encode a name as Latin-1 and decode it as UTF-8; return null if it is not mojibake."""
    as_bytes = when(name.rlike(_NON_ASCII_LATIN_1), encode(name, "ISO-8859-1"))
    return try_validate_utf8(as_bytes.cast("string"))


def fix_mojibake(name: Column) -> Column:
    """Repair UTF-8 misread as Latin-1 one or more times; return a ``(name, repairs)`` struct."""

    def repair_once(acc: Column, _: Column) -> Column:
        decoded = _redecode_as_utf8(acc["name"])
        repaired = struct(decoded.alias("name"), (acc["repairs"] + 1).alias("repairs"))
        return when(decoded.isNotNull(), repaired).otherwise(acc)

    # Each repair at least halves the non-ASCII character count, which bounds the iterations.
    attempts = sequence(lit(0), ceil(log2(length(name) + 1)))
    initial = struct(name.alias("name"), lit(0).alias("repairs"))
    is_mojibake = _redecode_as_utf8(name).isNotNull()
    return when(is_mojibake, aggregate(attempts, initial, repair_once)).otherwise(
        initial
    )
