"""Expressions for parsing registry numbers and for parsing and aggregating monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_divide,
    when,
)

from quarterbook.schemas import AMOUNT_TYPE, TOTAL_TYPE

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"\A\s*+({_MANTISSA})(?:[eE]([+-]?\d++))?\s*+\z"
# Casting expands the exponent digit by digit, so only values with short exponents are cast.
_CASTABLE = rf"\A\s*+{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?\s*+\z"
_ZERO_OR_UNDERFLOW = rf"\A\s*+(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{5,}})\s*+\z"
# A key has at most 19 integer digits. Zeroing the twentieth stops rounding from carrying into them.
_TWENTIETH_DIGIT = r"\A([^1-9eE]*+\d(?:\.?\d){18}\.?)\d"

# Fast path: nearly all values match these formats, which are cheaper to parse as integers.
_STANDARD_KEY = r"\A *+\d{1,18}+(?:\.\d*+)? *+\z"
_STANDARD_AMOUNT = r"\A-?[\d.]{1,13}+,\d\d\z"

_CENT = Decimal("0.01")


def _to_decimal(text: Column, decimal_type: str) -> Column:
    """Cast an ASCII numeric string to a decimal; return null on invalid input or overflow."""
    return coalesce(
        when(text.rlike(_CASTABLE), text.try_cast(decimal_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW), lit(0).cast(decimal_type)),
    )


def _normalize_decimal_separator(text: Column) -> Column:
    return replace(replace(text, lit(".")), lit(","), lit("."))


def extract_int(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of ``pattern`` as an integer, or null if there is no match."""
    # Cast only matching values: a failed cast throws a costly exception, even inside try_cast.
    return when(
        text.rlike(pattern), regexp_extract(text, pattern, group).try_cast("int")
    )


def canonical_key(text: Column) -> Column:
    """Normalize a registry number: ``003456``, ``3456.9`` and ``3.456e3`` all become ``3456``.

    The number is truncated toward zero. Return null for non-numeric text or 64-bit overflow.
    """
    number = _to_decimal(
        regexp_replace(text, _TWENTIETH_DIGIT, r"$1\0"), "decimal(38,19)"
    )
    fast_path = substring_index(text, ".", 1).try_cast("bigint")
    return (
        when(text.rlike(_STANDARD_KEY), fast_path)
        .otherwise(number.try_cast("bigint"))
        .cast("string")
    )


def parse_amount(text: Column) -> Column:
    """Parse a Brazilian amount such as ``-1.234,56``, rounding half away from zero to cents.

    Every dot is a thousands separator, so ``1234.56`` is 123456.00. Return null for unparseable
    text and values with more than 13 integer digits.
    """
    cents = replace(replace(text, lit(".")), lit(",")).try_cast("bigint")
    fast_path = (cents.try_cast("decimal(15,0)") * lit(_CENT)).cast(AMOUNT_TYPE)
    fallback = _to_decimal(_normalize_decimal_separator(text), AMOUNT_TYPE)
    return when(text.rlike(_STANDARD_AMOUNT), fast_path).otherwise(fallback)


def has_standard_format(key: Column, amount: Column) -> Column:
    """Return whether a raw key and amount are both in standard format. Others may still parse."""
    return (key.rlike(_STANDARD_KEY) & amount.rlike(_STANDARD_AMOUNT)).eqNullSafe(True)


def _has_fraction_of_cent(number: Column) -> Column:
    mantissa = regexp_extract(number, _NUMBER, 1)
    exponent = coalesce(regexp_extract(number, _NUMBER, 2).try_cast("double"), lit(0))
    scale = length(regexp_extract(mantissa, r"\.(\d*)", 1))
    trailing_zeros = length(
        regexp_extract(replace(mantissa, lit(".")), r"[1-9](0*+)\z", 1)
    )
    return mantissa.rlike("[1-9]") & (scale - trailing_zeros - exponent > 2)


def classify_amount_format(text: Column, amount: Column) -> Column:
    """Classify the outcome of parsing ``text`` into ``amount`` with :func:`parse_amount`."""
    number = _normalize_decimal_separator(text)
    failure_reason = (
        when(text.isNull() | text.rlike(r"\A\s*+\z"), "missing")
        .when(number.rlike(_NUMBER), "overflow")
        .otherwise("unreadable")
    )
    return (
        when(amount.isNull(), failure_reason)
        .when(text.rlike(_STANDARD_AMOUNT), "plain")
        .when(text.rlike(r"\A[^,]*\.\d\d?\s*+\z"), "point_decimal")
        .when(_has_fraction_of_cent(number), "rounded")
        .otherwise("plain")
    )


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(total: Column | str) -> Column:
    """Replace a null total with zero."""
    return coalesce(total, lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or zero if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division loses scale. Return null if the divisor is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
