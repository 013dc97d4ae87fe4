"""Helpers for the CNPJ, Brazil's company tax id: 8 root, 4 branch and 2 check digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, regexp_replace, substring, when

# Weights of the two modulo-11 check digits.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def cnpj_digits(cnpj: Column) -> Column:
    """Return the ASCII digits of a tax id, or an empty string for null."""
    return regexp_replace(coalesce(cnpj, lit("")), r"\D+", "")


def _check_digit_fails(digits: Column, weights: tuple[int, ...]) -> Column:
    def get_digit(pos: int) -> Column:
        return F.ascii(substring(digits, pos, 1)) - ord("0")

    weighted_sum = sum(
        get_digit(pos) * weight for pos, weight in enumerate(weights, start=1)
    )
    # Multiplying by 10 negates modulo 11, and the final modulo maps a result of 10 to 0.
    return weighted_sum * 10 % 11 % 10 != get_digit(len(weights) + 1)


def cnpj_validation_status(cnpj: Column, digits: Column) -> Column:
    """Validate a CNPJ and return ``ok`` or the first failed check.

    The checks, in order, are ``missing``, ``length``, ``first_digit`` and ``second_digit``.
    """
    return (
        when(cnpj.isNull(), "missing")
        .when(length(digits) != 14, "length")
        .when(_check_digit_fails(digits, FIRST_WEIGHTS), "first_digit")
        .when(_check_digit_fails(digits, SECOND_WEIGHTS), "second_digit")
        .otherwise("ok")
    )


def cnpj_root(cnpj: Column) -> Column:
    """Return the company root of a 14-digit tax id; null for placeholders of one repeated digit."""
    digits = cnpj_digits(cnpj)
    return when(digits.rlike(r"\A(?!(\d)\1{13})\d{14}\z"), substring(digits, 1, 8))
