"""Test value-level parsing, normalization and validation. All tax ids are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, rlike

from quarterbook.errors import MissingInputError
from quarterbook.functions.names import bare_spelling, search_pattern
from quarterbook.functions.numbers import (
    classify_amount_format,
    canonical_key,
    parse_amount,
)
from quarterbook.functions.periods import recent_periods
from quarterbook.operators import cleaning
from quarterbook.schemas import CONSOLIDATED_SCHEMA
from quarterbook.sources.headers import map_registry_headers, normalize_headers
from quarterbook.sources.text import export_csv, export_json, read_stage
from tests import brute_force
from tests.helpers import collect_tuples


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def random_numeric_strings(count):
    rng = random.Random(1)
    tokens = [*"0019555..,,-+eE \t\x00d٧", "999999999", "922337203685477580"]
    return {"".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(count)}


def test_canonical_key(spark):
    expected = {
        **dict.fromkeys(
            ["3456", "3456.0", "003456", " 3456.9 ", "3456." + "9" * 40], "3456"
        ),
        **dict.fromkeys(["0", "-0.9", "0e99", "1e-999999999"], "0"),
        **dict.fromkeys(
            ["abc", "12d", "NaN", "inf", "", None, str(2**63), "1e999999999"], None
        ),
        "-7.9": "-7",
        "7.99999999999999999999e0": "7",
        "-0" + "9" * 30 + "e-30": "0",
        "0.00" + "9" * 25 + "e20": "9" * 18,
        "1e3": "1000",
        f"{-(2**63)}.9": str(-(2**63)),
    }
    assert evaluate(spark, canonical_key, expected) == expected


def test_parse_amount(spark):
    expected = {
        **dict.fromkeys(
            ["1,2,3", "R$ 5,00", "(5,00)", "", None, "99999999999999,00"], None
        ),
        "1.234,56": Decimal("1234.56"),
        "-10,5": Decimal("-10.50"),
        "1234.56": Decimal("123456.00"),
        "0,005": Decimal("0.01"),
        "-0,005": Decimal("-0.01"),
        "0,004" + "9" * 50: Decimal("0.00"),
        "1,500E+03": Decimal("1500.00"),
        "0,0e50": Decimal("0.00"),
    }
    assert evaluate(spark, parse_amount, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_random_strings_matches_exact_arithmetic(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = random_numeric_strings(30_000)
    keys = {text: brute_force.parse_key(text) for text in texts}
    assert evaluate(spark, canonical_key, texts).items() - keys.items() == set()
    amounts = {text: brute_force.amount(text) for text in texts}
    assert evaluate(spark, parse_amount, texts).items() - amounts.items() == set()


def test_classify_amount_format(spark):
    expected = {
        **dict.fromkeys([None, "", " \t"], "missing"),
        **dict.fromkeys([".", ",", "1 0", "1e"], "unreadable"),
        **dict.fromkeys(["1e13", "9999999999999,995", "1e99999"], "overflow"),
        **dict.fromkeys(["1.5", " 1.234.56 "], "point_decimal"),
        **dict.fromkeys(["1,001", "1e-3", "1e-50", "1," + "0" * 40 + "1"], "rounded"),
        **dict.fromkeys(
            ["1.234", "1,500", "10e-3", "1,2345e2", "0,000", "0e-9"], "plain"
        ),
    }
    actual = evaluate(
        spark, lambda text: classify_amount_format(text, parse_amount(text)), expected
    )
    assert actual == expected


def test_exactly_one_check_digit_pair_is_valid(spark):
    bases = ["112223330001", "012345670001", "123456780001", "000000000000"]
    ids = [(f"{base}{digits:02}",) for base in bases for digits in range(100)]
    flagged = cleaning.flag_cnpj(spark.createDataFrame(ids, "cnpj string"))
    valid = [cnpj for (cnpj,) in collect_tuples(flagged.filter("cnpj_valid"), "cnpj")]
    assert valid == [
        "00000000000000",
        "01234567000195",
        "11222333000181",
        "12345678000195",
    ]


def test_recent_periods_returns_calendar_quarters():
    assert recent_periods(date(2026, 2, 15)) == [(2025, 2), (2025, 3), (2025, 4)]
    assert recent_periods(date(2025, 6, 30)) == [(2024, 3), (2024, 4), (2025, 1)]
    assert recent_periods(date(2025, 1, 1), 2, include_current=True) == [
        (2024, 4),
        (2025, 1),
    ]
    with pytest.raises(ValueError):
        recent_periods(date(2025, 1, 1), 0)


def test_wildcard_search_avoids_catastrophic_backtracking(spark):
    pattern = search_pattern(lit("%a" * 40 + "%b"))
    expected = {"a" * 2000: False, "A" * 2000 + "B": True}
    assert evaluate(spark, lambda text: rlike(text, pattern), expected) == expected


def test_name_normalization(spark):
    expected = {
        "Saúde & Vida S/A": "SAUDEVIDASA",
        "SAÚDE 1º": "SAUDE1",
        "ßøﬁ": "",
        "K": "K",
    }
    assert evaluate(spark, bare_spelling, expected) == expected


def test_unions_ledgers_with_different_schemas(spark):
    left = spark.createDataFrame(
        [("1", "Evento", "1,50")], [" REG_ANS", "Descricao", "vl_saldo"]
    )
    right = spark.createDataFrame(
        [("2,00", "9", "Saúde", "x"), ("3,00", "9", "Receita", "x")],
        ["Saldo_Final", "VALOR", "ds_conta", "a.b"],
    )
    unioned = cleaning.union_periods(normalize_headers(left), normalize_headers(right))
    expenses = cleaning.parse_amounts(
        cleaning.filter_expense_lines(unioned, ["EVENTO", "SAÚDE"])
    )
    conformed = cleaning.conform_schema(expenses, CONSOLIDATED_SCHEMA)
    assert collect_tuples(conformed) == [(None, None, None, 2), ("1", None, None, 1.5)]


def test_map_registry_headers(spark):
    header = [
        "Data_Registro_ANS",
        "Registro ANS",
        "Nome_Fantasia",
        "RAZAO_SOCIAL",
        "uf_sede",
    ]
    registry = spark.createDataFrame([("2020", "1", "Trade", "Legal", "SP")], header)
    assert collect_tuples(map_registry_headers(registry)) == [
        ("1", None, "Legal", None, None)
    ]
    without_legal_name = map_registry_headers(registry.drop("RAZAO_SOCIAL"))
    with_defaults = cleaning.fill_defaults(without_legal_name.drop("state"))
    assert collect_tuples(with_defaults) == [
        ("1", None, "Trade", "Desconhecida", "IND")
    ]
    with pytest.raises(MissingInputError):
        map_registry_headers(registry.drop("Registro ANS"))


def test_arbitrary_text_round_trips_through_csv_and_json(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*"a \";\\\n\r\0\t﻿#é\x1a\x85 '😀", "NA", "\r\n"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(5000)),
    ]
    schema = "first string, last string"
    df = spark.createDataFrame([(None, None), *zip(texts, reversed(texts))], schema)
    export_csv(df, str(tmp_path / "csv"))
    assert collect_tuples(
        read_stage(spark, str(tmp_path / "csv"), schema)
    ) == collect_tuples(df)
    assert collect_tuples(export_json(df, str(tmp_path / "json"))) == collect_tuples(df)
