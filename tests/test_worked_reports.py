"""Test the market and trend reports against hand-calculated results."""

import pytest

from quarterbook.plans.reports import dashboard, market, trends
from tests.worked import insurer

MARKET = {
    "insurers": [insurer("10"), insurer("9"), insurer("3"), insurer("4", "B", "RJ")],
    "expenses": [
        *(("10", 2023, 1, 10), ("10", 2024, 1, 10), ("10", 2024, 1, 10)),
        *(("9", 2024, 1, 60), ("9", 2024, 2, -30)),
        ("4", 2024, 1, None),
        ("unknown", 2024, 1, 500),
    ],
}


def test_cumulative_spending_share(result_of):
    assert result_of(market.cumulative_spending_share, **MARKET) == [
        ("10", "A", 30, 1, 30, 0.5),
        ("9", "A", 30, 2, 60, 1.0),
    ]


def test_market_concentration(result_of):
    assert result_of(market.market_concentration, **MARKET) == [
        ("SP", 2023, 1, 1, 10, 1.0, 1.0),
        ("SP", 2024, 1, 2, 80, 1.0, 0.625),
    ]


def test_name_state_statistics(result_of):
    stddev = pytest.approx(3100**0.5)
    assert result_of(market.name_state_statistics, **MARKET) == [
        ("A", "SP", 3, 60, 20, 30, stddev)
    ]


def test_namesake_report(result_of):
    assert result_of(market.namesake_report, **MARKET) == [
        ("10", "A", 3, 30, 60, 0.5),
        ("3", "A", 3, 0, 60, 0.0),
        ("9", "A", 3, 30, 60, 0.5),
    ]


def test_year_over_year_growth(result_of):
    assert result_of(trends.year_over_year_growth, **MARKET) == [
        ("10", 2023, 1, "A", 10, None, None),
        ("10", 2024, 1, "A", 20, 10, 1.0),
        ("4", 2024, 1, "B", None, None, None),
        ("9", 2024, 1, "A", 60, None, None),
        ("9", 2024, 2, "A", -30, None, None),
    ]


def test_expense_cube(result_of):
    cube = {row[:4]: row[4:] for row in result_of(dashboard.expense_cube, **MARKET)}
    assert len(cube) == 2 * (6 + 6 + 3)
    assert cube[None, None, None, None] == (6, 3, 60, 12.0)
    assert cube["SP", "M", 2024, None] == (4, 2, 50, 12.5)
    assert cube["RJ", None, 2024, 1] == (1, 1, None, None)


def test_top_insurers_per_state(result_of):
    amounts = {"1": None, "2": -1, "9": 5, "10": 5, "5": 7, "6": 0}
    result = result_of(
        market.top_insurers_per_state,
        insurers=map(insurer, amounts),
        expenses=[(key, 2024, 1, amount) for key, amount in amounts.items()],
    )
    assert [row[3:5] for row in result] == [
        (1, "5"),
        (2, "10"),
        (3, "9"),
        (4, "6"),
        (5, "2"),
    ]


def test_quarter_flows(result_of):
    expenses = [
        (2023, 4, 9),
        (2024, 1, 5),
        (2024, 2, 1),
        (2024, 2, 1),
        (2024, 4, 8),
        (2025, 1, None),
    ]
    result = result_of(trends.quarter_flows, expenses=[("1", *row) for row in expenses])
    assert [row[3:] for row in result] == [
        (9, None),
        (5, 5),
        (2, -3),
        (8, None),
        (None, None),
    ]


def test_filing_gaps(result_of):
    expenses = [("1", 2023, 3, 1), ("1", 2024, 2, None), ("2", 2024, 3, 1)]
    result = result_of(trends.filing_gaps, expenses=expenses)
    assert result == [("1", 2023, 4, 2, False), ("1", 2024, 3, 1, True)]


def test_above_average_insurers(result_of):
    expenses = [
        *(("1", 2023, 3, 1), ("2", 2023, 3, 99)),
        *(
            ("1", 2023, 4, 5),
            ("2", 2023, 4, 4),
            ("3", 2023, 4, 3),
            ("4", 2023, 4, None),
        ),
        *(("1", 2024, 1, 9), ("2", 2024, 1, 9), ("3", 2024, 1, 0)),
        ("3", 2024, 2, None),
    ]
    assert result_of(trends.above_average_insurers, expenses=expenses) == [("1", 2, 14)]


def test_peer_outliers(result_of):
    """The nine ratios have Q1 = 1 and Q3 = 2, so 5 is on the IQR fence and only 6 is an outlier."""
    ratios = dict(zip("abcdefghij", [1, 1, 1, 2, 2, 2, 2, 5, 6, -9]))
    expenses = [(key, 2023, 4, 10) for key in ratios]
    expenses += [(key, 2024, 1, 10 * ratio) for key, ratio in ratios.items()]
    result = result_of(
        trends.peer_outliers, insurers=map(insurer, ratios), expenses=expenses
    )
    assert result == [("i", 2024, 1, "M", 6.0, 1.0, 2.0)]
