"""Test the audits against hand-calculated results. The tax IDs are synthetic."""

from quarterbook.plans.insights import companies
from quarterbook.plans.warehouse import loading
from tests.worked import insurer, make_ledger_line

LEDGER = [
    make_ledger_line("1", "41", "10"),
    make_ledger_line("1.0", "41", "x"),
    make_ledger_line("2", "41", "5"),
    make_ledger_line("s/reg", "41", "2"),
    make_ledger_line("3", "31", "1", "Receita"),
]
REGISTRY = [
    insurer("1"),
    insurer("01"),
    insurer("1", "B", None),
    insurer("3", "C"),
    insurer("3e0"),
]


def test_summarize_by_name_state(result_of):
    result = result_of(
        loading.summarize_by_name_state, ledger=LEDGER, registry=REGISTRY
    )
    assert result == [("A", "SP", 20), ("B", "IND", 10), ("DESCONHECIDO", "IND", 5)]


def test_consolidate_ledger_lines(result_of):
    result = result_of(loading.consolidate_ledger_lines, ledger=LEDGER)
    assert [row[::3] for row in result] == [
        ("1", 10),
        ("1.0", None),
        ("2", 5),
        ("s/reg", 2),
    ]


def test_corporate_groups(result_of):
    registry = [
        insurer("9", "Alfa", cnpj="11.222.333/0001-81"),
        insurer("8", "Beta", cnpj="11222333000200"),
        insurer("10.0", " BETA "),
        insurer("5", "", cnpj="0" * 14),
        insurer("6", "", cnpj="0" * 14),
    ]
    expenses = [("9", 2024, 1, 3), ("10", 2024, 1, 4), ("5", 2024, 1, None)]
    assert result_of(
        companies.corporate_groups, registry=registry, expenses=expenses
    ) == [
        ("10", "10", 3, 7),
        ("5", "5", 1, 0),
        ("6", "6", 1, 0),
        ("8", "10", 3, 7),
        ("9", "10", 3, 7),
    ]


def test_similar_insurer_names(result_of):
    names = ("Saúde S.A.", "SAUDE SA", "SAUDE", "SAL", "--", None)
    registry = [insurer("1", name) for name in names]
    assert result_of(companies.similar_insurer_names, registry=registry) == [
        ("SAUDE", "SAUDE SA", 2),
        ("SAUDE", "Saúde S.A.", 2),
        ("SAUDE SA", "Saúde S.A.", 0),
    ]
