"""Test the accounting checks against hand-calculated results."""

from datetime import date

from quarterbook.plans.quality import accounting
from quarterbook.plans.warehouse import derived
from tests.helpers import utc
from tests.worked import LATE, insurer, make_ledger_line


def test_leaf_expense_totals(result_of):
    ledger = [
        make_ledger_line("1", "4", "999"),
        make_ledger_line("1", "4", "30", landed_at=LATE),
        make_ledger_line("1", " 41 ", "10", landed_at=LATE),
        make_ledger_line("01", "41", "10", landed_at=LATE),
        make_ledger_line("1", "411", "5", "Receita", landed_at=LATE),
        make_ledger_line("1", "", "x", landed_at=LATE),
        make_ledger_line("2", "4", "7"),
        make_ledger_line("2", "3", "7", "Receita", landed_at=LATE),
    ]
    assert result_of(accounting.leaf_expense_totals, ledger=ledger) == [
        ("1", 2024, 1, 50, 20, 3)
    ]


def test_parent_account_check(result_of):
    oversized_code = "42" + "9" * 5000
    ledger = [
        *(
            make_ledger_line("1", "4", "10"),
            make_ledger_line("1", "41", "6"),
            make_ledger_line("1.0", "4201 ", "3"),
        ),
        *(
            make_ledger_line("1", "410101", "3"),
            make_ledger_line("1", "410101", "3"),
            make_ledger_line("1", None, "1"),
        ),
        *(
            make_ledger_line("1", "42", None, delivery_id=2),
            make_ledger_line("1", oversized_code, "2", delivery_id=2),
        ),
        make_ledger_line("2", "41", "1"),
    ]
    assert result_of(accounting.parent_account_check, ledger=ledger) == [
        (1, "1", "4", 10, 9, 2),
        (2, "1", "42", 0, 2, 1),
    ]


def test_child_accounts_roll_up_across_missing_levels(result_of):
    ledger = [
        # Account 4 reconciles only with the children of the missing 42, and 3 only without 320101.
        *(
            make_ledger_line("1", "4", "10"),
            make_ledger_line("1", "41", "6"),
            make_ledger_line("1", "4101", "6"),
        ),
        *(
            make_ledger_line("1", "4201", "3"),
            make_ledger_line("1", "4202", "1"),
            make_ledger_line("1", "420201", "1"),
        ),
        *(
            make_ledger_line("1", "3", "5"),
            make_ledger_line("1", "31", "5"),
            make_ledger_line("1", "320101", "2"),
        ),
        *(
            make_ledger_line("1", "2", "1"),
            make_ledger_line("1", "21", "1"),
            make_ledger_line("1", "210101", "4"),
        ),
        *(
            make_ledger_line("1", "1101", "8"),
            make_ledger_line("1", "110101", "7"),
            make_ledger_line("2", "1", "9"),
        ),
    ]
    assert result_of(accounting.parent_account_check, ledger=ledger) == [
        (1, "1", "1101", 8, 7, 1),
        (1, "1", "21", 1, 4, 1),
        (1, "1", "3", 5, 7, 2),
    ]


def test_parent_account_check_with_nulls_and_duplicates(result_of):
    ledger = [
        *(
            make_ledger_line("1", "4", "1", delivery_id=None),
            make_ledger_line("1", "41", "2", delivery_id=None),
        ),
        *(
            make_ledger_line(None, "4", "1"),
            make_ledger_line(None, "41", "2"),
            make_ledger_line("1", " ", "1"),
            make_ledger_line("1", None, "1"),
        ),
        *(
            make_ledger_line("1", "3", None),
            make_ledger_line("1", "31", "x"),
            make_ledger_line("1", "2", "1"),
            make_ledger_line("1", "21", None),
        ),
        *[make_ledger_line("1", "4", "1"), make_ledger_line("1", "41", "2")] * 2,
    ]
    assert result_of(accounting.parent_account_check, ledger=ledger) == [
        (1, "1", "2", 1, 0, 1),
        (1, "1", "4", 2, 4, 1),
    ]


def test_balance_continuity_check(result_of):
    ledger = [
        make_ledger_line("1", "41", "8", year=2023, quarter=4),
        *(
            make_ledger_line("1", "41", "5", opening_amount="0"),
            make_ledger_line("1", "42", "4"),
            make_ledger_line("1", "43", "4"),
        ),
        make_ledger_line("1", "41", "9", quarter=2, opening_amount="1"),
        make_ledger_line("1", "41", "9", quarter=2, opening_amount="5", landed_at=LATE),
        make_ledger_line(
            "1", "42", "9", quarter=2, opening_amount=None, landed_at=LATE
        ),
        make_ledger_line("1", "43", "9", quarter=3, opening_amount="1"),
    ]
    result = result_of(accounting.balance_continuity_check, ledger=ledger)
    assert result == [("1", 2024, 2, "42", 0, 4)]


def test_restatement_differences(result_of):
    ledger = [
        *(
            make_ledger_line("1", "41", "1"),
            make_ledger_line("1", "41", "1"),
            make_ledger_line("1", "42", "5"),
            make_ledger_line("1", "43", None),
        ),
        make_ledger_line("1", "45", "7", landed_at=utc("2024-08-01")),
        *(
            make_ledger_line("1", code, "2", landed_at=LATE)
            for code in ("41", "42", "44", "")
        ),
        make_ledger_line("2", "41", "1"),
    ]
    assert result_of(accounting.restatement_differences, ledger=ledger) == [
        ("1", 2024, 1, "42", "changed", 5, 2),
        ("1", 2024, 1, "43", "removed", 0, None),
        ("1", 2024, 1, "44", "added", None, 2),
    ]


def test_claims_ratio(result_of):
    ledger = [make_ledger_line("1", "41", "3"), make_ledger_line("1", " 31", "4")]
    ledger += [make_ledger_line("1", "411", "9"), make_ledger_line("2", "41", "5")]
    registry = [insurer("1.0", modality="FIRST"), insurer("1", modality="SECOND")]
    assert result_of(accounting.claims_ratio, ledger=ledger, registry=registry) == [
        ("Desconhecida", 2024, 1, 5, 0, None),
        ("FIRST", 2024, 1, 3, 4, 0.75),
    ]


def test_filing_timeliness(result_of):
    ledger = [
        make_ledger_line("1", "4", "1"),
        make_ledger_line("01", "4", "1", landed_at=LATE),
    ]
    ledger += [make_ledger_line("1", "4", "1", quarter=2, landed_at=utc("2024-10-01"))]
    assert result_of(accounting.filing_timeliness, ledger=ledger) == [
        ("1", 2, 1, 1, 62.0, 93)
    ]


def test_quarter_revision_history(result_of):
    ledger = [
        *(
            make_ledger_line("1", "4", "5"),
            make_ledger_line("1", "4", "5"),
            make_ledger_line("2", "4", "99"),
        ),
        make_ledger_line("2", "4", "30", landed_at=utc("2024-05-01 23:59:59")),
        make_ledger_line("x", "4", "1", landed_at=utc("2024-05-02")),
        make_ledger_line("3", "4", None, landed_at=utc("2024-05-03")),
        make_ledger_line("2", "3", "70", "Receita", landed_at=LATE),
        make_ledger_line("1", "3", "70", "Receita", quarter=2, landed_at=LATE),
    ]
    assert result_of(accounting.quarter_revision_history, ledger=ledger) == [
        (2024, 1, date(2024, 5, 1), 2, 1, 3, 40, 4.0),
        (2024, 1, date(2024, 5, 3), 3, 1, 4, 40, 4.0),
        (2024, 1, date(2024, 12, 1), 3, 1, 3, 10, 1.0),
        (2024, 2, date(2024, 12, 1), 1, 0, 0, 0, None),
    ]


def test_current_ledger(result_of):
    ledger = [make_ledger_line("1", "9", "9")]
    ledger += [
        make_ledger_line("1", "4", amount, None, landed_at=LATE)
        for amount in ("1", "1", "1,0")
    ]
    assert result_of(derived.current_ledger, ledger=ledger) == [
        (2, "1", 2024, 1, "4", None, None, 1, 2),
        (4, "1", 2024, 1, "4", None, None, 1, 1),
    ]
