"""Helpers that build small synthetic tables for tests with hand-calculated results."""

from decimal import Decimal
from pathlib import Path

from tests.helpers import add_rows, utc

EARLY, LATE = utc("2024-05-01"), utc("2024-12-01")


def make_ledger_line(key, account, amount, description="Despesa", **overrides) -> dict:
    """Build a raw ledger line, defaulting to a 2024 Q1 expense that landed on time."""
    defaults = {"delivery_id": 1, "landed_at": EARLY, "year": 2024, "quarter": 1}
    fields = {
        "registry_id": key,
        "account": account,
        "amount": amount,
        "description": description,
    }
    return defaults | fields | overrides


def insurer(key, name="A", state="SP", modality="M", cnpj=None) -> tuple:
    """Build an insurer dimension row. Prepending a row number makes it a registry row."""
    return key, cnpj, name, modality, state


def write_tables(
    data_dir: Path, ledger=(), registry=(), insurers=(), expenses=(), requests=()
) -> str:
    """Write the input tables, with row IDs from 1. Expenses are (key, year, quarter, amount)."""
    expense_rows = [
        (*row[:3], None if row[3] is None else Decimal(row[3])) for row in expenses
    ]
    add_rows(
        data_dir,
        "ledger_lines",
        [row | {"line_id": n} for n, row in enumerate(ledger, 1)],
    )
    add_rows(
        data_dir, "insurer_registry", [(n, *row) for n, row in enumerate(registry, 1)]
    )
    add_rows(data_dir, "insurers", list(insurers))
    add_rows(data_dir, "expenses", [(n, *row) for n, row in enumerate(expense_rows, 1)])
    request_log = [{"request_id": n} | row for n, row in enumerate(requests, 1)]
    return add_rows(data_dir, "api_requests", request_log)
