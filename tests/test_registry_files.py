"""Test registry file processing against a plain Python reference reader."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import groupby

import pytest

from quarterbook.errors import MissingInputError
from quarterbook.plans.ingest.file_reports import registry_file_report
from quarterbook.plans.ingest.landing import load_registry_files
from quarterbook.plans.reports.market import state_totals_as_of
from quarterbook.plans.warehouse.derived import registry_changes, registry_history
from quarterbook.streaming.files import stream_registry_upsert
from tests import brute_force
from tests.brute_force import ATTRIBUTES
from tests.helpers import (
    add_rows,
    assert_same_rows,
    write_files,
    table_rows,
    collect_tuples,
)
from tests.sample_files import REGISTRY, edge_case_registry_files


@pytest.fixture(scope="module", params=["sample", "odd"])
def files(request, test_data):
    if request.param == "odd":
        return edge_case_registry_files()
    return table_rows(test_data / "sf0.01", "registry_files")


@pytest.fixture
def data_dir(spark, files, tmp_path):
    return add_rows(tmp_path, "registry_files", files)


def expected_rejections(files):
    parsed_files = map(brute_force.open_registry_file, files)
    return sorted(
        (file["file_name"], file["status"])
        for file in parsed_files
        if file["status"] != "ok"
    )


def test_loads_rows_and_reports_rejected_files(spark, files, tmp_path):
    content_by_path = {
        f"{file['snapshot_date']}/{file['file_name']}": file["content"]
        for file in files
    }
    df = load_registry_files(
        spark, write_files(tmp_path / "in", content_by_path), str(tmp_path)
    )
    assert_same_rows(df, brute_force.registry_rows(files))
    rejected = table_rows(tmp_path, "rejected_registry_files")
    assert sorted(
        (file["file_name"], file["status"]) for file in rejected
    ) == expected_rejections(files)
    assert all(file["message"] for file in rejected)


def test_file_report(spark, files, data_dir):
    expected = []
    for file in map(brute_force.open_registry_file, files):
        target_columns = file.get("targets")
        expected.append(
            {
                "file_name": file["file_name"],
                "status": file["status"],
                "encoding": file.get("encoding"),
                "records": target_columns and len(file["records"]),
                "missing_columns": target_columns
                and [name for name in ATTRIBUTES if name not in target_columns],
            }
        )
    assert_same_rows(registry_file_report(spark, data_dir), expected)


def test_history(spark, files, data_dir):
    snapshots = brute_force.snapshots(files)
    next_snapshot_date = dict(zip(snapshots, [*list(snapshots)[1:], None]))
    expected = []
    for key in set().union(*snapshots.values()):
        attributes_by_date = {
            day: {name: rows[key][0][name] for name in ATTRIBUTES}
            for day, rows in snapshots.items()
            if key in rows
        }
        for attributes, dates in groupby(snapshots, attributes_by_date.get):
            dates = list(dates)
            version = {
                "registry_id": key,
                "valid_from": dates[0],
                "valid_to": next_snapshot_date[dates[-1]],
            }
            expected += [version | attributes] if attributes else []
    assert_same_rows(registry_history(spark, data_dir), expected)


def test_changes(spark, files, data_dir):
    snapshots = brute_force.snapshots(files)
    events, last_known, previous_keys = [], {}, set()
    for day, rows in snapshots.items():
        events += [(key, day, "left", []) for key in previous_keys - set(rows)]
        for key, (row, *_) in rows.items():
            changed_columns = [
                name
                for name in ATTRIBUTES
                if last_known.get(key, row)[name] != row[name]
            ]
            if key not in previous_keys:
                events.append(
                    (
                        key,
                        day,
                        "returned" if key in last_known else "joined",
                        changed_columns,
                    )
                )
            elif changed_columns:
                events.append((key, day, "changed", changed_columns))
            last_known[key] = row
        previous_keys = set(rows)
    expected = sorted(event for event in events if event[1] > min(snapshots))
    assert collect_tuples(registry_changes(spark, data_dir)) == expected


def test_totals_use_point_in_time_state(spark, files, data_dir, tmp_path, test_data):
    expenses = table_rows(test_data / "sf0.01", "expenses") + [
        {
            "id": -key * year * 4 - quarter,
            "registry_id": str(key),
            "year": year,
            "quarter": quarter,
        }
        | {"amount": Decimal(key) if quarter > 1 else None}
        for key in range(1001, 1008)
        for year in (2023, 2024)
        for quarter in (1, 2, 3, 4)
    ]
    add_rows(tmp_path, "expenses", expenses)
    snapshots = brute_force.snapshots(files)

    def get_state_at_quarter_end(line):
        states = [
            rows[line["registry_id"]][0]["state"]
            for day, rows in snapshots.items()
            if (day.year, day.month) <= (line["year"], line["quarter"] * 3)
            and line["registry_id"] in rows
        ]
        return states and states[-1] or "IND"

    expenses_with_state = [
        line | {"state": get_state_at_quarter_end(line)} for line in expenses
    ]
    expected = [
        group | brute_force.lines_and_total(rows)
        for group, rows in brute_force.group_rows(
            expenses_with_state, "year", "quarter", "state"
        )
    ]
    assert_same_rows(state_totals_as_of(spark, data_dir), expected)


def test_streamed_dimension_ignores_arrival_order(spark, files, tmp_path):
    newest_first = sorted(files, key=lambda file: file["file_name"], reverse=True)
    for batch in (newest_first[:1], newest_first[1::2], newest_first[2::2]):
        data_dir = add_rows(tmp_path / "in", "registry_files", batch)
        dimension = stream_registry_upsert(spark, data_dir, str(tmp_path))
    expected = {}
    for day, rows in brute_force.snapshots(files).items():
        for key, (row, *_) in rows.items():
            entry = expected.setdefault(key, {"registry_id": key, "first_seen": day})
            entry |= brute_force.with_defaults(row) | {"last_seen": day}
    assert_same_rows(dimension, list(expected.values()))
    rejected = table_rows(tmp_path, "rejected_downloads")
    assert sorted(
        (file["file_name"], file["status"]) for file in rejected
    ) == expected_rejections(files)


def test_directory_and_table_sources_produce_same_dimension(spark, tmp_path):
    files = edge_case_registry_files()
    data_dir = add_rows(tmp_path, "registry_files", files)
    content_by_path = {
        f"{file['snapshot_date']}/{file['file_name']}": file["content"]
        for file in files
    }
    input_dir = write_files(tmp_path / "in", content_by_path)
    dimension = stream_registry_upsert(
        spark, data_dir, registry_dir=input_dir, files_per_batch=9
    )
    assert collect_tuples(dimension) == collect_tuples(
        stream_registry_upsert(spark, data_dir)
    )


@pytest.mark.parametrize(
    ("encoding", "names"),
    [
        (None, [("latin.csv", "ALFA SAÚDE"), ("utf.csv", "ALFA SAÚDE")]),
        ("utf-8", [("utf.csv", "ALFA SAÚDE")]),
        # The second name is intentionally garbled: UTF-8 decoded as Latin-1.
        ("latin-1", [("latin.csv", "ALFA SAÚDE"), ("utf.csv", "ALFA SAÃ\x9aDE")]),
    ],
)
def test_explicit_encoding_overrides_detection(spark, tmp_path, encoding, names):
    content_by_path = {
        "utf.csv": REGISTRY.encode(),
        "latin.csv": REGISTRY.encode("latin-1"),
    }
    input_dir = write_files(tmp_path, content_by_path)
    df = load_registry_files(spark, input_dir, encoding=encoding).filter("row_no = 1")
    assert collect_tuples(df, "file_name", "legal_name") == names


def test_unknown_encoding_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no encoding"):
        load_registry_files(
            spark, write_files(tmp_path, {"a.csv": b""}), encoding="latin-99"
        )


def test_snapshot_date_falls_back_to_file_modification_date(spark, tmp_path):
    input_dir = write_files(
        tmp_path, dict.fromkeys(["a.csv", "2020-02-29/a.csv"], REGISTRY.encode())
    )
    modified_date = datetime.fromtimestamp(
        (tmp_path / "a.csv").stat().st_mtime, UTC
    ).date()
    df = load_registry_files(spark, input_dir).filter("row_no = 1")
    assert collect_tuples(df, "snapshot_date") == [
        (date(2020, 2, 29),),
        (modified_date,),
    ]


def test_load_raises_when_no_file_is_valid(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_registry_files(
            spark, write_files(tmp_path, {"a.csv": b"cnpj\n1\n", "b.zip": b""})
        )
