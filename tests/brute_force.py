"""Slow, pure Python reference implementations of the file jobs, sharing no code with the library."""

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from html.parser import HTMLParser

ATTRIBUTES = ("cnpj", "legal_name", "modality", "state")
DEFAULTS = {"legal_name": "DESCONHECIDO", "modality": "Desconhecida", "state": "IND"}
KEYWORDS = ("evento", "sinistro", "despesa")
ALIASES = {
    "registry_id": "reg_ans registro_ans cd_operadora",
    "account": "cd_conta_contabil cd_conta conta",
    "description": "ds_conta nm_conta_contabil",
    "opening_amount": "vl_saldo_inicial",
    "amount": "vl_saldo_final saldo_final valor vl_saldo",
}


def number(text):
    stripped = (text or "").strip(" \t\n\r\f\v")
    match = re.fullmatch(
        r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?", stripped
    )
    # Decimal has a limited exponent range. Clamping to +/-1000 does not affect the results.
    return match and Decimal(f"{match[1]}e{max(-1000, min(int(match[2] or 0), 1000))}")


def parse_key(text):
    value = number(text)
    return (
        str(int(value)) if value is not None and -(2**63) - 1 < value < 2**63 else None
    )


def amount(text):
    value = number((text or "").replace(".", "").replace(",", "."))
    if value is None or not -(10**14) < value < 10**14:
        return None
    with localcontext(prec=100):
        rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**13 else None


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return [(dict(zip(columns, key)), members) for key, members in groups.items()]


def lines_and_total(rows):
    amounts = [row["amount"] for row in rows if row["amount"] is not None]
    return {"lines": len(rows), "total": sum(amounts) if amounts else None}


def with_defaults(row):
    return {
        name: DEFAULTS.get(name) if row.get(name) is None else row[name]
        for name in ATTRIBUTES
    }


def _parse_records(text):
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if record
    ]


def _field_value(record, targets, column):
    index = targets.index(column) if column in targets else len(record)
    value = record[index] if index < len(record) else ""
    return None if value in ("", "NA", "N/A", "NULL", "NaN") else value


def ledger_target(header):
    if "desc" in header:
        return "description"
    return next(
        (name for name, aliases in ALIASES.items() if header in aliases.split()), None
    )


def open_archive(file):
    """Return the file with its status and, if valid, its period, member, header and records."""
    year, quarter, *_ = [*file["file_name"].split("_"), ""]
    quarter = quarter.replace("T", "").replace("Q", "")
    if not re.fullmatch("[0-9]{4}", year) or quarter not in ("1", "2", "3", "4"):
        return file | {"status": "bad_name"}
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        names = [
            name for name in archive.namelist() if name[-4:].lower() in (".csv", ".txt")
        ]
        names = [name for name in names if "__MACOSX" not in name]
        if not names:
            return file | {"status": "no_member"}
        data = archive.read(names[0])
        header, *records = _parse_records(data.decode("latin-1"))
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return file | {"status": "error"}
    return file | {
        "status": "ok",
        "year": int(year),
        "quarter": int(quarter),
        "member": names[0],
        "data": data,
        "header": [name.strip().lower() for name in header],
        "records": records,
    }


def open_archives(files):
    return [open_archive(file) for file in files if file["file_name"].endswith(".zip")]


def archive_lines(files):
    lines = []
    for archive in open_archives(files):
        targets = [ledger_target(name) for name in archive.get("header", [])]
        for row_no, record in enumerate(archive.get("records", []), start=1):
            if len(record) <= len(targets):
                lines.append(
                    {name: archive[name] for name in ("file_name", "year", "quarter")}
                    | {name: _field_value(record, targets, name) for name in ALIASES}
                    | {"row_no": row_no, "has_description": "description" in targets}
                )
    return lines


def consolidated(files):
    return [
        {
            name: line[name]
            for name in ("file_name", "row_no", "registry_id", "year", "quarter")
        }
        | {"amount": amount(line["amount"])}
        for line in archive_lines(files)
        if not line["has_description"]
        or any(keyword in (line["description"] or "").lower() for keyword in KEYWORDS)
    ]


def _registry_target(name):
    matches = {
        "registry_id": name == "registro_operadora"
        or "cd_operadora" in name
        or {"registro", "ans"}
        == {word for word in ("registro", "ans", "data") if word in name},
        "cnpj": "cnpj" in name,
        "legal_name": "razao" in name,
        "trade_name": "fantasia" in name,
        "state": name == "uf",
        "modality": "modalidade" in name,
    }
    return next((target for target, is_match in matches.items() if is_match), None)


def open_registry_file(file):
    """Return the file with its status and, if valid, its encoding, target columns and records."""
    data = file["content"]
    try:
        if file["file_name"].endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(data))
            data = archive.read(
                next(name for name in archive.namelist() if name[-4:] == ".csv")
            )
        is_utf8 = data.decode("utf-8", "ignore").encode() == data
        header, *records = _parse_records(
            data.decode("utf-8-sig" if is_utf8 else "latin-1")
        )
    except (zipfile.BadZipFile, zlib.error, ValueError, StopIteration):
        return file | {"status": "unreadable"}
    targets = [_registry_target(name.strip().lower()) for name in header]
    if "legal_name" not in targets and "trade_name" in targets:
        targets[targets.index("trade_name")] = "legal_name"
    if any(len(record) > len(header) for record in records):
        return file | {"status": "bad_record"}
    if "registry_id" not in targets:
        return file | {"status": "no_key"}
    encoding = "UTF-8" if is_utf8 else "Latin-1"
    return file | {
        "status": "ok",
        "encoding": encoding,
        "targets": targets,
        "records": records,
    }


def registry_rows(files):
    """Return the rows of all valid files, ordered by file name and row number."""
    return [
        {
            "file_name": file["file_name"],
            "row_no": row_no,
            "snapshot_date": file["snapshot_date"],
        }
        | {
            name: _field_value(record, file["targets"], name)
            for name in ("registry_id", *ATTRIBUTES)
        }
        for file in sorted(
            map(open_registry_file, files), key=lambda file: file["file_name"]
        )
        for row_no, record in enumerate(file.get("records", []), start=1)
    ]


def snapshots(files):
    """Group registry rows by snapshot date (oldest first), then by key."""
    rows_by_date = defaultdict(lambda: defaultdict(list))
    for row in registry_rows(files):
        rows_by_date[row["snapshot_date"]][parse_key(row["registry_id"])].append(row)
    return {
        date: {id_: rows for id_, rows in rows_by_date[date].items() if id_ is not None}
        for date in sorted(rows_by_date)
    }


def published_totals(archives, registry_files):
    registry = list(snapshots(registry_files).values())[-1]
    fact_rows = [
        line | {"registry_id": id_}
        for line in consolidated(archives)
        if (id_ := parse_key(line["registry_id"])) is not None
        for _ in registry.get(id_, [{}])
    ]
    return [
        group
        | with_defaults(registry.get(group["registry_id"], [{}])[0])
        | lines_and_total(rows)
        for group, rows in group_rows(fact_rows, "registry_id", "year", "quarter")
    ]


def consolidated_by_quarter(archives):
    return [
        group
        | lines_and_total(rows)
        | {
            "files": len({row["file_name"] for row in rows}),
            "null_amounts": sum(row["amount"] is None for row in rows),
        }
        for group, rows in group_rows(consolidated(archives), "year", "quarter")
    ]


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.targets = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.targets += [value for name, value in attrs if name == "href"][:1]


def extract_links(html):
    parser = _AnchorParser()
    parser.feed(html or "")
    return [href for href in parser.targets if href not in (None, "", "../")]
