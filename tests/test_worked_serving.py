"""Test batch API responses and exports against hand-calculated results on synthetic data."""

import json
from functools import partial

from quarterbook.plans.serving import exports, requests
from tests.worked import insurer

INSURERS = [
    insurer("734", "Alfa Saúde", cnpj="11.222.333/0001-81"),
    insurer("734002", "ALFA\nSAÚDE", cnpj="55"),
    insurer("7340021", "", cnpj=None),
    insurer("8", "a\\b", cnpj="55"),
]


def make_requests(route, *references):
    return [{"route": route, "insurer_ref": reference} for reference in references]


def make_search_request(term, page=None, page_size=None):
    return {
        "route": "search",
        "search_term": term,
        "page": page,
        "page_size": page_size,
    }


def test_answer_searches(result_of):
    cases = [
        (make_search_request(None), (True, 4, 1, ["734", "734002", "7340021", "8"])),
        (make_search_request("%%", "2", "3"), (True, 4, 2, ["8"])),
        (make_search_request("_%", "2", "1"), (True, 3, 3, ["734002"])),
        (make_search_request("%__%__"), (True, 2, 1, ["734", "734002"])),
        (make_search_request("ALFA_s"), (True, 2, 1, ["734", "734002"])),
        (make_search_request("%alfa%_%s%", "002", "1"), (True, 2, 2, ["734002"])),
        (make_search_request("_%alfa"), (True, 0, 0, [])),
        (make_search_request("saúde"), (True, 1, 1, ["734"])),
        (make_search_request("\\", "999999999"), (True, 1, 1, [])),
        (make_search_request("b%55"), (True, 0, 0, [])),
        (make_search_request("a", "0"), (False, None, None, None)),
        (make_search_request("a", "1", " 5"), (False, None, None, None)),
    ]
    request_log = [request for request, _ in cases]
    request_log += [request_log[0] | {"request_id": 1}, *make_requests("lookup", "8")]
    result = result_of(
        requests.answer_searches, insurers=INSURERS, requests=request_log
    )
    assert [row[1:] for row in result] == [response for _, response in cases]


def test_export_search_pages(result_of, tmp_path):
    job = partial(exports.export_search_pages, output_dir=str(tmp_path), page_size=3)
    request_log = [
        make_search_request(term, "junk")
        for term in (None, "", "alfa", "ALFA", "nobody")
    ]
    assert result_of(job, insurers=INSURERS, requests=request_log) == [
        ("", 1, 4, 2, INSURERS[:3]),
        ("", 2, 4, 2, INSURERS[3:]),
        ("ALFA", 1, 2, 1, INSURERS[:2]),
        ("alfa", 1, 2, 1, INSURERS[:2]),
        ("nobody", 1, 0, 0, []),
    ]
    part_files = (tmp_path / "search_pages").glob("*.json")
    documents = [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(len(document["insurers"]) for document in documents) == [
        0,
        1,
        2,
        2,
        3,
    ]


def test_answer_lookups(result_of):
    request_log = make_requests(
        "lookup", "734.002", "5-5", "11222333000181", " 8", None
    )
    result = result_of(requests.answer_lookups, insurers=INSURERS, requests=request_log)
    assert [row[1:3] for row in result] == [(True, "734002")] * 2 + [(False, None)] * 3


def test_recoverable_lookups(result_of):
    expected = [
        (" 734.002", "registry_id", "734002"),
        ("0734.002", "registry_id", "734002"),
        (" 7.340.021", "registry_id", "7340021"),
        ("734.0", "registry_id", "734"),
        ("11222333000181", "cnpj", "734"),
    ]
    found_or_unknown = ["734.002", "734.999", "734x", "", None]
    request_log = make_requests(
        "lookup", *(row[0] for row in expected), *found_or_unknown
    )
    result = result_of(
        requests.recoverable_lookups, insurers=INSURERS, requests=request_log
    )
    assert [row[1:] for row in result] == expected


def test_answer_histories(result_of):
    expenses = [
        ("8", 2023, 4, 1),
        ("8", 2024, 1, None),
        ("8", 2024, 1, 3),
        ("9", 2024, 1, 4),
    ]
    request_log = make_requests("history", "8", "8", "9.0", None) + make_requests(
        "lookup", "9"
    )
    assert result_of(
        requests.answer_histories, expenses=expenses, requests=request_log
    ) == [
        ("8", 1, 2, 2024, 1, None),
        ("8", 2, 3, 2024, 1, 3),
        ("8", 3, 1, 2023, 4, 1),
    ]


def test_export_insurer_profiles(result_of):
    expenses = [
        ("8", 2023, 4, 1),
        ("8", 2023, 4, 1),
        ("8", 2024, 1, None),
        ("9", 2024, 1, 4),
    ]
    assert result_of(
        exports.export_insurer_profiles, insurers=INSURERS[2:], expenses=expenses
    ) == [
        (*INSURERS[2], []),
        (*INSURERS[3], [(2024, 1, 1, None), (2023, 4, 2, 2)]),
    ]
