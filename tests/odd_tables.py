"""Small tables dense with edge cases. All names, ids and amounts are synthetic test data.

Keys, quarters and amounts have low cardinality, so ties, duplicates and gaps are common.
"""

import random
from decimal import Decimal
from pathlib import Path

from tests.helpers import add_rows, utc

KEYS = ["0", "7", "10", "70", "99", "100", "1000", "1001", "-7", "9223372036854775807"]
KEY_VARIANTS = [
    "7.0",
    "007",
    " 7 ",
    "7.9",
    "+7",
    "0.7e1",
    "1e3",
    "-7.9",
    "\t10\n",
    "-0.5",
    "99.",
]
INVALID_KEYS = [
    None,
    "",
    "s/reg",
    "7d",
    "NaN",
    "inf",
    "7,0",
    "9223372036854775808",
    "٧",
    "1e30",
    ".",
]
AMOUNTS = [
    *[
        "10,00",
        "10,00",
        "20,00",
        "1.234,56",
        "-10,5",
        "0,00",
        "1234.56",
        " 7,10 ",
        "12",
        "1,5E+03",
    ],
    *[
        "0,005",
        "-0,005",
        "2,500",
        ",5",
        "5,",
        "9.999.999.999.999,99",
        "9999999999999,995",
    ],
    *[None, "", "  ", "\t", "R$ 9,10", "(9,10)", "7,7,7", "-", "NaN", "٥,٠٠", "1e400"],
]
ACCOUNTS = [
    "4",
    "41",
    "41 ",
    "4101",
    "410101",
    "4102",
    "46",
    "4601",
    "3",
    "31",
    " 31",
    "",
    None,
]
DESCRIPTIONS = [
    *[
        "EVENTOS",
        "Eventos",
        "Sinistros e eventos",
        "despesas; gerais",
        'a "DESPESA"\nlonga',
    ],
    *["Receitas", "EVENT O", "", None],
]
NAMES = [
    *["ALFA SAÚDE LTDA", "Alfa Saúde Ltda", " alfa saúde ltda ", "ALFA SAUDE LTDA."],
    *[
        "ALFA SAÚDE LTDA",
        "SA\nDE\r\nLTDA",
        "SA😀DE LTDA",
        "100% SUL_NORTE\\LESTE",
        "NA",
        "AB",
    ],
    *[
        'BETA; "VIDA"',
        "DESCONHECIDO",
        "",
        "  ",
        "X" * 256,
        "X" * 255,
        "ALFA SAUDE SA",
        '\0"\r',
    ],
]
TAX_IDS = [
    *[
        "11222333000181",
        "11.222.333/0001-81",
        "11222333000171",
        "11222333000182",
        "01234567000195",
    ],
    *[
        "00000000000000",
        "11111111111111",
        "1234567000195",
        "12345678000195.0",
        "1001",
        "9" * 21,
    ],
    *["isento", "١١٢٢٢٣٣٣٠٠٠١٨١", "", None],
]
TERMS = [
    *[
        None,
        "",
        "%",
        "_",
        "___",
        "%_%",
        "a",
        "AL",
        "alfa",
        "saúde",
        "SAÚDE",
        "sa_de%ltda",
        "a%a%a",
    ],
    *["\\", "e\\l", "100%", ".", "(", "[a", " ", "x" * 256, "11222333", "0001-81"],
    *["ltda%1122", "zz"],
]
VALID_PAGING = [None, None, "1", "2", "3", "02"]
PAGING = [
    *VALID_PAGING * 2,
    "999999999",
    "1000000000",
    "0",
    "-1",
    "",
    "um",
    " 1",
    "1\n",
]
PERIODS = [(2023, 2), (2023, 3), (2023, 4), (2024, 1), (2024, 2), (2024, 3), (2025, 1)]
LANDING_TIMES = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-10-01 01:00:00"]
STATES = ["SP", "SP", "RJ", "sp", "IND", ""]
MODALITIES = ["Cooperativa", "Cooperativa", "Seguradora", "Desconhecida"]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write the ledger, registry, insurer dimension, expense fact and request log tables."""
    rng = random.Random(seed)
    pick = rng.choice
    rare_keys = [str(number) for number in range(200, 240)]
    raw_keys = KEYS * 3 + KEY_VARIANTS + INVALID_KEYS + rare_keys[:10]

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-50, 10**12), count)

    def make_line(line_id: int) -> tuple:
        metadata = (
            rng.randrange(3),
            utc(pick(LANDING_TIMES)),
            *pick(PERIODS),
            pick(raw_keys),
        )
        raw_fields = (pick(ACCOUNTS), pick(DESCRIPTIONS), pick(AMOUNTS), pick(AMOUNTS))
        return (line_id, *metadata, *raw_fields)

    lines = [make_line(line_id) for line_id in sample_ids(1500)]
    add_rows(data_dir, "ledger_lines", lines)
    add_rows(
        data_dir, "ledger_lines", [(row[0] + 10**13, *row[1:]) for row in lines[:200]]
    )

    def make_attributes(*nulls: None) -> tuple:
        random_name = f"SEGURO {rng.randrange(10**6)}"
        name = pick([*NAMES, *nulls, *[random_name] * 20])
        cnpj = pick(TAX_IDS + [None] * 10)
        return (cnpj, name, pick([*MODALITIES, *nulls]), pick([*STATES, *nulls]))

    registry_keys = KEYS[2:] + KEY_VARIANTS + INVALID_KEYS + rare_keys[5:]
    registry = [
        (row_no, pick(registry_keys), *make_attributes(None, None))
        for row_no in sample_ids(80)
    ]
    add_rows(data_dir, "insurer_registry", registry)
    insurer_keys = [*KEYS[1:], *rare_keys, "5", "1" * 21]
    add_rows(data_dir, "insurers", [(key, *make_attributes()) for key in insurer_keys])

    amounts = [
        None,
        None,
        *map(Decimal, ["0", "-30.00", "10.00", "10.00", "12.35", "9999999.99"]),
    ]
    expense_keys = KEYS * 4 + rare_keys + ["2" * 21]
    expenses = [
        (id_, pick(expense_keys), *pick(PERIODS), pick(amounts))
        for id_ in sample_ids(900)
    ]
    add_rows(data_dir, "expenses", expenses)

    def make_request(request_id: int) -> tuple:
        route = pick(["search"] * 6 + ["lookup", "lookup", "history", "statistics"])
        params = (pick(TERMS), pick(PAGING), pick(PAGING))
        return (
            request_id,
            utc(pick(LANDING_TIMES)),
            route,
            *params,
            pick(KEYS + KEY_VARIANTS + TAX_IDS),
        )

    requests = [make_request(request_id) for request_id in sample_ids(500)]
    return add_rows(data_dir, "api_requests", requests + requests[:50])
