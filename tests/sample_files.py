"""Small input files, valid and deliberately corrupt. All names, ids and amounts are synthetic."""

import random
import zipfile
from datetime import date

from tests.helpers import utc, make_zip

LAST_QUARTER = """\
REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL
1001;41;EVENTOS CONHECIDOS;0,00;1.000,00
1002.0;41;Sinistros a liquidar;0,00;2.500,50
1001;31;RECEITAS;0,00;9.999,99
1003;46;Despesas médicas;0,00;300,00
1001;41;EVENTOS;0,00;5,00;extra
"""

FIRST_QUARTER = """\
 Valor ;CD_OPERADORA;DS_CONTA
4.000,00;001001;Despesas administrativas
500,00;1001;Eventos avisados
-200,00;1002;Recuperação de sinistros
700,00;9999;EVENTOS
abc;1003;DESPESAS
50,00;n/d;DESPESAS
1.200,00;1004;EVENTOS
80,00;1002
"""

REGISTRY = """\
REGISTRO_OPERADORA;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;UF;Data_Registro_ANS
1001;11222333000181;ALFA SAÚDE;Alfa;Cooperativa;SP;2001-01-01
1002;01234567000195;BETA VIDA;Beta;Seguradora;RJ;2002-01-01
1003;11222333000182;GAMA;Gama;;;2003-01-01
1004;12345678000195;ALFA SAÚDE;Alfa Sul;Cooperativa;RS;2004-01-01
1005;00000000000000;SEM MOVIMENTO;;Autogestão;MG;2005-01-01
"""

ARCHIVES = {
    "2024_4T_4T2024.zip": make_zip(
        {
            "__MACOSX/._a.csv": "x",
            "docs/": "",
            "4T2024.csv": LAST_QUARTER,
            "b.csv": FIRST_QUARTER,
        }
    ),
    "2025_1T_1T2025.zip": make_zip({"1T2025.TXT": FIRST_QUARTER}),
    "2025_2T_2T2025.zip": make_zip({"notes.pdf": "x"}),
    "2025_3T_3T2025.zip": b"<html>Service unavailable</html>",
}


def _random_ledger(seed: int) -> str:
    """Generate CSV text with varying field counts and embedded quotes, delimiters and newlines."""
    rng = random.Random(seed)
    fields = [
        *[
            "7",
            "1,00",
            "EVENTO",
            " despesa ",
            "",
            "NA",
            " NA",
            'tubo de 5" sinistro',
            "\\",
            "\x85",
        ],
        *['""', '"NULL"', '"a;b"', '"EVENTO\r\n\r\nx"', '"diz ""evento"";"', '"\n"'],
        *['""""', '"a"b'],
    ]
    records = [";".join(rng.choices(fields, k=rng.randint(0, 5))) for _ in range(300)]
    text = "".join(record + rng.choice(["\n", "\r\n", "\r"]) for record in records)
    return f'\n"Reg_Ans";"Descrição; longa";valor;VALOR\n{text}7;"EVENTO sem fim'


def edge_case_archives() -> list[dict]:
    uncompressed = make_zip({"a.csv": LAST_QUARTER}, zipfile.ZIP_STORED)
    files = ARCHIVES | {
        "2024_Q3_copy.zip": uncompressed,
        "2024_3T_copy [2] %20:x.zip": make_zip(
            {"b.txt": LAST_QUARTER}, zipfile.ZIP_BZIP2
        ),
        "2024_3T_antigos/nested.zip": make_zip({"a.csv": FIRST_QUARTER + "\n"}),
        "2024_2T_checksum.zip": uncompressed.replace(b"RECEITAS", b"DESPESAS"),
        "2024_2T_cut.zip": uncompressed[:-30],
        "2024_2T_headless.zip": uncompressed[40:],
        "2024_2T_tiny.zip": b"PK",
        "2024_2T_nothing.zip": b"",
        "2024_2T_blank.zip": make_zip({"a.csv": "\r\n\n"}),
        "2024_2T_header.zip": make_zip({"a.csv": "reg_ans;valor"}),
        "2024_2T_header_again.zip": make_zip({"a.csv": "reg_ans;valor"}),
        "2024_2T_wide.zip": make_zip({"a.csv": "valor\n1;2\n"}),
        "2024_2T_wide_again.zip": make_zip({"a.csv": "valor\n1;2\n"}),
        "2024_1T_unfiltered.zip": make_zip(
            {"a.csv": "reg_ans;vl_saldo;;\n1001;1,00\n;\n"}
        ),
        "2024_1T_no_amount.zip": make_zip(
            {"a.csv": "﻿reg_ans;descrição\n1;evento\n".encode()}
        ),
        "2024_1T_scrambled.zip": make_zip({"a.csv": _random_ledger(1)}),
        "2024_5T_fifth.zip": uncompressed,
        "24_1T_short_year.zip": uncompressed,
        "undated.zip": b"",
        "2024_1T_upper.ZIP": uncompressed,
        "2024_1T_partial.zip.tmp": uncompressed,
    }
    return [
        {
            "file_name": name,
            "landed_at": utc(f"2025-0{len(name) % 3 + 3}-01"),
            "content": content,
        }
        for name, content in files.items()
    ]


def edge_case_registry_files() -> list[dict]:
    updated_registry = REGISTRY.replace(";SP;", ";BA;")
    files_by_date = {
        date(2023, 12, 31): {
            "a latin.csv": REGISTRY.encode("latin-1"),
            "a repeat.csv": updated_registry.encode("utf-8-sig"),
            "a wide.csv": f"{REGISTRY}1;2;3;4;5;6;7;8".encode(),
            "a wide keyless.csv": b"uf\nSP;RJ\n",
        },
        date(2024, 1, 10): {"b junk keys.csv": b"cd_operadora\ns/reg\n"},
        date(2024, 2, 20): {
            "c packed.zip": make_zip(
                {"A.CSV": "x", "b.txt": "x", "c.csv": REGISTRY.encode()}
            ),
            "c sparse.csv": b'Data_Registro_ANS; Registro ANS ;NM_FANTASIA\nx;7.0;"A;""B"""\nx;8\n',
        },
        date(2024, 3, 31): {
            "d moved.csv": updated_registry.replace("1002;", "1006;").encode()
        },
        date(2024, 4, 1): {
            "e keyless.csv": b"data_registro_ans;cnpj\n1;2\n",
            "e empty.csv": b"",
            "e no member.zip": make_zip({"a.txt": REGISTRY}),
            "e cut.zip": make_zip({"a.csv": REGISTRY})[:60],
        },
        date(2024, 10, 1): {
            "f names.csv": "cd_operadora;fantasia;Razão;razao;uf\n1003;T;A;;NA\n".encode(),
            "f header.csv": b"registro_ans",
            "f rest.csv": updated_registry.encode(),
        },
    }
    return [
        {"file_name": name, "snapshot_date": snapshot_date, "content": content}
        for snapshot_date, files in files_by_date.items()
        for name, content in files.items()
    ]
