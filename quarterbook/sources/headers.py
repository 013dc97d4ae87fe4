"""Map the header variants of ledger and registry files to canonical column names."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quarterbook.errors import MissingInputError
from quarterbook.schemas import ATTRIBUTES, KEY, LINE_TEXT_COLUMNS

LEDGER_COLUMNS = (KEY, *LINE_TEXT_COLUMNS)
REGISTRY_COLUMNS = (KEY, *ATTRIBUTES)

# Header names used in published ledgers. Any header containing "desc" also maps to description.
LEDGER_ALIASES = {
    "registry_id": ("reg_ans", "registro_ans", "cd_operadora"),
    "account": ("cd_conta_contabil", "cd_conta", "conta"),
    "amount": ("vl_saldo_final", "saldo_final", "valor", "vl_saldo"),
    "opening_amount": ("vl_saldo_inicial",),
    "description": ("descricao", "ds_conta", "nm_conta_contabil"),
}

# Patterns for header names used in published registries. The first matching pattern wins.
REGISTRY_PATTERNS = {
    "registry_id": r"\Aregistro_operadora\Z|cd_operadora|\A(?=.*registro)(?=.*ans)(?!.*data)",
    "cnpj": r"cnpj",
    "legal_name": r"razao",
    "trade_name": r"fantasia",
    "state": r"\Auf\Z",
    "modality": r"modalidade",
}

HeaderRule = Callable[[Sequence[str]], list[str | None]]


def normalize_header_names(names: Sequence[str]) -> list[str]:
    """Trim and lowercase header names."""
    return [name.strip().lower() for name in names]


def ledger_targets(header: Sequence[str]) -> list[str | None]:
    """Map each normalized ledger header name to its target column, or ``None`` if unknown."""
    alias_to_target = {
        alias: target for target, aliases in LEDGER_ALIASES.items() for alias in aliases
    }
    return [
        "description" if "desc" in name else alias_to_target.get(name)
        for name in header
    ]


def registry_targets(header: Sequence[str]) -> list[str | None]:
    """Map each normalized registry header name to its target column, or ``None`` if unknown.

    The trade name is used as a fallback if there is no legal name column.
    """

    def match_target(name: str) -> str | None:
        for target, pattern in REGISTRY_PATTERNS.items():
            if re.search(pattern, name, re.DOTALL):
                return target
        return None

    targets = [match_target(name) for name in header]
    if "legal_name" in targets:
        return targets
    return ["legal_name" if target == "trade_name" else target for target in targets]


def _rename_columns(df: DataFrame, header_rule: HeaderRule) -> DataFrame:
    """Rename the leftmost matching column to each target, and normalize the remaining names."""
    names = normalize_header_names(df.columns)
    targets = header_rule(names)
    for target in set(targets) - {None}:
        names[targets.index(target)] = target
    return df.toDF(*names)


def normalize_headers(ledger: DataFrame) -> DataFrame:
    """Apply canonical column names to an externally loaded ledger."""
    return _rename_columns(ledger, ledger_targets)


def map_registry_headers(registry: DataFrame) -> DataFrame:
    """Map an externally loaded registry to its key and four attribute columns."""
    renamed = _rename_columns(registry, registry_targets)
    if KEY not in renamed.columns:
        raise MissingInputError(
            f"No registry number among the columns {registry.columns}"
        )
    missing_columns = set(REGISTRY_COLUMNS) - set(renamed.columns)
    null_columns = {name: lit(None).cast("string") for name in missing_columns}
    return renamed.withColumns(null_columns).select(*REGISTRY_COLUMNS)
