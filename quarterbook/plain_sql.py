"""DuckDB reference queries for validating job output on small datasets.

Each query is stored next to its job as ``<job>.sql``. Queries favor obvious correctness over
scalability, and can select from one another by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    queries = {}
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if source in _SQL_FILES:
            queries |= _resolve_dependencies(source)
    return queries | {name: sql}


def has_plain_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named query with its dependencies inlined as CTEs, so it reads only input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
