"""DuckDB reference queries that define each plan's expected results over the archive's tables.

The queries favour simplicity over scalability, so that tests compare two independent implementations.
``NAME.sql`` corresponds to the plan of the same name. A ``-- uses: a, b`` header on the first line includes other
queries, from this directory or ``shared/``, as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.+)\n")


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named SQL statement with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.match(sql)
    for dependency in uses_match.group(1).split(", ") if uses_match else []:
        _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql[uses_match.end() :] if uses_match else sql)
