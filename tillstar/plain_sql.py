"""Reference implementations of the jobs in plain SQL for DuckDB.

Each query is stored in a ``.sql`` file next to its job. It is written for clarity rather than
scale, and the tests compare the Spark job's output against it. A ``-- uses: NAME [AS ALIAS], ...``
line makes other queries available to it as CTEs.
"""

import re
from pathlib import Path

_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _FILES


def load_plain_sql(name: str) -> str:
    """Return the named query with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _FILES[name].read_text(encoding="utf-8")
    statements = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            source, _, alias = dependency.partition(" AS ")
            statements |= _resolve_dependencies(source)
            if alias:
                statements[alias] = f"SELECT * FROM {source}"
    return statements | {name: sql}
