"""Reference implementations of the jobs in plain DuckDB SQL, used to cross-check results in tests.

Each statement lives in the ``sql`` folder of the package that computes the same result, and is
written for clarity rather than scale. A ``-- uses: a, b`` header on the first line makes the named
statements available to it as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies, so it needs only the five input tables."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        header = re.match(r"-- uses: (.*)", statement)
        for name in header[1].split(", ") if header else []:
            if name not in dependencies:
                body = _SQL_FILES[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
