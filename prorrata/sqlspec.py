"""Reference SQL queries, stored alongside the jobs, that define each job's expected output.

They are written for DuckDB and favor clarity over speed; the tests compare job output against
them. A query declares its dependencies in a comment: ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_sql(name: str) -> str:
    """Build one query over the stored tables, with the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = statement_files()[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for dependency_names in USES_PATTERN.findall(sql):
        for dependency in dependency_names.split(", "):
            dependencies.update(_load_with_dependencies(dependency))
    return {**dependencies, name: sql}
