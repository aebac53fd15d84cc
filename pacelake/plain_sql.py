"""Reference implementations of the predefined queries in plain DuckDB SQL, used for parity tests.

The SQL files are in the `sql` directory of each query's package. A file can declare dependencies on others with
a `-- uses: first, second` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dependency in line.split(", ")
    ]
    return [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
