"""Reference SQL definitions of the queries, for validating results locally with DuckDB.

Each package stores them in its ``sql`` folder, one file per result, written for clarity rather than
scale. A definition references the input tables by name and may depend on other definitions, which
it declares in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_definitions()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ] + [name]


def is_defined(name: str) -> bool:
    return name in _load_definitions()


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named result, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
