"""Unoptimized reference implementations of the queries in DuckDB SQL.

Each ``sql/<name>.sql`` defines the expected output of the query with that name, so that tests can
check the Spark plan against an independent engine. A ``-- uses: a, b`` directive lists the other
files that it reads as tables.
"""

import re
from importlib.resources import files

_SQL_PACKAGES = ("plans", "streaming")
_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in (files("scorebook") / package / "sql").iterdir()
    }


def load_sql_definitions() -> dict[str, str]:
    """Return each query by name as a single statement, with its dependencies inlined as CTEs."""
    queries = _read_sql_files()

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_DIRECTIVE.findall(queries[name])
            for dep in line.split(", ")
        ]
        return [
            *(transitive_dep for dep in deps for transitive_dep in resolve_deps(dep)),
            *deps,
        ]

    def build_statement(name: str) -> str:
        ctes = [
            f"{dep} AS (\n{queries[dep]})" for dep in dict.fromkeys(resolve_deps(name))
        ]
        return (
            f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{queries[name]})"
            if ctes
            else queries[name]
        )

    return {name: build_statement(name) for name in queries}
