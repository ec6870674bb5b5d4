"""Corpus queries restated in DuckDB's SQL, so that tests can check them against another engine."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """The statement in ``sql/<name>.sql``, over the stored tables."""
    return (files("scorebook.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
