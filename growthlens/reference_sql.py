"""Reference SQL: DuckDB statements that state what each exactly defined
query returns, used to test the Spark jobs.

Each query's statement lives in ``<name>.sql`` beside the code that computes
it (``sources/sql``, ``plans/sql``, ``operators/sql`` or ``streaming/sql``) and reads the clean
and fact tables by name. :func:`reference_query` prefixes it with the shared
clean-table and fact definitions, so the result runs over the raw tables
registered as views under their own names.

Approximate and learned queries have no entry: their results are bounded or
optimal, not fixed.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = (_ROOT / "sources" / "sql", _ROOT / "plans" / "sql", _ROOT / "operators" / "sql",
            _ROOT / "streaming" / "sql")
_SHARED = (_ROOT / "sources" / "sql" / "clean_tables.sql", _ROOT / "plans" / "sql" / "facts.sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _shared_ctes() -> str:
    return ",\n".join(_strip_comments(p.read_text()).strip() for p in _SHARED)


def query_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    shared = {p.name for p in _SHARED}
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql")
                  if p.name not in shared)


def reference_query(name: str) -> str:
    """The full DuckDB statement for query ``name`` over the raw tables."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            body = _strip_comments(path.read_text()).strip()
            return f"WITH {_shared_ctes()}\nSELECT * FROM (\n{body}\n) AS result"
    raise KeyError(name)


def oracle_queries() -> dict[str, str]:
    """Every reference statement by query name."""
    return {name: reference_query(name) for name in query_names()}
