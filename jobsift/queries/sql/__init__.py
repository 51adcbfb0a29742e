"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

The statements favor clarity and are not designed to scale. Within them, ``{{name}}`` includes the
file ``name.sql`` from this directory or from ``parts``, and ``{{name: expression}}`` includes that
file with the expression substituted for ``$1``.
"""

import re
from importlib.resources import files

_INNERMOST_INCLUDE_PATTERN = re.compile(
    r"\{\{(\w+)(?:: ((?:(?!\{\{).)*?))?\}\}", re.DOTALL
)


def get_equivalent_sql(query_name: str) -> str:
    """Return the query as one SQL statement over views named after the input tables."""
    return expand_sql(_read_sql_file(query_name))


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def expand_sql(sql: str) -> str:
    """Recursively expand all includes in ``sql``."""

    def expand_include(match: re.Match) -> str:
        return f"({expand_sql(_read_sql_file(match[1])).replace('$1', match[2] or '')})"

    while _INNERMOST_INCLUDE_PATTERN.search(sql):
        sql = _INNERMOST_INCLUDE_PATTERN.sub(expand_include, sql)
    return sql


def _read_sql_file(name: str) -> str:
    query_path = files(__name__) / f"{name}.sql"
    part_path = files(__name__) / "parts" / f"{name}.sql"
    return (query_path if query_path.is_file() else part_path).read_text(
        encoding="utf-8"
    )
