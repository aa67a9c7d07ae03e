"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition specifies a query's result as simply as possible, without regard for scale, and the
tests validate the Spark code against it. It is stored in the `sql` folder of the query's package.
A `-- include NAME` line is replaced with the contents of the named definition.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def list_sql_definitions() -> set[str]:
    return set(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Load a query's SQL and expand includes. The SQL expects views named after the shop tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match[1]), sql)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
