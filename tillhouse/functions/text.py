"""String helpers for normalising tags and URLs and for SQL quoting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host after the first `://`, or null if there is none.

    Browsers send referers that `parse_url` rejects, so this does not require a well-formed URL.
    """
    return ascii_lower(nullif(regexp_extract(url, "://([^/?#:]*)", 1), lit("")))


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_sql_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
