"""Spark SQL expressions for parsing the CSV dialect of the shop's source files.

Records end with LF or CRLF, and commas separate fields. A field enclosed in double quotes may
contain commas and line breaks, and embedded quotes are escaped by doubling. Backslashes, and quotes
in an unquoted field, are literal text.

Spark's CSV reader cannot distinguish a missing field from an empty one or report which field
failed, and its casts are too permissive for ingestion. These functions take and return SQL strings
so that DataFrame jobs and catalog views share a single definition.
"""

from __future__ import annotations

from tillhouse.schema import ID, INT, MONEY, TEXT, TIME, ColumnSpec

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD_PREFIX = '"[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = f'({_QUOTED_FIELD_PREFIX}"[^,]*+|[^,]*+),'
_TERMINATED_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"[^,\n]*+|[^",\n][^,\n]*+|)'
_WELL_FORMED_FIELD = f'(?:{_QUOTED_FIELD_PREFIX}"|[^",]*+)'

# Successive matches split LF-terminated text into records. If the text ends inside a quoted field,
# the last record retains the trailing line feed. No other record does.
RECORD_PATTERN = (
    rf'(?!\z)((?:[^"\n]++|(?<=\A|,|\n){_QUOTED_FIELD_PREFIX}(?:"|\z)|")*+)(?:\n|\z)'
)

# Accepted formats by column type. The cast then validates numeric ranges and calendar dates.
_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_TYPE_PATTERNS = {
    ID: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    MONEY: " *[+-]?[0-9]+(?:[.][0-9]+)? *",
    TIME: "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}",
}


def strip_carriage_return(record: str) -> str:
    """Strip the trailing carriage return left by splitting a CRLF file on line feeds."""
    return (
        rf"IF(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )


def is_simple_record(line: str, num_fields: int) -> str:
    """Check that a line starts with a digit, has enough commas, and quotes only whole fields."""
    well_formed_pattern = rf"\A(?:{_WELL_FORMED_FIELD},)*+{_WELL_FORMED_FIELD}\r?\z"
    return rf"""(({line} BETWEEN '0' AND ':' OR {line} BETWEEN '"0' AND '":')
        AND substring_index({line}, ',', {num_fields - 1}) <> {line}
        AND (NOT contains({line}, '"') OR {line} RLIKE r'{well_formed_pattern}'))"""


def split_fields(record: str) -> str:
    """Split a record into fields, preserving quotes. Most have none and use a plain split."""
    return (
        f"""IF(contains({record}, '"'),"""
        f" regexp_extract_all({record} || ',', r'{_FIELD_AND_COMMA}', 1),"
        f" split({record}, ','))"
    )


def unquote_field(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes in a field from `split_fields`."""
    return (
        f"""IF({field} LIKE '"%"',"""
        f""" replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
    )


def cast_field(field: str, column: ColumnSpec) -> str:
    """Cast a field to the column's type, giving null if it is empty or invalid."""
    if column.type == TEXT:
        return f"nullif({field}, '')"
    pattern = rf"r'\A{_TYPE_PATTERNS[column.type]}\z'"
    return f"IF({field} RLIKE {pattern}, try_cast({field} AS {column.type}), NULL)"


def is_cast_failure(field: str, value: str) -> str:
    """Check whether a non-empty field was cast to null."""
    return f"({field} <> '' AND {value} IS NULL)"


def value_size(value: str, column: ColumnSpec) -> str:
    """Measure a value for staging limits: UTF-8 bytes for text, decimal digits for integers."""
    if column.type == TEXT:
        return f"octet_length({value})"
    return f"(length(CAST({value} AS STRING)) - IF({value} < 0, 1, 0))"


def escape_malformed_record(record: str) -> str:
    """Make a record safe to write to a file. Nearly all records pass through unchanged.

    A record with an unclosed quote or an unquoted line break would merge with adjacent records or
    be split. Quoting all its fields makes it parse the same from a file as it does in isolation.
    """
    is_terminated = (
        rf"{record} RLIKE r'\A(?:{_TERMINATED_FIELD},)*+{_TERMINATED_FIELD}\z'"
    )
    quoted = f"""'"' || replace({unquote_field("field")}, '"', '""') || '"' """
    requoted = f"array_join(transform({split_fields(record)}, field -> {quoted}), ',')"
    return (
        rf"IF({is_terminated} AND NOT endswith({record}, '\r'), {record}, {requoted})"
    )
