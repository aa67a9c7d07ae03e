"""Parse raw CSV records into typed rows and tag invalid records with a rejection reason.

Record 1 of a file is always treated as the header, and an empty record is a blank line. All others
are data records. Their fields map to columns by position, and extra fields are ignored. A data
record is *readable* if it has a field for every column and every cast succeeds. It is *valid* if it
is also within the staging size limits and has a non-null primary key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from tillhouse.folders import materialize
from tillhouse.functions import csv
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import join_skewed_lookup
from tillhouse.schema import TABLES, TEXT, TableSpec
from tillhouse.session import run_in_parallel

SHORT_RECORD = "short_record"
BAD_VALUE = "bad_value"
OVER_LIMIT = "over_limit"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"

IS_DATA_RECORD = "record_no IS DISTINCT FROM 1 AND raw_text <> ''"
IS_READABLE = f"coalesce(reason NOT IN ('{SHORT_RECORD}', '{BAD_VALUE}'), true)"

REJECT_DDL = (
    "record_id bigint, target_table string, file_name string, record_no bigint,"
    " reason string, column_name string, raw_text string"
)
_REJECT_COLUMNS = [column.split()[0] for column in REJECT_DDL.split(",")]


def field_name(column: str) -> str:
    """Return the name of the `parse` output column that holds a field's text before casting."""
    return f"{column}_text"


def parsing_steps(table: TableSpec) -> list[list[str]]:
    """Return the SQL expressions that parse a record, as projections to apply in order."""
    return [
        [f"{csv.split_fields('raw_text')} AS fields"],
        [
            f"{csv.unquote_field(f'get(fields, {position})')} AS {field_name(column.name)}"
            for position, column in enumerate(table.columns)
        ],
        [
            f"{csv.cast_field(field_name(column.name), column)} AS {column.name}"
            for column in table.columns
        ],
        # The generator blocks predicate pushdown, which would re-split the record for every field.
        [f"inline(array({_first_error_sql(table)})) AS (reason, column_name)"],
    ]


def _first_error_sql(table: TableSpec) -> str:
    """Build SQL that returns a record's most severe error and the leftmost column that has it."""
    checks = [
        (f"{field_name(name)} IS NULL", SHORT_RECORD, name)
        for name in table.column_names
    ]
    checks += [
        (
            csv.is_cast_failure(field_name(column.name), column.name),
            BAD_VALUE,
            column.name,
        )
        for column in table.columns
        if column.type != TEXT
    ]
    checks += [
        (
            f"{csv.value_size(column.name, column)} > {column.limit}",
            OVER_LIMIT,
            column.name,
        )
        for column in table.columns
        if column.limit
    ]
    checks.append((f"{table.primary_key} IS NULL", NULL_KEY, table.primary_key))
    cases = " ".join(
        f"WHEN {cond} THEN ('{reason}', '{name}')" for cond, reason, name in checks
    )
    return f"CASE {cases} ELSE (NULL, NULL) END"


def parse(records: DataFrame, table: TableSpec) -> DataFrame:
    """Parse a table's data records, adding a text column and a typed column for each field.

    Also adds the error columns `reason` and `column_name`, which are null for valid records.
    """
    df = records.filter(col("target_table") == table.name).filter(IS_DATA_RECORD)
    for step in parsing_steps(table):
        df = df.selectExpr("*", *step)
    return df


class ParsedBatch:
    """A batch of CSV records parsed once, for jobs that need both accepted and rejected rows.

    `keep` materializes the parsed records; by default they are retained until the application ends.
    """

    def __init__(
        self,
        records: DataFrame,
        tables: Sequence[TableSpec] = TABLES,
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ):
        def parse_table(table: TableSpec) -> DataFrame:
            # Retaining the raw text of valid records as well would double the data written.
            text_if_invalid = when(col("reason").isNotNull(), col("raw_text"))
            parsed_df = parse(records, table).withColumn("raw_text", text_if_invalid)
            return keep(parsed_df.select(*_REJECT_COLUMNS, *table.column_names))

        self._records = records
        self.tables = tuple(tables)
        self._parsed = dict(
            zip(tables, run_in_parallel(records.sparkSession, parse_table, tables))
        )

    def record_count(self, table: TableSpec) -> int:
        """Return the number of data records for the table."""
        return self._parsed[table].count()

    def readable(self, table: TableSpec) -> DataFrame:
        """Return readable records as `record_id` followed by the table's columns."""
        return (
            self._parsed[table]
            .filter(IS_READABLE)
            .select("record_id", *table.column_names)
        )

    def valid(self, table: TableSpec) -> DataFrame:
        """Return valid records in the table's schema, including duplicate primary keys."""
        return self._valid_records(table).select(table.column_names)

    def first_versions(self, table: TableSpec) -> DataFrame:
        """Deduplicate valid rows by primary key, keeping the first to arrive."""
        return self._one_per_id(table, min_by)

    def last_versions(self, table: TableSpec) -> DataFrame:
        """Deduplicate valid rows by primary key, keeping the last to arrive."""
        return self._one_per_id(table, max_by)

    def unreadable(self) -> DataFrame:
        """Return unreadable data records with the rejection reason and failing column."""
        return self.invalid().filter(f"NOT {IS_READABLE}")

    def invalid(self) -> DataFrame:
        """Return invalid data records with the rejection reason and failing column."""
        records = union_all(df.select(_REJECT_COLUMNS) for df in self._parsed.values())
        return records.filter(col("reason").isNotNull())

    def refused(self) -> DataFrame:
        """Return invalid records plus the later duplicates that a primary key would reject."""
        valid_df = union_all(
            self._valid_records(table)
            .withColumns(
                {"reason": lit(DUPLICATE_KEY), "column_name": lit(table.primary_key)}
            )
            .select(*_REJECT_COLUMNS, col(table.primary_key).alias("id"))
            for table in self.tables
        )
        duplicate_ids = materialize(
            valid_df.groupBy("target_table", "id")
            .agg(F.min("record_id").alias("first_record"), count("*").alias("records"))
            .filter(col("records") > 1)
        )
        duplicates = materialize(
            join_skewed_lookup(
                valid_df, duplicate_ids, ["target_table", "id"], spread_by="record_id"
            )
            .filter(col("record_id") > col("first_record"))
            .drop("raw_text")
        )
        with_raw_text = duplicates.join(
            self._records.select("record_id", "raw_text"), "record_id"
        )
        return self.invalid().unionByName(with_raw_text.select(_REJECT_COLUMNS))

    def _valid_records(self, table: TableSpec) -> DataFrame:
        return self._parsed[table].filter(col("reason").isNull())

    def _one_per_id(
        self, table: TableSpec, agg_func: Callable[[Column, str], Column]
    ) -> DataFrame:
        return (
            self._valid_records(table)
            .groupBy(table.primary_key)
            .agg(agg_func(struct(*table.column_names[1:]), "record_id").alias("row"))
            .select(table.primary_key, "row.*")
        )
