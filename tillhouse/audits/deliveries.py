"""Profile and audit a CSV delivery before it is loaded."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    create_map,
    expr,
    lit,
    nullif,
    rlike,
    size,
    struct,
    when,
)

from tillhouse.functions import csv
from tillhouse.operators.frames import with_labels, union_all, filter_to_batch_ranges
from tillhouse.schema import TABLES, TableSpec
from tillhouse.sources.csv_records import IS_DATA_RECORD, ParsedBatch, field_name, parse
from tillhouse.sources.shop import Shop


def profile_columns(
    records_df: DataFrame, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return each column's missing, empty, converted and failed counts and maximum byte length."""

    def build_metrics_sql(column: str) -> str:
        raw_field = field_name(column)
        return f"""struct(
            '{column}' AS column_name,
            count_if({raw_field} IS NULL) AS missing_fields,
            count_if({raw_field} = '') AS empty_fields,
            count({column}) AS converted_fields,
            count_if({csv.is_cast_failure(raw_field, column)}) AS failed_fields,
            max(octet_length({raw_field})) AS max_bytes)"""

    def profile_table(table: TableSpec) -> DataFrame:
        profile_sql = (
            f"inline(array({', '.join(map(build_metrics_sql, table.column_names))}))"
        )
        return with_labels(
            parse(records_df, table).selectExpr(profile_sql), table_name=table.name
        )

    return union_all(map(profile_table, tables))


def audit_field_conversions(
    records_df: DataFrame, table: TableSpec, column: str
) -> DataFrame:
    """Return a column's raw and cast values for every data record, to diagnose cast failures."""
    return parse(records_df, table).selectExpr(
        "record_id",
        f"{field_name(column)} AS field",
        column,
        f"coalesce({csv.is_cast_failure(field_name(column), column)}, false) AS failed",
    )


def audit_files(
    records_df: DataFrame, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Check each file's header and field counts for schema drift that positional loading hides."""

    def build_table_lookup(get_value: Callable[[TableSpec], int | str]) -> Column:
        entries = [
            literal
            for table in tables
            for literal in (lit(table.name), lit(get_value(table)))
        ]
        return create_map(*entries)[col("target_table")]

    is_header = col("record_no") == 1
    is_data = expr(IS_DATA_RECORD)
    has_bom = col("raw_text").startswith(csv.BYTE_ORDER_MARK)
    matches_header = rlike("raw_text", build_table_lookup(_build_header_pattern))
    field_count = size(expr(csv.split_fields("raw_text")))
    field_count_diff = col("surplus_fields")
    return (
        records_df.filter(col("target_table").isin([table.name for table in tables]))
        .withColumn(
            "surplus_fields",
            field_count - build_table_lookup(lambda table: len(table.columns)),
        )
        .groupBy("target_table", "file_name")
        .agg(
            bool_or(is_header & has_bom).alias("has_bom"),
            bool_or(is_header & matches_header).alias("header_matches"),
            count_if(is_data).alias("data_records"),
            count_if(~is_header & ~is_data).alias("blank_lines"),
            count_if(is_data & (field_count_diff < 0)).alias("short_records"),
            count_if(is_data & (field_count_diff > 0)).alias("wide_records"),
        )
    )


def _build_header_pattern(table: TableSpec) -> str:
    columns_pattern = ",".join(f'({name}|"{name}")' for name in table.column_names)
    return rf"\A{csv.BYTE_ORDER_MARK}?{columns_pattern}\z"


def diff_delivery(batch: ParsedBatch, shop: Shop) -> DataFrame:
    """Classify each row's latest delivered version as new, same or changed from the stored row."""

    def diff_table(table: TableSpec) -> DataFrame:
        primary_key, *value_columns = table.column_names
        pruned_df = filter_to_batch_ranges(
            shop[table], batch.valid(table), primary_key
        ).distinct()
        stored_df = pruned_df.select(
            primary_key, struct(*value_columns).alias("stored")
        )
        column_diffs = [
            when(~col(name).eqNullSafe(col("stored")[name]), name)
            for name in value_columns
        ]
        is_new = col("stored").isNull()
        changed_columns = when(~is_new, nullif(concat_ws(",", *column_diffs), lit("")))
        status = (
            when(is_new, "new")
            .when(changed_columns.isNull(), "same")
            .otherwise("changed")
        )
        diff_df = (
            batch.last_versions(table)
            .join(stored_df, primary_key, "left")
            .select(primary_key, status, changed_columns)
            .toDF("row_id", "status", "changed_columns")
        )
        return with_labels(diff_df, table_name=table.name)

    return union_all(map(diff_table, batch.tables))
