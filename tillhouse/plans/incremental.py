"""Incremental table updates. All jobs are idempotent and safe to rerun after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.folders import materialize
from tillhouse.functions.numbers import sum_counts
from tillhouse.functions.times import date_of
from tillhouse.operators.frames import with_labels, union_all, filter_to_batch_ranges
from tillhouse.schema import TableSpec
from tillhouse.session import settings
from tillhouse.warehouse import Layout, Warehouse

DAY = "created_on"


def append_new(
    warehouse: Warehouse, table: TableSpec, batch_df: DataFrame
) -> DataFrame:
    """Append rows whose primary key is not yet in the table, leaving existing rows unchanged.

    Expects one row per key. Returns `rows_before`, `rows_added` and `rows_after` for each day.
    """
    primary_key = table.primary_key
    counts_before = materialize(
        _count_rows_per_day(warehouse.table(table.name), "rows_before")
    )
    existing_keys = filter_to_batch_ranges(
        warehouse.table(table.name), batch_df, primary_key
    ).select(primary_key)
    new_df = materialize(
        batch_df.join(existing_keys, primary_key, "left_anti").select(
            table.column_names
        )
    )
    warehouse.append(table.name, new_df)

    counts_after = _count_rows_per_day(warehouse.table(table.name), "rows_after")
    counts = union_all(
        [counts_before, _count_rows_per_day(new_df, "rows_added"), counts_after]
    )
    return counts.groupBy(DAY).agg(
        *[
            sum_counts(when(col("moment") == metric, col("count"))).alias(metric)
            for metric in ("rows_before", "rows_added", "rows_after")
        ]
    )


def upsert(warehouse: Warehouse, table: TableSpec, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch into the table by primary key. Expects one row per key.

    Returns the resulting table with each row's `outcome`: inserted, updated or unchanged.
    """
    primary_key, *value_columns = table.column_names
    target_df = warehouse.table(table.name)
    existing_df = filter_to_batch_ranges(target_df, batch_df, primary_key).select(
        primary_key, struct(*value_columns).alias("earlier")
    )
    changes = materialize(
        batch_df.join(existing_df, primary_key, "left")
        .filter(~struct(*value_columns).eqNullSafe(col("earlier")))
        .select(
            *table.column_names,
            when(isnull("earlier"), "inserted").otherwise("updated").alias("outcome"),
        )
    )
    if not changes.isEmpty():
        merged_df = target_df.join(changes, primary_key, "left_anti").unionByName(
            changes.drop("outcome")
        )
        layout = warehouse.layout(table.name)
        target_df = warehouse.replace(table.name, merged_df, layout, sized_by=target_df)
    outcomes = target_df.join(
        changes.select(primary_key, "outcome"), primary_key, "left"
    )
    return outcomes.fillna({"outcome": "unchanged"})


def write_partitioned_by_day(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> None:
    """Overwrite a table, partitioning it by day as required by `reload_days`."""
    dated_df = df.withColumn(DAY, date_of("created_at"))
    # Spark would otherwise run one task per partition just to collect file size statistics.
    with settings(warehouse.spark, {"spark.sql.hive.gatherFastStats": "false"}):
        warehouse.replace(
            table_name, dated_df, Layout.partitioned(DAY, warehouse.buckets)
        )


def reload_days(
    warehouse: Warehouse, table_name: str, batch_df: DataFrame
) -> DataFrame:
    """Overwrite the batch's daily partitions and return their dates. Null dates are skipped."""
    dated_df = batch_df.withColumn(DAY, date_of("created_at")).filter(
        col(DAY).isNotNull()
    )
    warehouse.replace_partitions(table_name, dated_df)
    return dated_df.select(DAY).distinct()


def deduplicate_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Deduplicate a table, rewriting it only if needed, and return a one-row summary."""
    table_df = warehouse.table(table_name)
    layout = warehouse.layout(table_name)
    occurrence_counts = warehouse.per_key(
        lambda df: df.groupBy(df.columns).agg(count("*").alias("copies")),
        layout.key,
        table_name,
    )
    rows_before, duplicate_id_count, max_occurrences = occurrence_counts.agg(
        sum_counts("copies"), count_if(col("copies") > 1), zeroifnull(F.max("copies"))
    ).first()
    if duplicate_id_count:
        table_df = warehouse.replace(
            table_name, occurrence_counts.drop("copies"), layout, sized_by=table_df
        )
    summary = table_df.agg(
        lit(rows_before).cast("bigint").alias("rows_before"),
        count("*").alias("rows_after"),
        lit(duplicate_id_count).cast("bigint").alias("repeated_ids"),
        lit(max_occurrences).cast("bigint").alias("most_copies"),
    )
    return with_labels(summary, table_name=table_name)


def _count_rows_per_day(df: DataFrame, metric: str) -> DataFrame:
    return with_labels(
        df.groupBy(date_of("created_at").alias(DAY)).count(), moment=metric
    )
