"""Audits of late-arriving data and daily load volume. Rows with a null timestamp are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.times import date_of, seconds_between
from tillhouse.operators.frames import (
    fill_missing_dates,
    with_labels,
    create_small_dataframe,
    union_all,
)
from tillhouse.operators.sequences import max_before, with_running
from tillhouse.operators.shares import aggregate_balanced
from tillhouse.reports.facts import filter_not_null
from tillhouse.schema import FACT_TABLES, TableSpec
from tillhouse.sources.shop import Shop

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def audit_late_rows(shop: Shop, tables: Sequence[TableSpec] = FACT_TABLES) -> DataFrame:
    """Measure how far rows lag the `created_at` high-water mark, using ID order as arrival order.

    The maximum lag is the lookback window that a timestamp-based incremental load needs.
    """
    arrivals_df = with_running(
        _union_row_timestamps(shop, tables).distinct(),
        ["table_name"],
        ["row_id"],
        latest=max_before(col("created_at")),
    )
    lag_seconds = seconds_between(col("created_at"), col("latest"))
    # Add a placeholder row with a null ID per table so that empty tables appear in the report.
    table_names_df = create_small_dataframe(
        arrivals_df.sparkSession, [(t.name,) for t in tables], "table_name string"
    )
    return (
        arrivals_df.select("table_name", "row_id", lag_seconds.alias("lag"))
        .unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("row_id").alias("timed_rows"),
            count_if(col("lag") > 0).alias("late_rows"),
            count_if(col("lag") > _SECONDS_PER_HOUR).alias("late_over_hour"),
            count_if(col("lag") > _SECONDS_PER_DAY).alias("late_over_day"),
            greatest(floor(F.max("lag")).cast("bigint"), lit(0)).alias(
                "max_late_seconds"
            ),
        )
    )


def daily_load_volume(
    shop: Shop, tables: Sequence[TableSpec] = FACT_TABLES
) -> DataFrame:
    """Report daily volume per table against the prior 7-day mean to expose gaps or double loads."""
    dated_df = _union_row_timestamps(shop, tables).select(
        "table_name", date_of("created_at").alias("activity_date"), "row_id"
    )
    daily_counts_df = (
        aggregate_balanced(dated_df, dated_df.columns, count("*").alias("copies"))
        .groupBy("table_name", "activity_date")
        .agg(F.sum("copies").alias("row_count"), count("row_id").alias("distinct_ids"))
    )
    prior_week = (
        Window.partitionBy("table_name").orderBy("activity_date").rowsBetween(-7, -1)
    )
    prior_week_mean = when(
        count("*").over(prior_week) == 7, avg("distinct_ids").over(prior_week)
    )
    return (
        fill_missing_dates(daily_counts_df, "activity_date", by=["table_name"])
        .withColumn("prior_week_mean", prior_week_mean)
        .withColumn("volume_ratio", try_divide("distinct_ids", "prior_week_mean"))
    )


def _union_row_timestamps(shop: Shop, tables: Sequence[TableSpec]) -> DataFrame:
    def select_timestamps(table: TableSpec) -> DataFrame:
        df = shop[table].select(col(table.primary_key).alias("row_id"), "created_at")
        return with_labels(filter_not_null(df, "created_at"), table_name=table.name)

    return union_all(map(select_timestamps, tables))
