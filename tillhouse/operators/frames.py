"""General-purpose helpers for creating, combining, filtering and sizing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    floor,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

_KEY_BLOCKS = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_labels(rows: DataFrame, **labels: str | None) -> DataFrame:
    """Prepend literal string columns, such as the name of the table being measured."""
    label_cols = [
        lit(value).cast("string").alias(name) for name, value in labels.items()
    ]
    return rows.select(*label_cols, "*")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and overestimates after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def filter_to_batch_ranges(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to a few ranges of `column` that cover the batch's values.

    IDs and timestamps mostly follow arrival order, so the scan can skip nearly all historical data.
    The value range is split into blocks and only non-empty ones are read, so old outliers are cheap.
    """
    dtype = batch.schema[column].dataType
    bounds = F.min(column).cast("string"), F.max(column).cast("string")
    numeric_col = (
        col(column)
        if isinstance(dtype, NumericType)
        else col(column).try_cast("timestamp")
    )
    numeric_col = numeric_col.cast("double")
    low, high = batch.agg(F.min(numeric_col), F.max(numeric_col)).first()
    block = (
        floor((numeric_col - low) / (high - low) * _KEY_BLOCKS)
        if low != high
        else lit(0)
    )
    ranges = batch.groupBy(block.alias("block")).agg(*bounds).collect()
    predicates = [
        col(column).between(lit(lo).cast(dtype), lit(hi).cast(dtype))
        for _, lo, hi in ranges
    ]
    return stored.where(reduce(or_, predicates, lit(False)))


def top_per_group(
    rows: DataFrame, by: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def fill_missing_dates(
    daily_df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a row of zeros for each date missing between a group's first and last date.

    `daily_df` must have one row per group and date, so group size is bounded by the date range.
    """
    next_date = lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    date_range = sequence(date_col, coalesce(date_sub(next_date, 1), date_col))
    is_original = col("_date") == col(date_col)
    metric_cols = [name for name in daily_df.columns if name not in (*by, date_col)]
    return (
        daily_df.withColumn("_covered", date_range)
        .withColumn("_date", explode("_covered"))
        .select(
            *by,
            col("_date").alias(date_col),
            *[
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ],
        )
    )


def compare_rows(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two tables as multisets, returning one row: `row_count`, `extra_rows`, `missing_rows`.

    Equal counts do not imply equal contents, so full rows are compared with null-safe equality.
    """
    combined = rows.withColumn("_found", lit(True)).unionByName(
        expected.withColumn("_found", lit(False))
    )
    row_counts = combined.groupBy(*rows.columns).agg(
        count_if("_found").alias("_have"), count_if(~col("_found")).alias("_want")
    )
    count_diff = col("_have") - col("_want")
    return row_counts.agg(
        zeroifnull(F.sum("_have")).alias("row_count"),
        zeroifnull(F.sum(when(count_diff > 0, count_diff))).alias("extra_rows"),
        zeroifnull(F.sum(when(count_diff < 0, -count_diff))).alias("missing_rows"),
    )
