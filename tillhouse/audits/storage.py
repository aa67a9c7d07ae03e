"""Warehouse storage audits: row counts, table statistics and bucket distribution."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    repeat,
    when,
    zeroifnull,
)

from tillhouse.functions.numbers import percent_of, sum_counts, sum_money
from tillhouse.operators.frames import with_labels, create_small_dataframe, union_all
from tillhouse.schema import TIME
from tillhouse.session import run_in_parallel
from tillhouse.warehouse import Warehouse

BALANCED = "OK"
SKEWED = "SKEW!"

_SKEW_LIMIT_PCT = 10
_BAR_WIDTH = 50
_STATISTICS_DDL = (
    "table_name string, column_name string, row_count bigint, null_count bigint,"
    " min_value string, max_value string, distinct_estimate bigint"
)


def classify_skew_by_range(largest: Column, smallest: Column, total: Column) -> Column:
    """Label a table balanced if its bucket sizes differ by less than 10% of its total rows."""
    return _label_balance(100 * (largest - smallest) < _SKEW_LIMIT_PCT * total, total)


def classify_skew_by_max(largest: Column, num_buckets: Column, total: Column) -> Column:
    """Label a table balanced if its largest bucket is less than 10% above the mean.

    Equivalent to `classify_skew_by_range` for two buckets, but stays strict with more buckets.
    """
    projected_total = num_buckets * largest.cast("decimal(20,0)")
    return _label_balance(
        100 * projected_total < (100 + _SKEW_LIMIT_PCT) * total, total
    )


def _label_balance(is_balanced: Column, total: Column) -> Column:
    return when(total > 0, when(is_balanced, BALANCED).otherwise(SKEWED))


def count_nulls(df: DataFrame) -> Column:
    """Return an aggregate expression that counts null values across all columns."""
    return sum(count_if(isnull(column)) for column in df.columns).alias("null_cells")


def count_table_rows(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return the row count of each table, sorted by table name."""
    return union_all(
        with_labels(
            warehouse.table(name).agg(count("*").alias("row_count")), table_name=name
        )
        for name in table_names
    ).orderBy("table_name")


def summarize_tables(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return each table's layout key, row and null counts and max `created_at`, sorted by name."""

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.table(name)
        stats_df = df.agg(
            count("*").alias("row_count"),
            count_nulls(df),
            F.max("created_at").alias("last_created"),
        )
        return with_labels(
            stats_df, table_name=name, layout_key=warehouse.layout(name).key
        )

    return union_all(map(summarize_table, table_names)).orderBy("table_name")


def count_bucket_rows(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Count the rows per bucket from each table's data files. Empty buckets count as 0."""

    def read_bucket_rows(name: str) -> DataFrame:
        layout = warehouse.layout(name)
        stored_df = warehouse.table_with_buckets(name).select(
            "bucket", lit(1).alias("rows")
        )
        all_buckets_df = warehouse.spark.range(layout.buckets, numPartitions=1)
        all_buckets_df = all_buckets_df.select(F.col("id").cast("int"), lit(0))
        return with_labels(
            stored_df.union(all_buckets_df), table_name=name, layout_key=layout.key
        )

    return (
        union_all(run_in_parallel(warehouse.spark, read_bucket_rows, table_names))
        .groupBy("table_name", "bucket", "layout_key")
        .agg(F.sum("rows").alias("row_count"))
    )


def get_bucket_file_stats(
    warehouse: Warehouse, table_names: Sequence[str]
) -> DataFrame:
    """Return `rows`, `files` and `bytes` per bucket of each table. Empty buckets count as 0."""

    def read_file_stats(name: str) -> DataFrame:
        layout = warehouse.layout(name)
        stored_df = warehouse.files(name).selectExpr(
            "bucket", "rows", "1 AS files", "bytes"
        )
        all_buckets_df = warehouse.spark.range(layout.buckets, numPartitions=1)
        all_buckets_df = all_buckets_df.selectExpr("int(id)", "0", "0", "0")
        return with_labels(
            stored_df.union(all_buckets_df), table_name=name, layout_key=layout.key
        )

    return (
        union_all(run_in_parallel(warehouse.spark, read_file_stats, table_names))
        .groupBy("table_name", "bucket", "layout_key")
        .agg(*[F.sum(metric).alias(metric) for metric in ("rows", "files", "bytes")])
    )


def add_bucket_percentages(bucket_counts: DataFrame) -> DataFrame:
    """Add each bucket's percentage of its table's rows and a histogram bar with one `#` per 2%."""
    total = F.sum("row_count").over(Window.partitionBy("table_name"))
    bar_length = expr(f"{_BAR_WIDTH} * row_count DIV greatest(total_rows, 1)")
    return (
        bucket_counts.withColumn("total_rows", total)
        .withColumn("pct", percent_of(F.col("row_count"), F.col("total_rows")))
        .withColumn("bar", repeat(lit("#"), bar_length.cast("int")))
    )


def build_distribution_report(bucket_counts: DataFrame) -> DataFrame:
    """Report bucket percentages with each table's skew (largest minus smallest) and verdict."""
    window = Window.partitionBy("table_name")
    largest = F.max("row_count").over(window)
    smallest = F.min("row_count").over(window)
    total = F.col("total_rows")
    return add_bucket_percentages(bucket_counts).withColumns(
        {
            "skew_pct": percent_of(largest - smallest, total),
            "verdict": classify_skew_by_range(largest, smallest, total),
        }
    )


def check_bucket_balance(bucket_counts: DataFrame) -> DataFrame:
    """Return the min and max bucket percentages and a skew verdict for each non-empty table."""
    total = F.sum("row_count")
    largest = F.max("row_count")
    return (
        bucket_counts.groupBy("table_name", "layout_key")
        .agg(
            count("*").cast("int").alias("bucket_count"),
            percent_of(F.min("row_count"), total).alias("smallest_pct"),
            percent_of(largest, total).alias("largest_pct"),
            classify_skew_by_max(largest, count("*"), total).alias("verdict"),
        )
        .filter(F.col("verdict").isNotNull())
    )


def summarize_bucket_sizes(
    warehouse: Warehouse, table_name: str, id_col: str
) -> DataFrame:
    """Return one row with a table's row count, distinct ID count and min and max bucket sizes."""
    distinct_ids = warehouse.table(table_name).agg(count_distinct(id_col)).scalar()
    return (
        count_bucket_rows(warehouse, [table_name])
        .groupBy("table_name")
        .agg(
            count("*").cast("int").alias("bucket_count"),
            F.sum("row_count").alias("total_rows"),
            distinct_ids.alias("distinct_ids"),
            F.min("row_count").alias("smallest_bucket"),
            F.max("row_count").alias("largest_bucket"),
        )
    )


def audit_key_colocation(warehouse: Warehouse, count_cols: dict[str, str]) -> DataFrame:
    """Count the rows per key and bucket in co-located tables.

    `count_cols` maps each table name to the output column for its row count. Correctly aligned
    tables produce one row per key. Null keys are excluded.
    """

    def read_key_buckets(name: str) -> DataFrame:
        layout = warehouse.layout(name)
        df = warehouse.table_with_buckets(name).filter(F.col(layout.key).isNotNull())
        df = df.select(layout.key, "bucket", lit(layout.buckets).alias("bucket_count"))
        return with_labels(df, table_name=name)

    df = union_all(map(read_key_buckets, count_cols))
    counts = [
        count_if(F.col("table_name") == t).alias(col) for t, col in count_cols.items()
    ]
    return df.groupBy(df.columns[1:]).agg(*counts)


def summarize_key_usage(
    warehouse: Warehouse, table_name: str, amount_col: str
) -> DataFrame:
    """Return one row of layout key statistics, with the sum of `amount_col` as a checksum."""
    key = warehouse.layout(table_name).key
    has_key = F.col(key).isNotNull()
    row_count = F.col("rows")
    stats_df = (
        warehouse.table(table_name)
        .groupBy(key)
        .agg(count("*").alias("rows"), F.sum(amount_col).alias("revenue"))
        .agg(
            sum_counts(row_count).alias("row_count"),
            count(key).alias("distinct_keys"),
            sum_counts(when(~has_key, row_count)).alias("null_key_rows"),
            zeroifnull(F.max(when(has_key, row_count))).alias("largest_key_rows"),
            sum_money("revenue").alias("revenue"),
        )
    )
    return with_labels(stats_df, layout_key=key)


def read_catalog_statistics(
    warehouse: Warehouse, table_names: Sequence[str]
) -> DataFrame:
    """Read the catalog statistics computed by `Warehouse.analyze`, without scanning any table."""

    def read_table_stats(name: str) -> list[tuple]:
        description = warehouse.describe(name)
        row_count = description.get("statistics", {}).get("num_rows")
        if row_count is None:
            raise LookupError(f"{name} has not been analyzed since it last changed")
        columns = [column["name"] for column in description["columns"]]
        return [
            (name, column, row_count, *read_column_stats(name, column))
            for column in columns
        ]

    def read_column_stats(name: str, column: str) -> tuple:
        info_df = warehouse.spark.sql(
            f"DESCRIBE EXTENDED {warehouse.qualified(name)} {column}"
        )
        info = dict(info_df.collect())

        def parse_bound(text: str) -> str | None:
            if text == "NULL":
                return None
            return text.partition(".")[0] if info["data_type"] == TIME else text

        min_max = parse_bound(info["min"]), parse_bound(info["max"])
        return int(info["num_nulls"]), *min_max, int(info["distinct_count"])

    stats = run_in_parallel(warehouse.spark, read_table_stats, table_names)
    return create_small_dataframe(
        warehouse.spark, chain.from_iterable(stats), _STATISTICS_DDL
    )
