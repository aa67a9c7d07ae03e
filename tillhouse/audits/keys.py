"""Evaluate distribution keys before writing any data. Row counts include duplicates.

Buckets are computed with the same hash function as Spark's bucketed tables, so the metrics match
those of the physical layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    when,
    zeroifnull,
)

from tillhouse.audits.storage import classify_skew_by_max
from tillhouse.functions.numbers import percent_of, sum_counts
from tillhouse.operators.frames import (
    with_labels,
    create_small_dataframe,
    top_per_group,
    union_all,
)
from tillhouse.operators.shares import aggregate_balanced
from tillhouse.operators.sketches import quantiles
from tillhouse.schema import FACT_TABLES, ID, JOINS, TABLES, JoinSpec, TableSpec
from tillhouse.sources.shop import Shop

_CANDIDATE_DDL = "candidate int, table_name string, column_name string, joins int"


def table_skew(
    shop: Shop,
    bucket_counts: Sequence[int] = (2, 16, 128, 1024),
    tables: Sequence[TableSpec] = FACT_TABLES,
) -> DataFrame:
    """Measure the skew of each table's distribution key at each bucket count."""
    # Count rows once at the least common multiple, then roll up to each requested bucket count.
    lcm_bucket = pmod(F.hash("key_value"), lit(math.lcm(*bucket_counts)))
    bucket_sizes_df = (
        _union_layout_keys(shop, tables)
        .groupBy("table_name", lcm_bucket.alias("finest"))
        .agg(count("*").alias("rows"))
        .withColumn("bucket_count", explode(lit(list(bucket_counts))))
        .groupBy("table_name", "bucket_count", col("finest") % col("bucket_count"))
        .agg(F.sum("rows").alias("rows"))
    )
    combinations = [
        (table.name, bucket_count) for table in tables for bucket_count in bucket_counts
    ]
    bucket_count = col("bucket_count")
    total_rows = col("total_rows")
    largest = col("largest_bucket")
    smallest = col("smallest_bucket")
    return (
        create_small_dataframe(
            bucket_sizes_df.sparkSession,
            combinations,
            "table_name string, bucket_count int",
        )
        .unionByName(bucket_sizes_df, allowMissingColumns=True)
        .groupBy("table_name", "bucket_count")
        .agg(*_build_bucket_size_aggregates(bucket_count))
        .withColumn("skew_pct", percent_of(largest - smallest, total_rows))
        .withColumn("verdict", classify_skew_by_max(largest, bucket_count, total_rows))
    )


def evaluate_key_candidates(
    shop: Shop,
    buckets: int,
    tables: Sequence[TableSpec] = TABLES,
    joins: Sequence[JoinSpec] = JOINS,
) -> DataFrame:
    """Profile each ID column as a distribution key: cardinality, skew and use as a join key."""
    id_columns = [
        (table, c.name) for table in tables for c in table.columns if c.type == ID
    ]
    # With many shuffle partitions, a task buffers all of its output. To limit memory use, each task
    # reads a bounded split of one column and tags values with an index, not table and column names.
    scans = {table: shop.in_shares(table) for table in tables}
    values_df = union_all(
        scans[table].select(lit(index).alias("candidate"), col(name).alias("value"))
        for index, (table, name) in enumerate(id_columns)
    )
    bucket_stats_df = (
        aggregate_balanced(values_df, ["candidate", "value"], count("*").alias("rows"))
        .groupBy("candidate", pmod(F.hash("value"), lit(buckets)))
        .agg(
            F.sum("rows").alias("rows"),
            count("value").alias("values"),
            F.sum(when(isnull("value"), col("rows"))).alias("nulls"),
        )
    )
    candidate_metadata = [
        (
            index,
            table.name,
            name,
            sum(table in (j.left, j.right) and name in j.columns for j in joins),
        )
        for index, (table, name) in enumerate(id_columns)
    ]
    bucket_size_range = col("largest_bucket") - col("smallest_bucket")
    return (
        create_small_dataframe(
            values_df.sparkSession, candidate_metadata, _CANDIDATE_DDL
        )
        .unionByName(bucket_stats_df, allowMissingColumns=True)
        .groupBy("candidate")
        .agg(
            F.max("table_name").alias("table_name"),
            F.max("column_name").alias("column_name"),
            sum_counts("values").alias("distinct_values"),
            sum_counts("nulls").alias("null_rows"),
            F.max("joins").alias("joins_served"),
            *_build_bucket_size_aggregates(lit(buckets)),
        )
        .withColumn("skew_pct", percent_of(bucket_size_range, col("total_rows")))
        .drop("candidate")
    )


def find_hot_keys(
    shop: Shop, top_n: int = 10, tables: Sequence[TableSpec] = FACT_TABLES
) -> DataFrame:
    """Return each table's most frequent key values, including null, with exact row shares."""
    keys_df = _union_layout_keys(shop, tables)
    key_counts_df = keys_df.groupBy("table_name", "key_value").agg(
        count("*").alias("row_count")
    )
    sort_order = [desc("row_count"), asc_nulls_last("key_value")]
    cumulative_rows = F.sum("row_count").over(
        Window.partitionBy("table_name").orderBy("place")
    )
    return (
        top_per_group(key_counts_df, "table_name", sort_order, top_n)
        .join(keys_df.groupBy("table_name").count(), "table_name")
        .select(
            "table_name",
            "place",
            "key_value",
            "row_count",
            (col("row_count") / col("count")).alias("row_share"),
            (cumulative_rows / col("count")).alias("cumulative_share"),
        )
    )


def estimate_split_points(
    shop: Shop, num_ranges: int = 16, tables: Sequence[TableSpec] = FACT_TABLES
) -> DataFrame:
    """Estimate the key boundaries that split each table into ranges with equal row counts."""
    probabilities = {split: split / num_ranges for split in range(1, num_ranges)}
    boundaries_df = quantiles(
        _union_layout_keys(shop, tables), "table_name", "key_value", probabilities
    )
    return boundaries_df.toDF("table_name", "split_no", "keyed_rows", "boundary")


def _union_layout_keys(shop: Shop, tables: Sequence[TableSpec]) -> DataFrame:
    return union_all(
        with_labels(
            shop[t].select(col(t.layout_key).alias("key_value")), table_name=t.name
        )
        for t in tables
    )


def _build_bucket_size_aggregates(bucket_count: Column) -> list[Column]:
    """Build sum, min and max aggregates of per-bucket `rows`, treating absent buckets as 0."""
    all_buckets_nonempty = count("rows") == bucket_count
    return [
        sum_counts("rows").alias("total_rows"),
        when(all_buckets_nonempty, F.min("rows")).otherwise(0).alias("smallest_bucket"),
        zeroifnull(F.max("rows")).alias("largest_bucket"),
    ]
