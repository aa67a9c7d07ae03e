"""Scratch warehouses in the cluster's shared working folder, for jobs run directly on an export."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.schema import TableSpec
from tillhouse.sources.shop import Shop, read_export
from tillhouse.warehouse.layout import bucket_count_by_rows, bucket_count_for
from tillhouse.warehouse.tables import Warehouse


def create_empty(
    spark: SparkSession, data_dir: str, *tables: TableSpec, buckets: int | None = None
) -> Warehouse:
    """Create an empty warehouse. By default, size the bucket count for the given export tables."""
    if not buckets:
        exports = [read_export(spark, data_dir, table) for table in tables]
        buckets = max(bucket_count_for(*exports), bucket_count_by_rows(*exports))
    return Warehouse.scratch(spark, buckets)


def create_for_stream(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Like `create_empty`, but with fewer, larger buckets, as each needs an open state store."""
    exports = [read_export(spark, data_dir, table) for table in tables]
    return create_empty(spark, data_dir, buckets=bucket_count_for(*exports))


def create_loaded(
    spark: SparkSession, data_dir: str, *tables: TableSpec, buckets: int | None = None
) -> Warehouse:
    """Create a warehouse and load the given export tables as is, bucketed by their layout keys."""
    warehouse = create_empty(spark, data_dir, *tables, buckets=buckets)
    warehouse.store(Shop.from_export(spark, data_dir), tables)
    return warehouse
