"""End-to-end job entry points for a Parquet export and its landed CSV records.

Each function takes a SparkSession and the export directory, and runs in a new warehouse in the
cluster's shared working directory. Jobs that need a database use the session's `staging` connection
and overwrite the shop's tables there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, pmod

from tillhouse.audits import storage
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.frames import union_all
from tillhouse.plans import (
    extract,
    incremental,
    layouts,
)
from tillhouse.schema import (
    CSV_RECORDS,
    FACT_TABLES,
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    SESSIONS,
    TABLE_NAMES,
    TABLES,
    TableSpec,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_records import ParsedBatch
from tillhouse.sources.shop import Shop, read_export
from tillhouse.warehouse import Layout, Warehouse, scratch

# CSV ingestion


# Staging database


# Warehouse reporting


# Loads and layouts


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the warehouse sessions table."""
    return scratch.create_loaded(spark, data_dir, SESSIONS).table(SESSIONS.name)


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty items table with its layout key, and append all items by column position."""
    warehouse = scratch.create_empty(spark, data_dir, ITEMS)
    warehouse.create(ITEMS.name, ITEMS.ddl, warehouse.layout_by(ITEMS.layout_key))
    warehouse.append(ITEMS.name, read_export(spark, data_dir, ITEMS))
    return warehouse.table(ITEMS.name)


def insert_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sessions with a non-null UTM source into the `tagged_traffic` table."""
    warehouse = scratch.create_empty(spark, data_dir, SESSIONS)
    sessions = read_export(spark, data_dir, SESSIONS)
    return layouts.append_tagged_traffic(warehouse, "tagged_traffic", sessions)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the orders table without duplicating rows, and purge the superseded files."""
    warehouse = scratch.create_loaded(spark, data_dir, ORDERS)
    warehouse.store(Shop.from_export(spark, data_dir), [ORDERS])
    warehouse.purge(ORDERS.name)
    return warehouse.table(ORDERS.name)


def load_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders into three tables with different layout keys, and summarize key usage in each."""
    keys_by_table = {
        f"orders_by_{key}": key for key in ("website_session_id", "order_id", "user_id")
    }
    warehouse = scratch.create_empty(spark, data_dir, ORDERS)
    layouts.fan_out(warehouse, read_export(spark, data_dir, ORDERS), keys_by_table)
    return union_all(
        storage.summarize_key_usage(warehouse, name, "price_usd")
        for name in keys_by_table
    )


def layout_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket pageviews by session, and report each session's bucket and row counts."""
    warehouse = scratch.create_loaded(spark, data_dir, PAGEVIEWS)
    bucket = warehouse.layout(PAGEVIEWS.name).stored_bucket().alias("bucket")

    def count_by_session_and_bucket(pageviews: DataFrame) -> DataFrame:
        return pageviews.groupBy(PAGEVIEWS.layout_key, bucket).agg(
            count("*").alias("row_count"),
            count_distinct(PAGEVIEWS.primary_key).alias("distinct_pageviews"),
        )

    return warehouse.shop.per_key(count_by_session_and_bucket, PAGEVIEWS)


def layout_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products and pageviews with random distribution, and report bucket size skew."""
    warehouse = scratch.create_empty(spark, data_dir, PAGEVIEWS)

    def load_and_summarize(table: TableSpec) -> DataFrame:
        df = read_export(spark, data_dir, table)
        warehouse.replace(table.name, df, Layout.random(warehouse.buckets))
        return storage.summarize_bucket_sizes(warehouse, table.name, table.primary_key)

    return union_all(run_in_parallel(spark, load_and_summarize, [PRODUCTS, PAGEVIEWS]))


def layout_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebucket the orders table by primary key, and return it with the recorded layout key."""
    warehouse = scratch.create_loaded(spark, data_dir, ORDERS)
    layouts.rekey(warehouse, ORDERS.name, ORDERS.primary_key)
    layout_key = warehouse.layout(ORDERS.name).key
    return warehouse.table(ORDERS.name).withColumn("layout_key", lit(layout_key))


def layout_resize(
    spark: SparkSession, data_dir: str, old_buckets: int = 2, new_buckets: int = 16
) -> DataFrame:
    """Change the bucket count of the tables bucketed by session, and audit their colocation."""
    warehouse = scratch.create_loaded(
        spark, data_dir, SESSIONS, PAGEVIEWS, ORDERS, buckets=old_buckets
    )
    count_aliases = {
        SESSIONS.name: "session_rows",
        PAGEVIEWS.name: "pageview_rows",
        ORDERS.name: "order_rows",
    }
    layouts.resize(warehouse, list(count_aliases), new_buckets)
    return storage.audit_key_colocation(warehouse, count_aliases)


def warehouse_compaction(
    spark: SparkSession,
    data_dir: str,
    loads: int = 8,
    buckets: int = 2,
    target_bytes: int = 2**27,
) -> DataFrame:
    """Load each fact table in several appends, then compact the small files in every bucket."""
    warehouse = scratch.create_empty(spark, data_dir, buckets=buckets)

    def load_in_batches(table: TableSpec) -> None:
        warehouse.create(table.name, table.ddl, warehouse.layout_by(table.layout_key))
        df = read_export(spark, data_dir, table)
        for batch_index in range(loads):
            in_batch = pmod(table.primary_key, lit(loads)) == batch_index
            warehouse.append(table.name, df.filter(in_batch))

    run_in_parallel(spark, load_in_batches, FACT_TABLES)
    return layouts.compact(
        warehouse, [table.name for table in FACT_TABLES], target_bytes
    )


def session_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of sessions with their child rows, and count those rows per session."""
    target = scratch.create_empty(spark, data_dir, *FACT_TABLES)
    extract.extract_sessions(Shop.from_export(spark, data_dir), target)
    return extract.rows_per_session(target.shop)


# Table updates


def repeated_row_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left in the fact tables by repeated loads, and report the counts."""
    warehouse = scratch.create_loaded(spark, data_dir, *FACT_TABLES)
    table_names = [table.name for table in FACT_TABLES]
    return union_all(
        run_in_parallel(
            spark,
            lambda name: incremental.deduplicate_table(warehouse, name),
            table_names,
        )
    )
