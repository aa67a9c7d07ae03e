"""Entry points that run the streaming jobs over a Parquet export of the shop.

Each function takes a session and the export directory, processes all available data into a new
warehouse in the cluster's shared working directory, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    CSV_RECORDS,
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SESSIONS,
)
from tillhouse.sources.shop import read_export, stream_export
from tillhouse.streaming import loads, matches, summaries
from tillhouse.streaming.batches import StreamJob
from tillhouse.warehouse import scratch


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route CSV records to their tables or to quarantine, and return per-table load statistics."""
    warehouse = scratch.create_for_stream(spark, data_dir, CSV_RECORDS)
    loads.ingest_csv(stream_export(spark, data_dir, CSV_RECORDS), warehouse).drain()
    return loads.ingest_audit(warehouse)


def stream_pageview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pageview exactly once from a stream with duplicate and late-arriving rows."""
    warehouse = scratch.create_for_stream(spark, data_dir, PAGEVIEWS)
    loads.load_deduplicated(
        stream_export(spark, data_dir, PAGEVIEWS), PAGEVIEWS, warehouse
    ).drain()
    return warehouse.table(PAGEVIEWS.name)


def stream_hourly_device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pageviews per session by device type from the pageview stream."""
    pageviews = stream_export(spark, data_dir, PAGEVIEWS)
    sessions = read_export(spark, data_dir, SESSIONS)
    warehouse = scratch.create_for_stream(spark, data_dir, PAGEVIEWS)
    return _drain_and_read(
        summaries.hourly_device_traffic(pageviews, sessions, warehouse)
    )


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units and revenue by product name from the order item stream."""
    items = stream_export(spark, data_dir, ITEMS)
    products = read_export(spark, data_dir, PRODUCTS)
    warehouse = scratch.create_for_stream(spark, data_dir, ITEMS)
    return _drain_and_read(summaries.product_sales(items, products, warehouse))


def stream_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session into visits separated by more than 30 minutes of inactivity."""
    pageviews = stream_export(spark, data_dir, PAGEVIEWS)
    warehouse = scratch.create_for_stream(spark, data_dir, PAGEVIEWS)
    return _drain_and_read(summaries.visit_windows(pageviews, warehouse))


def stream_user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one profile per user from the session stream."""
    sessions = stream_export(spark, data_dir, SESSIONS)
    job = summaries.user_profiles(
        sessions, scratch.create_for_stream(spark, data_dir, SESSIONS)
    )
    return _drain_and_read(job).drop("first_session_id", "last_session_id")


def stream_conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversion report incrementally from the session and order streams."""
    sessions, orders = (
        stream_export(spark, data_dir, table) for table in (SESSIONS, ORDERS)
    )
    warehouse = scratch.create_for_stream(spark, data_dir, SESSIONS, ORDERS)
    return _drain_and_read(matches.conversion_by_source(sessions, orders, warehouse))


def stream_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join refunds to their order items, keeping those paid within the 30-day return period."""
    items, refunds = (
        stream_export(spark, data_dir, table) for table in (ITEMS, REFUNDS)
    )
    warehouse = scratch.create_for_stream(spark, data_dir, ITEMS, REFUNDS)
    return _drain_and_read(matches.refund_matches(items, refunds, warehouse))


def _drain_and_read(job: StreamJob) -> DataFrame:
    job.drain()
    return job.warehouse.table(job.name)
