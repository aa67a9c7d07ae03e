"""Entry points for auditing a Parquet export of the shop and its landed CSV records.

Each function takes a SparkSession and the export directory. Storage audits first load the tables
into a new warehouse in the cluster's shared working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import (
    advice,
    arrivals,
    deliveries,
    integrity,
    keys,
    storage,
)
from tillhouse.operators.frames import union_all
from tillhouse.schema import (
    CSV_RECORDS,
    ITEMS,
    PAGEVIEWS,
    SESSIONS,
    TABLE_NAMES,
    TABLES,
)
from tillhouse.session import settings
from tillhouse.sources.csv_records import IS_READABLE, ParsedBatch, parse
from tillhouse.sources.shop import Shop, read_export
from tillhouse.warehouse import bucket_count_for, scratch


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type conversion results of each CSV column."""
    return deliveries.profile_columns(read_export(spark, data_dir, CSV_RECORDS))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header and field counts of each delivered file."""
    return deliveries.audit_files(read_export(spark, data_dir, CSV_RECORDS))


def clean_empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty `utm_source` fields to null, leaving other values unchanged."""
    records_df = read_export(spark, data_dir, CSV_RECORDS)
    return deliveries.audit_field_conversions(records_df, SESSIONS, "utm_source")


def clean_int_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw pageview session IDs to integers and flag failures."""
    records_df = read_export(spark, data_dir, CSV_RECORDS)
    return deliveries.audit_field_conversions(
        records_df, PAGEVIEWS, "website_session_id"
    )


def clean_money_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw item prices to decimals with cent precision and flag failures."""
    records_df = read_export(spark, data_dir, CSV_RECORDS)
    return deliveries.audit_field_conversions(records_df, ITEMS, "price_usd")


def clean_timestamp_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw pageview `created_at` values to timestamps and flag failures."""
    records_df = read_export(spark, data_dir, CSV_RECORDS)
    return deliveries.audit_field_conversions(records_df, PAGEVIEWS, "created_at")


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify delivered rows as new, same or changed, and list the changed columns."""
    batch = ParsedBatch(read_export(spark, data_dir, CSV_RECORDS))
    return deliveries.diff_delivery(batch, Shop.from_export(spark, data_dir))


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null foreign keys, orphan rows and fan-out for each parent-child relationship."""
    return integrity.relationship_audit(Shop.from_export(spark, data_dir))


def order_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose totals do not match their line items."""
    shop = Shop.from_export(spark, data_dir)
    return integrity.reconcile_order_totals(shop.orders, shop.items)


def refund_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid refunds and the checks they fail."""
    shop = Shop.from_export(spark, data_dir)
    return integrity.find_refund_anomalies(shop.refunds, shop.items)


def repeat_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose `is_repeat_session` flag is inconsistent with the user's history."""
    return integrity.audit_repeat_flags(Shop.from_export(spark, data_dir).sessions)


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving rows in each fact table."""
    return arrivals.audit_late_rows(Shop.from_export(spark, data_dir))


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fact table's daily volume with the prior 7-day mean."""
    return arrivals.daily_load_volume(Shop.from_export(spark, data_dir))


def table_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return storage.count_table_rows(
        scratch.create_loaded(spark, data_dir, *TABLES), TABLE_NAMES
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the stored tables and read their row and column statistics from the catalog."""
    warehouse = scratch.create_loaded(spark, data_dir, *TABLES)
    with settings(spark, {"spark.sql.statistics.ndv.maxError": "0.03"}):
        warehouse.analyze(*TABLE_NAMES)
    return storage.read_catalog_statistics(warehouse, TABLE_NAMES)


def bucket_row_counts(
    spark: SparkSession, data_dir: str, buckets: int = 2
) -> DataFrame:
    """Count the rows per bucket in each stored table."""
    warehouse = scratch.create_loaded(spark, data_dir, *TABLES, buckets=buckets)
    return storage.count_bucket_rows(warehouse, TABLE_NAMES)


def bucket_row_share(spark: SparkSession, data_dir: str, buckets: int = 2) -> DataFrame:
    """Return each bucket's percentage of its table's rows, with a histogram bar."""
    return storage.add_bucket_percentages(bucket_row_counts(spark, data_dir, buckets))


def balance_verdict(spark: SparkSession, data_dir: str, buckets: int = 2) -> DataFrame:
    """Check whether each stored table is evenly distributed across its buckets."""
    return storage.check_bucket_balance(bucket_row_counts(spark, data_dir, buckets))


def distribution_report(
    spark: SparkSession, data_dir: str, buckets: int = 2
) -> DataFrame:
    """Report each stored table's bucket distribution, with row shares, skew and a verdict."""
    return storage.build_distribution_report(
        bucket_row_counts(spark, data_dir, buckets)
    )


def table_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each fact table's distribution key at several bucket counts."""
    return keys.table_skew(Shop.from_export(spark, data_dir))


def distribution_key_profile(
    spark: SparkSession, data_dir: str, buckets: int = 2
) -> DataFrame:
    """Profile the cardinality, skew and join usage of each candidate distribution key."""
    return keys.evaluate_key_candidates(
        Shop.from_export(spark, data_dir), buckets
    ).select(
        "table_name",
        "column_name",
        "distinct_values",
        "null_rows",
        "skew_pct",
        "joins_served",
    )


def distribution_key_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a layout for each table, deriving the bucket count from the data size."""
    shop = Shop.from_export(spark, data_dir)
    return advice.recommend_layouts(
        shop, bucket_count_for(*[shop[table] for table in TABLES])
    )


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent distribution key values in each fact table."""
    return keys.find_hot_keys(Shop.from_export(spark, data_dir))


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key boundaries that split each fact table into 16 ranges of equal row count."""
    return keys.estimate_split_points(Shop.from_export(spark, data_dir))
