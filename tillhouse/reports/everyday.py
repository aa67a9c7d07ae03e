"""Common queries, each built around a single relational operation.

They also show how the warehouse's SQL translates to Spark, including the pitfalls: null ordering
in sorts, decimal division, and joins on potentially skewed keys. Each function takes a
SparkSession and the directory of a Parquet export.

Duplicate rows are included in listings and counts, as in plain SQL. However, they are never
double-counted in monetary totals, and joins never multiply duplicates from both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    lit,
)

from tillhouse.functions.numbers import decimal_ratio, rounded_ratio, total_or_zero
from tillhouse.operators.skew import (
    join_copartitioned,
    join_skewed_lookup,
    left_join_children,
)
from tillhouse.reports.facts import ITEM_KEY, SESSION, deduplicate_sessions
from tillhouse.schema import ITEMS, ORDERS, PAGEVIEWS, SESSIONS
from tillhouse.sources.shop import Shop, read_export
from tillhouse.warehouse import scratch

# Projections and filters


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order item with its margin and currency."""
    margin = col("item.price_usd") - col("item.cogs_usd")
    items = read_export(spark, data_dir, ITEMS).alias("item")
    return items.select(
        "item.*", margin.alias("margin_usd"), lit("USD").alias("currency")
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with a non-null UTM source."""
    return read_export(spark, data_dir, SESSIONS).filter(col("utm_source").isNotNull())


# Joins


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join pageviews, including duplicates, to their session's device type."""
    shop = Shop.from_export(spark, data_dir)
    devices = deduplicate_sessions(shop.sessions, "device_type")
    return join_skewed_lookup(
        shop.pageviews, devices, [SESSION], spread_by="website_pageview_id"
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sessions to their orders, with nulls for sessions that have none."""
    shop = Shop.from_export(spark, data_dir)
    sessions = deduplicate_sessions(shop.sessions, "utm_source")
    orders = shop.orders.select(SESSION, "order_id", "price_usd").distinct()
    return left_join_children(sessions, orders, [SESSION], spread_by="order_id")


def join_left_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items of known products to their refunds on order id and item id."""
    shop = Shop.from_export(spark, data_dir)
    items = join_broadcast(spark, data_dir).select(
        *ITEM_KEY, "product_name", "price_usd"
    )
    refunds = shop.refunds.drop("created_at").distinct()
    return left_join_children(
        items.distinct(), refunds, ITEM_KEY, spread_by="order_item_refund_id"
    )


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join items to product names. Items are not shuffled if products can be broadcast."""
    shop = Shop.from_export(spark, data_dir)
    items = shop.items.select("product_id", *ITEM_KEY, "price_usd")
    product_names = shop.products.drop("created_at")
    return join_skewed_lookup(
        items, product_names, ["product_id"], "order_item_id", has_copies=True
    )


def join_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions to pageview counts. Both are bucketed by session; only skewed buckets shuffle."""

    def count_pageviews(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
        pageview_counts = pageviews.groupBy(SESSION).agg(count("*").alias("pageviews"))
        return join_copartitioned(
            deduplicate_sessions(sessions, "device_type"), pageview_counts, SESSION
        )

    shop = scratch.create_loaded(spark, data_dir, SESSIONS, PAGEVIEWS).shop
    return shop.per_key(count_pageviews, SESSIONS, PAGEVIEWS)


def join_redistributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to item counts. Only orders are shuffled, as they are bucketed by session."""
    shop = scratch.create_loaded(spark, data_dir, ORDERS, ITEMS).shop
    item_counts = shop.items.groupBy("order_id").agg(count("*").alias("items"))
    orders = shop.orders.select("order_id", SESSION).dropDuplicates(["order_id"])
    return join_copartitioned(orders, item_counts, "order_id")


# Aggregates


def agg_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pageview rows."""
    return read_export(spark, data_dir, PAGEVIEWS).agg(count("*").alias("row_count"))


def agg_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session rows per device type, treating null as its own group."""
    sessions = read_export(spark, data_dir, SESSIONS)
    return sessions.groupBy("device_type").agg(count("*").alias("row_count"))


def agg_count_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null UTM sources and non-null referers in session rows, per device type."""
    return (
        read_export(spark, data_dir, SESSIONS)
        .groupBy("device_type")
        .agg(
            count("utm_source").alias("tagged"), count("http_referer").alias("referred")
        )
    )


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count and exact distinct session count for each page."""
    return (
        read_export(spark, data_dir, PAGEVIEWS)
        .groupBy("pageview_url")
        .agg(count("*").alias("views"), count_distinct(SESSION).alias("sessions"))
    )


def agg_multi_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions and distinct users per UTM source."""
    return (
        read_export(spark, data_dir, SESSIONS)
        .groupBy("utm_source")
        .agg(
            count_distinct(SESSION).alias("sessions"),
            count_distinct("user_id").alias("users"),
        )
    )


def agg_sum_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum exact revenue and cost per product over distinct items; null if all values are null."""
    return (
        read_export(spark, data_dir, ITEMS)
        .select("order_item_id", "product_id", "price_usd", "cogs_usd")
        .distinct()
        .groupBy("product_id")
        .agg(F.sum("price_usd").alias("revenue"), F.sum("cogs_usd").alias("cogs"))
    )


# Sorts and unions. Reports treat null as the greatest value, which is not Spark's default.


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort products by revenue descending, nulls first."""
    return agg_sum_decimal(spark, data_dir).orderBy(desc_nulls_first("revenue"))


def sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort distinct orders oldest first, nulls last. The id spreads timestamp ties across tasks."""
    orders = read_export(spark, data_dir, ORDERS).distinct()
    return orders.orderBy(asc_nulls_last("created_at"), "order_id")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union order payments and refunds, negating the refund amounts."""
    shop = Shop.from_export(spark, data_dir)
    payments = shop.orders.select(
        lit("order").alias("kind"),
        "order_id",
        "created_at",
        col("price_usd").alias("amount"),
    )
    return payments.union(
        shop.refunds.select(
            lit("refund"), "order_id", "created_at", -col("refund_amount_usd")
        )
    )


# Arithmetic


def decimal_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of session rows that are repeat visits per source, as a decimal."""
    repeat_count = count_if(col("is_repeat_session") == 1)
    return (
        read_export(spark, data_dir, SESSIONS)
        .groupBy("utm_source")
        .agg(
            decimal_ratio(repeat_count * 100, count("*"))
            .cast("decimal(15,12)")
            .alias("repeat_pct")
        )
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average items per order by primary product, rounded half up to two decimal places."""
    avg_items = rounded_ratio(F.sum("items_purchased"), count("items_purchased"))
    orders = read_export(spark, data_dir, ORDERS)
    return orders.groupBy("primary_product_id").agg(avg_items.alias("items_per_order"))


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deduplicated refunds per order, defaulting to 0 for orders with no refunds."""
    shop = Shop.from_export(spark, data_dir)
    refunds = shop.refunds.drop("created_at", "order_item_id").distinct()
    refund_totals = refunds.groupBy("order_id").agg(
        F.sum("refund_amount_usd").alias("refunds")
    )
    orders = (
        shop.orders.select("order_id")
        .distinct()
        .join(refund_totals, "order_id", "left")
    )
    return orders.withColumn("refunds", total_or_zero("refunds"))
