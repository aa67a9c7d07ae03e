"""Streaming jobs that incrementally maintain summary tables.

Each job computes partial aggregates for a micro-batch and merges them with the stored rows for
the same keys. Merges use only sum, min and max, so results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, struct

from tillhouse.folders import materialized
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.functions.times import date_of, epoch_seconds, hour_of, seconds_between
from tillhouse.operators.skew import filter_to_batch_keys
from tillhouse.reports.facts import SESSION, filter_not_null, deduplicate_sessions
from tillhouse.streaming.batches import StreamJob, deduplicate_stream
from tillhouse.streaming.tables import BatchTable, KeyedTable
from tillhouse.warehouse import Warehouse

_TRAFFIC_DDL = (
    "hour_start timestamp_ntz, device_type string,"
    " total_pageviews bigint, total_sessions bigint, avg_pv decimal(20,2)"
)
_SESSION_HOURS_DDL = "website_session_id bigint, hour_start timestamp_ntz"
_SALES_DDL = (
    "sale_date date, product_name string, items_sold bigint, revenue decimal(20,2)"
)
_VISITS_DDL = (
    "website_session_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz,"
    " pageviews bigint"
)
_PROFILES_DDL = (
    "user_id bigint, sessions bigint,"
    " first_seen timestamp_ntz, first_session_id bigint, first_source string,"
    " last_seen timestamp_ntz, last_session_id bigint, last_device string"
)


def hourly_device_traffic(
    pageviews: DataFrame,
    sessions: DataFrame,
    warehouse: Warehouse,
    name: str = "hourly_traffic",
) -> StreamJob:
    """Maintain pageviews, exact distinct sessions and their ratio per hour and device type.

    `sessions` is a static table. The (session, hour) pairs already counted are also stored, so
    pageviews in later batches do not double-count a session.
    """
    hourly_pageviews = filter_not_null(pageviews, SESSION, "created_at").select(
        "website_pageview_id", SESSION, hour_of("created_at").alias("hour_start")
    )
    session_hour_key = [SESSION, "hour_start"]
    layout = warehouse.layout_by(SESSION)
    counted_table = BatchTable(
        warehouse, f"{name}_counted", _SESSION_HOURS_DDL, layout, compact_after=32
    )
    key = ["hour_start", "device_type"]
    traffic_table = KeyedTable(warehouse, name, _TRAFFIC_DDL, key)

    def aggregate_traffic(df: DataFrame) -> DataFrame:
        total_pageviews = F.sum("total_pageviews")
        total_sessions = F.sum("total_sessions")
        return df.groupBy(key).agg(
            total_pageviews.alias("total_pageviews"),
            total_sessions.alias("total_sessions"),
            rounded_ratio(total_pageviews, total_sessions).alias("avg_pv"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.select(*session_hour_key, lit(1).alias("views"))
        if batch_id:
            counted_df = filter_to_batch_keys(
                counted_table.before(batch_id), batch_df, session_hour_key
            )
            counts_df = counts_df.unionByName(counted_df.withColumn("views", lit(0)))
        counts_df = counts_df.groupBy(session_hour_key).agg(
            F.sum("views").alias("total_pageviews"),
            F.min("views").alias("total_sessions"),
        )
        with materialized(warehouse.spark, counts_df) as updates_df:
            counted_table.write(batch_id, updates_df.filter(col("total_sessions") == 1))
            devices_df = deduplicate_sessions(
                filter_to_batch_keys(sessions, updates_df, [SESSION]), "device_type"
            )
            traffic_table.merge(
                batch_id,
                aggregate_traffic(updates_df.join(devices_df, SESSION)),
                aggregate_traffic,
            )

    return StreamJob(
        name,
        warehouse,
        deduplicate_stream(hourly_pageviews, "website_pageview_id"),
        upsert_batch,
    )


def product_sales(
    items: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    name: str = "product_sales",
) -> StreamJob:
    """Maintain units sold and revenue per day and product name. `products` is a static table."""
    valid_items = filter_not_null(items, "created_at", "product_id").select(
        "order_item_id",
        date_of("created_at").alias("sale_date"),
        "product_id",
        "price_usd",
    )
    key = ["sale_date", "product_name"]
    sales_table = KeyedTable(warehouse, name, _SALES_DDL, key)

    def aggregate_sales(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *[F.sum(c).alias(c) for c in ("items_sold", "revenue")]
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = batch_df.groupBy("sale_date", "product_id").agg(
            count("*").alias("items_sold"), F.sum("price_usd").alias("revenue")
        )
        sales_table.merge(
            batch_id, sales_df.join(products, "product_id"), aggregate_sales
        )

    return StreamJob(
        name, warehouse, deduplicate_stream(valid_items, "order_item_id"), upsert_batch
    )


def visit_windows(
    pageviews: DataFrame,
    warehouse: Warehouse,
    name: str = "visits",
    idle_minutes: int = 30,
) -> StreamJob:
    """Maintain each session's visits: consecutive pageviews with no gap over `idle_minutes`.

    A late pageview can extend a visit or merge two, so a session's visits are replaced together.
    """
    valid_pageviews = filter_not_null(pageviews, SESSION, "created_at").drop(
        "pageview_url"
    )
    visits_table = KeyedTable(
        warehouse, name, _VISITS_DDL, [SESSION], warehouse.layout_by(SESSION)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = batch_df.selectExpr(
            SESSION,
            "created_at AS visit_start",
            "created_at AS visit_end",
            "1L AS pageviews",
        )
        visits_table.merge(
            batch_id,
            intervals_df,
            lambda df: merge_visit_intervals(df, idle_minutes * 60),
        )

    return StreamJob(
        name,
        warehouse,
        deduplicate_stream(valid_pageviews, "website_pageview_id"),
        upsert_batch,
    )


def merge_visit_intervals(intervals_df: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge a session's activity intervals that overlap or are at most `idle_seconds` apart.

    Intervals starting in the same time bin of width `idle_seconds` always merge. Pre-aggregating
    them to one row per bin bounds each window partition by its time range, even for a crawler.
    """
    agg_exprs = (
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("pageviews").alias("pageviews"),
    )
    time_bin = floor(epoch_seconds(col("visit_start")) / idle_seconds)
    window = Window.partitionBy(SESSION).orderBy("visit_start")
    max_prior_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(SESSION, time_bin)
        .agg(*agg_exprs)
        .withColumn("pause", seconds_between(max_prior_end, col("visit_start")))
        .withColumn("visit_no", count_if(col("pause") > idle_seconds).over(window))
        .groupBy(SESSION, "visit_no")
        .agg(*agg_exprs)
        .drop("visit_no")
    )


def user_profiles(
    sessions: DataFrame, warehouse: Warehouse, name: str = "user_profiles"
) -> StreamJob:
    """Maintain one row per user with their session count and first and last session details."""
    layout = warehouse.layout_by("user_id")
    profiles_table = KeyedTable(warehouse, name, _PROFILES_DDL, ["user_id"], layout)

    def aggregate_profiles(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id")
            .agg(
                F.sum("sessions").alias("sessions"),
                F.min(struct("first_seen", "first_session_id", "first_source")).alias(
                    "first"
                ),
                F.max(struct("last_seen", "last_session_id", "last_device")).alias(
                    "last"
                ),
            )
            .select("user_id", "sessions", "first.*", "last.*")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_profiles_df = batch_df.selectExpr(
            "user_id",
            "1L AS sessions",
            "created_at AS first_seen",
            f"{SESSION} AS first_session_id",
            "utm_source AS first_source",
            "created_at AS last_seen",
            f"{SESSION} AS last_session_id",
            "device_type AS last_device",
        )
        profiles_table.merge(batch_id, partial_profiles_df, aggregate_profiles)

    valid_sessions = filter_not_null(sessions, "user_id", "created_at")
    columns = (SESSION, "user_id", "created_at", "utm_source", "device_type")
    deduplicated_df = deduplicate_stream(valid_sessions.select(*columns), SESSION)
    return StreamJob(name, warehouse, deduplicated_df, upsert_batch)
