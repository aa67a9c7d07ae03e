"""User journey reports across sessions and orders.

A single shared user id can account for much of the traffic. To avoid a skewed many-to-many join on
user id, sessions and orders are unioned into one timeline and processed with running aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    first,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.folders import materialize
from tillhouse.functions.numbers import sum_counts
from tillhouse.functions.times import days, seconds_between
from tillhouse.operators.frames import union_all
from tillhouse.operators.sequences import (
    count_before,
    first_after,
    last_before,
    mark_median,
    sum_before,
    with_running,
)
from tillhouse.operators.skew import join_skewed_lookup
from tillhouse.reports.facts import SESSION, filter_not_null, deduplicate_sessions
from tillhouse.sources.shop import Shop

BASKET_PAGE = "/basket"

# Tie-break order for events with the same timestamp.
_EVENT_KINDS = ("session", "pageview", "order", "refund")


def user_activity_timeline(shop: Shop) -> DataFrame:
    """Return each user's sessions, pageviews, orders and refunds, numbered chronologically from 1.

    Pageviews take their user id from the session, and refunds take theirs from the order.
    """

    def select_events(df: DataFrame, primary_key: str) -> DataFrame:
        columns = ("user_id", primary_key, "created_at")
        return filter_not_null(df, *columns).select(*columns).distinct()

    def select_child_events(
        df: DataFrame, primary_key: str, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        user_lookup = (
            filter_not_null(parent_df, "user_id")
            .select(join_key, "user_id")
            .dropDuplicates([join_key])
        )
        child_df = (
            filter_not_null(df, join_key, "created_at")
            .select(join_key, primary_key, "created_at")
            .distinct()
        )
        return join_skewed_lookup(
            child_df, user_lookup, [join_key], primary_key
        ).select("user_id", primary_key, "created_at")

    events_by_kind = [
        select_events(shop.sessions, SESSION),
        select_child_events(
            shop.pageviews, "website_pageview_id", shop.sessions, SESSION
        ),
        select_events(shop.orders, "order_id"),
        select_child_events(
            shop.refunds, "order_item_refund_id", shop.orders, "order_id"
        ),
    ]
    events = materialize(
        union_all(
            df.toDF("user_id", "event_id", "event_at").withColumn(
                "kind_no", lit(kind_index)
            )
            for kind_index, df in enumerate(events_by_kind)
        )
    )
    sort_columns = ["event_at", "kind_no", "event_id"]
    return with_running(
        events, ["user_id"], sort_columns, earlier=count_before()
    ).select(
        "user_id",
        (col("earlier") + 1).alias("event_no"),
        lit(list(_EVENT_KINDS))[col("kind_no")].alias("kind"),
        "event_id",
        "event_at",
    )


def order_attribution(
    orders: DataFrame, sessions: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return the touch count, first touch and last touch in each order's lookback window.

    A touch is a session by the buyer with a UTM source. Each order adds window start and end events
    to the timeline; its touch count is the difference between the running counts at those events.
    """
    start_kind, touch_kind, end_kind = range(3)
    distinct_orders = orders.select(
        "order_id", "user_id", "price_usd", "created_at"
    ).distinct()
    touches = deduplicate_sessions(
        filter_not_null(sessions, "user_id", "created_at", "utm_source"),
        "user_id",
        "created_at",
        "utm_source",
    ).select(
        "user_id",
        col("created_at").alias("at"),
        lit(touch_kind).alias("kind"),
        col(SESSION).alias("id"),
        struct(SESSION, "utm_source").alias("touch"),
    )
    window_bounds = array(
        struct(
            (col("created_at") - days(window_days)).alias("at"),
            lit(start_kind).alias("kind"),
        ),
        struct(col("created_at").alias("at"), lit(end_kind).alias("kind")),
    )
    boundary_events = filter_not_null(distinct_orders, "user_id", "created_at").select(
        "user_id", inline(window_bounds), col("order_id").alias("id")
    )
    touch, kind = col("touch"), col("kind")
    timeline = with_running(
        touches.unionByName(boundary_events, allowMissingColumns=True),
        ["user_id"],
        ["at", "kind", "id"],
        seen=sum_before(touch.isNotNull().cast("int")),
        latest=last_before(touch),
        upcoming=first_after(touch),
    )
    attribution = (
        timeline.filter(kind != touch_kind)
        .groupBy(col("id").alias("order_id"))
        .agg(
            (F.max("seen") - F.min("seen")).alias("touches"),
            min_by("upcoming", kind).alias("first"),
            max_by("latest", kind).alias("last"),
        )
        .filter(col("touches") > 0)
    )
    return distinct_orders.join(attribution, "order_id", "left").select(
        "order_id",
        "user_id",
        "price_usd",
        zeroifnull("touches").alias("touches"),
        col(f"first.{SESSION}").alias("first_session_id"),
        col("first.utm_source").alias("first_source"),
        col(f"last.{SESSION}").alias("last_session_id"),
        col("last.utm_source").alias("last_source"),
    )


def basket_abandonment(shop: Shop, recovery_days: int = 7) -> DataFrame:
    """Return sessions with a basket view but no order, and any next order within `recovery_days`."""
    abandoned_baskets = (
        filter_not_null(shop.pageviews, "created_at")
        .filter(col("pageview_url") == BASKET_PAGE)
        .groupBy(SESSION)
        .agg(F.max("created_at").alias("at"))
        .join(shop.orders.select(SESSION).distinct(), SESSION, "left_anti")
        .join(deduplicate_sessions(shop.sessions, "user_id"), SESSION)
        .select("user_id", "at", lit(True).alias("is_basket"), col(SESSION).alias("id"))
    )
    order_events = (
        filter_not_null(shop.orders, "user_id", "created_at")
        .select("user_id", "created_at", lit(False), "order_id")
        .distinct()
    )
    # Orders sort before baskets with the same timestamp, so only strictly later orders match.
    timeline = with_running(
        materialize(abandoned_baskets.union(order_events)),
        ["user_id"],
        ["at", "is_basket", "id"],
        next_order=first_after(when(~col("is_basket"), struct("at", "id"))),
    )
    is_recovered = col("next_order.at") <= col("at") + days(recovery_days)
    return timeline.filter("is_basket").select(
        col("id").alias(SESSION),
        "user_id",
        col("at").alias("abandoned_at"),
        when(is_recovered, col("next_order.id")).alias("recovery_order_id"),
        when(is_recovered, col("next_order.at")).alias("recovered_at"),
    )


def time_to_first_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return users, buyers, and median hours and mean sessions to convert, by first-touch source."""
    user_sessions = deduplicate_sessions(
        filter_not_null(sessions, "user_id", "created_at"),
        "user_id",
        "created_at",
        "utm_source",
    )
    first_sessions = materialize(
        filter_not_null(sessions, "user_id", "created_at")
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("arrived_at"),
            min_by("utm_source", struct("created_at", SESSION)).alias("first_source"),
        )
    )
    order_times = orders.select("user_id", "created_at").distinct()
    first_orders = materialize(
        join_skewed_lookup(
            order_times,
            first_sessions.drop("first_source"),
            ["user_id"],
            spread_by="created_at",
        )
        .filter(col("created_at") >= col("arrived_at"))
        .groupBy("user_id")
        .agg(F.min("created_at").alias("ordered_at"))
    )
    buyers = (
        join_skewed_lookup(user_sessions, first_orders, ["user_id"], spread_by=SESSION)
        .filter(col("created_at") <= col("ordered_at"))
        .groupBy("user_id")
        .agg(first("ordered_at").alias("ordered_at"), count("*").alias("visits"))
    )
    seconds_to_order = seconds_between(col("arrived_at"), col("ordered_at")).alias(
        "wait"
    )
    histogram = materialize(
        first_sessions.join(buyers, "user_id", "left")
        .groupBy("first_source", seconds_to_order)
        .agg(count("*").alias("users"), F.sum("visits").alias("visits"))
    )
    hours_to_order = col("wait").cast("double") / 3600
    buyer_count = sum_counts(when(hours_to_order.isNotNull(), col("users")))
    return (
        mark_median(histogram, ["first_source"], "wait", weight="users")
        .groupBy("first_source")
        .agg(
            F.sum("users").alias("users"),
            buyer_count.alias("buyers"),
            avg(when(col("is_median"), hours_to_order)).alias("median_hours"),
            try_divide(F.sum("visits"), buyer_count).alias("mean_sessions"),
        )
    )
