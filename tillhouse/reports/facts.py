"""Transformations shared by several reports.

Rows with the same id are exact duplicates, so `distinct` over the id and the required columns
deduplicates them. Child rows are aggregated per parent before joining, so a hot key has one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillhouse.functions.numbers import total_or_zero
from tillhouse.operators.sequences import first_after, with_running
from tillhouse.operators.skew import join_copartitioned

SESSION = "website_session_id"
PAGE_ORDER = ("created_at", "website_pageview_id")
ITEM_KEY = ["order_id", "order_item_id"]


def deduplicate_sessions(sessions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per session, partitioned by session id and ready to join on it."""
    return sessions.select(SESSION, *columns).dropDuplicates([SESSION])


def with_order_counts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `orders`, the number of distinct orders placed in each session."""
    order_counts = (
        orders.select("order_id", SESSION).distinct().groupBy(SESSION).count()
    )
    return join_copartitioned(sessions, order_counts, SESSION, "left").select(
        *sessions.columns, zeroifnull("count").alias("orders")
    )


def with_order_totals(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `orders` and `revenue`, aggregated over the distinct orders placed in each session."""
    order_totals = (
        orders.select("order_id", SESSION, "price_usd")
        .distinct()
        .groupBy(SESSION)
        .agg(count("*").alias("orders"), F.sum("price_usd").alias("revenue"))
    )
    return join_copartitioned(sessions, order_totals, SESSION, "left").withColumns(
        {"orders": zeroifnull("orders"), "revenue": total_or_zero("revenue")}
    )


def with_refund_totals(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add `refund_count` and `refunded` from distinct refunds, joined on order id and item id."""
    refund_totals = (
        refunds.select("order_item_refund_id", *ITEM_KEY, "refund_amount_usd")
        .distinct()
        .groupBy(ITEM_KEY)
        .agg(
            count("*").alias("refund_count"),
            F.sum("refund_amount_usd").alias("refunded"),
        )
    )
    return items.join(refund_totals, ITEM_KEY, "left").withColumns(
        {
            "refund_count": zeroifnull("refund_count"),
            "refunded": total_or_zero("refunded"),
        }
    )


def complete_pageviews(pageviews: DataFrame) -> DataFrame:
    """Return distinct pageviews with a non-null id, session id, timestamp and URL."""
    columns = [SESSION, *PAGE_ORDER, "pageview_url"]
    return filter_not_null(pageviews.select(columns), *columns).distinct()


def with_next_page(pageviews: DataFrame, column: str) -> DataFrame:
    """Return complete pageviews with `following`: `column` from the session's next pageview."""
    return with_running(
        complete_pageviews(pageviews),
        [SESSION],
        PAGE_ORDER,
        following=first_after(col(column)),
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
