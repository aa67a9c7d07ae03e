"""Extract a sample of a large shop dataset for testing layouts and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from tillhouse.operators.skew import is_sampled, join_skewed_lookup
from tillhouse.reports.facts import SESSION
from tillhouse.schema import ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SESSIONS, TableSpec
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import Warehouse


def extract_sessions(
    shop: Shop, target: Warehouse, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write a random sample of sessions with all their pageviews, orders, items and refunds.

    Sampling uses a hash of the session id, so it is deterministic for a given seed, and pageviews
    and orders can be filtered on read, before any join. Duplicate rows are removed.
    """
    in_sample = is_sampled(xxhash64(SESSION, lit(seed)), fraction)

    def write_sample(table: TableSpec, parent: TableSpec | None = None) -> None:
        source_df = (
            shop[table].filter(in_sample)
            if SESSION in table.column_names
            else shop[table]
        )
        df = source_df.distinct()
        if parent:
            parent_keys = target.table(parent.name).select(parent.primary_key)
            df = join_skewed_lookup(
                df, parent_keys, [parent.primary_key], table.primary_key, "left_semi"
            )
        layout = target.layout_by(table.layout_key)
        target.replace(
            table.name, df.select(table.column_names), layout, sized_by=source_df
        )

    write_sample(SESSIONS)
    run_in_parallel(
        target.spark,
        lambda table: write_sample(table, parent=SESSIONS),
        [PAGEVIEWS, ORDERS],
    )
    run_in_parallel(
        target.spark, lambda table: write_sample(table, parent=ORDERS), [ITEMS, REFUNDS]
    )


def rows_per_session(shop: Shop) -> DataFrame:
    """Count pageviews, orders, items and refunds per session. Assumes deduplicated tables."""

    def count_by_key(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.groupBy(key).agg(count("*").alias(alias))

    order_counts = (
        shop.orders.join(
            count_by_key(shop.items, "order_id", "items"), "order_id", "left"
        )
        .join(count_by_key(shop.refunds, "order_id", "refunds"), "order_id", "left")
        .groupBy(SESSION)
        .agg(
            count("*").alias("orders"),
            F.sum("items").alias("items"),
            F.sum("refunds").alias("refunds"),
        )
    )
    return (
        shop.sessions.select(SESSION)
        .join(count_by_key(shop.pageviews, SESSION, "pageviews"), SESSION, "left")
        .join(order_counts, SESSION, "left")
        .fillna(0)
    )
