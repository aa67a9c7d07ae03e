"""Data integrity and consistency audits, needed because the warehouse enforces no constraints.

All of these audits count duplicate rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.numbers import sum_counts, sum_money
from tillhouse.operators.frames import with_labels, union_all
from tillhouse.operators.sequences import (
    count_before,
    last_before,
    sum_before,
    with_running,
)
from tillhouse.operators.shares import aggregate_balanced, distinct_balanced
from tillhouse.operators.skew import join_skewed_lookup
from tillhouse.reports.facts import SESSION, filter_not_null
from tillhouse.schema import FOREIGN_KEYS, ForeignKey
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import Shop


def relationship_audit(
    shop: Shop, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Report nulls, orphan rows, childless parents and maximum fan-out for each foreign key."""

    def audit_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        child_df = shop[foreign_key.child].select(
            col(foreign_key.child.primary_key).alias("child"),
            col(foreign_key.column).alias("id"),
        )
        parent_df = shop[foreign_key.parent].select(
            col(foreign_key.parent.primary_key).alias("id")
        )

        def union_parent_keys(df: DataFrame) -> DataFrame:
            child_keys_df = df.select("id", lit(False).alias("is_parent"))
            return child_keys_df.unionByName(
                parent_df.withColumn("is_parent", lit(True))
            )

        key_counts_df = aggregate_balanced(
            union_parent_keys(distinct_balanced(child_df)),
            ["id"],
            count_if(~col("is_parent")).alias("children"),
            bool_or("is_parent").alias("known"),
            sized_by=union_parent_keys(child_df),
        )
        child_count = col("children")
        has_key = col("id").isNotNull()
        has_parent = has_key & col("known")
        metrics_df = key_counts_df.agg(
            sum_counts(child_count).alias("child_rows"),
            sum_counts(when(~has_key, child_count)).alias("null_links"),
            sum_counts(when(has_key & ~has_parent, child_count)).alias("orphan_rows"),
            count_if(col("known") & ~(has_key & (child_count > 0))).alias(
                "childless_parents"
            ),
            zeroifnull(F.max(when(has_parent, child_count))).alias("max_children"),
        )
        return with_labels(
            metrics_df,
            child_table=foreign_key.child.name,
            child_column=foreign_key.column,
            parent_table=foreign_key.parent.name,
        )

    return union_all(
        run_in_parallel(
            shop[foreign_keys[0].child].sparkSession, audit_foreign_key, foreign_keys
        )
    )


def reconcile_order_totals(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find orders whose item count, price or cost differs from their items, and orphaned items."""
    order_totals_df = orders_df.dropDuplicates(["order_id"]).select(
        "order_id",
        lit(True).alias("placed"),
        col("items_purchased").alias("stated_count"),
        col("price_usd").alias("stated_price"),
        col("cogs_usd").alias("stated_cogs"),
    )
    item_totals_df = (
        filter_not_null(items_df, "order_id")
        .select("order_item_id", "order_id", "price_usd", "cogs_usd")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            sum_money("price_usd").alias("item_price"),
            sum_money("cogs_usd").alias("item_cogs"),
        )
    )
    column_pairs = [
        (f"stated_{metric}", f"item_{metric}") for metric in ("count", "price", "cogs")
    ]
    totals_match = expr(
        " AND ".join(f"{left} <=> {right}" for left, right in column_pairs)
    )
    problem = (
        when(col("item_count").isNull(), "no_items")
        .when(col("placed").isNull(), "no_order")
        .when(~totals_match, "mismatch")
    )
    return (
        order_totals_df.join(item_totals_df, "order_id", "full")
        .select(
            "order_id",
            problem.alias("problem"),
            *[name for pair in column_pairs for name in pair],
        )
        .filter(col("problem").isNotNull())
    )


def find_refund_anomalies(refunds_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return one row for each validation check that a refund fails."""
    refund_id = "order_item_refund_id"
    amount = col("refund_amount_usd")
    refund_history_df = with_running(
        refunds_df.distinct(),
        ["order_item_id"],
        [refund_id],
        paid_earlier=sum_before(amount),
    )
    item_lookup_df = items_df.dropDuplicates(["order_item_id"]).select(
        "order_item_id", struct("order_id", "created_at", "price_usd").alias("item")
    )
    item = col("item")
    checks = {
        "bad_amount": amount.isNull() | (amount <= 0),
        "unknown_item": item.isNull(),
        "wrong_order": item.isNotNull() & ~col("order_id").eqNullSafe(item["order_id"]),
        "before_sale": col("created_at") < item["created_at"],
        "over_refunded": col("paid_earlier") + zeroifnull(amount) > item["price_usd"],
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return join_skewed_lookup(
        refund_history_df, item_lookup_df, ["order_item_id"], refund_id, "left"
    ).select(
        refund_id, explode(failed_checks).alias("problem"), "order_item_id", amount
    )


def audit_repeat_flags(sessions_df: DataFrame) -> DataFrame:
    """Find sessions whose `is_repeat_session` flag is inconsistent with the user's history."""
    history_df = with_running(
        filter_not_null(sessions_df, "user_id", "created_at")
        .select(SESSION, "user_id", "created_at", "is_repeat_session")
        .distinct(),
        ["user_id"],
        ["created_at", SESSION],
        earlier=count_before(),
        previous_session_id=last_before(col(SESSION)),
    )
    expected_flag = (col("earlier") > 0).cast("int")
    return history_df.filter(
        ~col("is_repeat_session").eqNullSafe(expected_flag)
    ).select(
        SESSION,
        "user_id",
        (col("earlier") + 1).alias("session_no"),
        "is_repeat_session",
        expected_flag.alias("expected_flag"),
        "previous_session_id",
    )
