"""How many visitors there are, how many return, and what they are worth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
    months_between,
    when,
)

from tillhouse.folders import materialize
from tillhouse.functions.numbers import cast_money_total, sum_counts, sum_money
from tillhouse.functions.times import date_of, month_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import fill_missing_dates
from tillhouse.operators.sequences import sum_after, sum_before, with_running
from tillhouse.operators.skew import join_skewed_lookup
from tillhouse.reports.facts import SESSION, filter_not_null, deduplicate_sessions


def rolling_active_users(
    sessions: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For every date, the exact number of distinct users in each span of days that ends with it.

    An active date adds its user to a span's count until the span runs out or the user's next active
    date takes over. Running sums of these changes give the counts, at a cost that does not grow
    with the length of a span. The calendar bounds both windows.
    """
    date = col("activity_date")
    next_active = lead(date).over(Window.partitionBy("user_id").orderBy(date))
    stretches = (
        filter_not_null(sessions, "user_id", "created_at")
        .select("user_id", date_of("created_at").alias("activity_date"))
        .distinct()
        .select(date, least(datediff(next_active, date), lit(max(spans))).alias("idle"))
        .groupBy(date, "idle")
        .agg(count("*").alias("users"))
    )
    # Span 0 ends where it starts, and so records the arrivals.
    changes = (
        stretches.withColumn("span", explode(lit([0, *spans])))
        .groupBy(date_add(date, least("idle", "span")).alias("activity_date"))
        .agg(
            *[
                sum_counts(when(col("span") == span, col("users"))).alias(
                    f"ending_{span}"
                )
                for span in (0, *spans)
            ]
        )
    )
    arrivals = col("ending_0")
    calendar = Window.orderBy(date)
    last_active = F.max(when(arrivals > 0, date)).over(Window.partitionBy())
    counts = [
        F.sum(arrivals - col(f"ending_{span}")).over(calendar).alias(f"users_{span}d")
        for span in spans
    ]
    return (
        fill_missing_dates(changes, "activity_date")
        .select(date, *counts, last_active.alias("last_active"))
        .filter(date <= col("last_active"))
        .drop("last_active")
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Of the users first seen in each month, the share that has a session in each later month."""
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # All of a cohort is active in its own month, so that is its largest count.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        filter_not_null(sessions, "user_id", "created_at")
        .select("user_id", month_of("created_at").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def customer_lifetime_value(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each buyer's revenue less cost and refunds, with their exact rank and decile among buyers."""
    paid_back = (
        refunds.select("order_item_refund_id", "order_id", "refund_amount_usd")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("refund_amount_usd").alias("refunded"))
    )
    buyers = materialize(
        filter_not_null(orders, "user_id")
        .dropDuplicates(["order_id"])
        .join(paid_back, "order_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            sum_money("price_usd").alias("revenue"),
            sum_money("cogs_usd").alias("cogs"),
            sum_money("refunded").alias("refunds"),
        )
        .withColumn(
            "net_value", cast_money_total(col("revenue") - col("cogs") - col("refunds"))
        )
    )
    tied = col("count")
    above = col("above")
    below = col("below")
    values = buyers.groupBy("net_value").count()
    standings = with_running(
        values, [], ["net_value"], above=sum_after(tied), below=sum_before(tied)
    )
    standings = standings.withColumn("everyone", above + tied + below).select(
        "net_value",
        (above + 1).alias("value_rank"),
        expr("CAST(1 + 10 * above DIV everyone AS INT)").alias("value_decile"),
    )
    ranked = join_skewed_lookup(buyers, standings, ["net_value"], spread_by="user_id")
    return ranked.select(*buyers.columns, "value_rank", "value_decile")


def user_identity_groups(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Groups of user ids that are tied, at any remove, by one ordering in another's session."""
    visitors = deduplicate_sessions(
        filter_not_null(sessions, "user_id"), "user_id"
    ).toDF(SESSION, "a")
    buyers = (
        filter_not_null(orders, "user_id")
        .select(SESSION, col("user_id").alias("b"))
        .distinct()
    )
    members = connected_components(
        join_skewed_lookup(buyers, visitors, [SESSION], "b").select("a", "b")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_skewed_lookup(members, groups, ["component"], spread_by="node").select(
        col("node").alias("user_id"), "group_id", "group_size"
    )
