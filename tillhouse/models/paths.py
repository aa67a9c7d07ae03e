"""Markov chain attribution of conversions to pages and traffic sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    substr,
    try_divide,
    when,
)

from tillhouse.folders import materialize
from tillhouse.operators.markov import START, MarkovChain, truncate_paths_at_conversion
from tillhouse.reports.facts import (
    PAGE_ORDER,
    SESSION,
    complete_pageviews,
    filter_not_null,
    deduplicate_sessions,
    with_order_counts,
)


def page_purchase_probability(
    pageviews: DataFrame, goal_url: str = "/confirmation"
) -> DataFrame:
    """Estimate the probability of reaching `goal_url` from each page, using observed transitions.

    Pageviews after a session's first conversion are excluded.
    """
    is_goal = col("pageview_url") == goal_url
    views = complete_pageviews(pageviews).select(
        SESSION, *PAGE_ORDER, _encode_state("pageview_url"), is_goal.alias("wins")
    )
    chain = MarkovChain.from_paths(
        truncate_paths_at_conversion(views, [SESSION], PAGE_ORDER)
    )
    pages = chain.states.filter(col("state") != START)
    return pages.join(chain.win_chances(), "state").select(
        _decode_state().alias("pageview_url"),
        col("visits").alias("views"),
        col("win").alias("purchase_probability"),
    )


def source_removal_effect(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute, per source, the share of purchases lost if every journey reaching it ended there.

    A journey is a user's sessions up to their first order. Untagged sessions count as a source.
    """
    unique_sessions = deduplicate_sessions(
        filter_not_null(sessions, "user_id", "created_at"),
        "user_id",
        "created_at",
        "utm_source",
    )
    has_ordered = col("orders") > 0
    events = with_order_counts(unique_sessions, orders).select(
        "user_id",
        "created_at",
        SESSION,
        _encode_state("utm_source"),
        has_ordered.alias("wins"),
    )
    paths = materialize(
        truncate_paths_at_conversion(
            materialize(events), ["user_id"], ["created_at", SESSION]
        )
    )
    journey_counts = paths.groupBy("state").agg(
        count_distinct("user_id").alias("journeys")
    )
    return journey_counts.join(
        MarkovChain.from_paths(paths).win_chances_without(), "state"
    ).select(
        _decode_state().alias("utm_source"),
        "journeys",
        col("base").alias("base_probability"),
        col("without").alias("probability_without"),
        (1 - try_divide("without", "base")).alias("removal_effect"),
    )


def _encode_state(column: str) -> Column:
    """Encode a column as a state, prefixed to avoid collisions with the null and start states."""
    return coalesce(concat(lit("="), column), lit("null")).alias("state")


def _decode_state() -> Column:
    return when(col("state").startswith("="), substr("state", lit(2)))
