"""Recommend a layout for each table from its distribution key statistics.

The cost model has two components, both measured in rows. Shuffle cost: each frequent join shuffles
all rows of any side that is not bucketed by the join key. Skew cost: scan time is determined by the
largest bucket, so every bucket is costed at that size. The recommendation is the combination of
keys with the lowest total cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from tillhouse.audits.keys import evaluate_key_candidates
from tillhouse.operators.frames import estimated_bytes, create_small_dataframe
from tillhouse.schema import FACT_TABLES, JOINS, TABLES, JoinSpec, TableSpec
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import Layout, Policy

_ADVICE_DDL = (
    "table_name string, layout string, layout_key string, bucket_count int, row_count bigint,"
    " local_joins int, moved_joins int, largest_to_mean double, reason string"
)


@dataclass(frozen=True)
class _LayoutOption:
    layout: Layout
    rows: int
    largest_to_mean: float = 1.0


_LayoutAssignment = dict[TableSpec, _LayoutOption]


def recommend_layouts(
    shop: Shop,
    buckets: int,
    tables: Sequence[TableSpec] = TABLES,
    joins: Sequence[JoinSpec] = JOINS,
    max_replicated_bytes: int = 10 * 2**20,
) -> DataFrame:
    """Return one row per table with its recommended layout, join and skew metrics and rationale."""
    key_stats_df = evaluate_key_candidates(shop, buckets, tables, joins)
    candidates = sorted(
        key_stats_df.collect(), key=lambda key: (-key.distinct_values, key.column_name)
    )

    def list_layout_options(table: TableSpec) -> list[_LayoutOption]:
        keys = [key for key in candidates if key.table_name == table.name]
        row_count = keys[0].total_rows
        # Never replicate fact tables: they may be small now, but they grow with traffic.
        if (
            table not in FACT_TABLES
            and estimated_bytes(shop[table]) <= max_replicated_bytes
        ):
            return [_LayoutOption(Layout.replicated(), row_count)]
        hash_options = [
            _LayoutOption(
                Layout.hashed(key.column_name, buckets),
                row_count,
                key.largest_bucket * buckets / row_count if row_count else 1.0,
            )
            for key in keys
        ]
        return [*hash_options, _LayoutOption(Layout.random(buckets), row_count)]

    assignments = (
        dict(zip(tables, options))
        for options in product(*map(list_layout_options, tables))
    )
    best_assignment = min(
        assignments, key=lambda assignment: _estimate_cost(assignment, joins)
    )
    recommendations = [
        _build_recommendation_row(table, best_assignment, joins) for table in tables
    ]
    return create_small_dataframe(
        key_stats_df.sparkSession, recommendations, _ADVICE_DDL
    )


def _get_shuffled_sides(
    join: JoinSpec, assignment: _LayoutAssignment
) -> list[TableSpec]:
    """Return the sides that need a shuffle, using the join key that shuffles the fewest rows."""
    sides = (join.left, join.right)
    if any(assignment[side].layout.policy == Policy.REPLICATED for side in sides):
        return []
    shuffle_options = (
        [s for s in sides if assignment[s].layout.key != join_key]
        for join_key in join.columns
    )
    return min(
        shuffle_options,
        key=lambda shuffled: (
            sum(assignment[side].rows for side in shuffled),
            len(shuffled),
        ),
    )


def _estimate_cost(
    assignment: _LayoutAssignment, joins: Sequence[JoinSpec]
) -> tuple[float, int]:
    shuffled_sides = [
        side for join in joins for side in _get_shuffled_sides(join, assignment)
    ]
    skew_cost = sum(
        option.rows * (option.largest_to_mean - 1) for option in assignment.values()
    )
    return sum(assignment[side].rows for side in shuffled_sides) + skew_cost, len(
        shuffled_sides
    )


def _build_recommendation_row(
    table: TableSpec, assignment: _LayoutAssignment, joins: Sequence[JoinSpec]
) -> tuple:
    option = assignment[table]
    local_joins, shuffled_joins = [], []
    for join in joins:
        if table in (join.left, join.right):
            other_table = join.right if join.left == table else join.left
            (
                shuffled_joins
                if table in _get_shuffled_sides(join, assignment)
                else local_joins
            ).append(other_table.name)

    reasons = {
        Policy.REPLICATED: ["small enough to send to every worker"],
        Policy.RANDOM: [
            "no key saves more movement than its uneven buckets would cost"
        ],
        Policy.HASH: [f"largest bucket is {option.largest_to_mean:.2f} times the mean"],
    }[option.layout.policy]
    if local_joins:
        reasons.append(f"stays in place when joined with {' and '.join(local_joins)}")
    if shuffled_joins:
        reasons.append(f"moves when joined with {' and '.join(shuffled_joins)}")
    return (
        table.name,
        option.layout.policy.value,
        option.layout.key,
        option.layout.buckets,
        option.rows,
        len(local_joins),
        len(shuffled_joins),
        option.largest_to_mean,
        "; ".join(reasons),
    )
