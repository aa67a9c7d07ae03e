"""Skew-resistant running aggregates over ordered groups of any size.

A window function sends a whole group to one task, and a single crawler session or shared user ID
can account for a third of a table. Groups are therefore split into contiguous chunks, using a
bounded sample of rows as boundaries. Windows run within each chunk, and the carry-over from other
chunks is computed from one summary row per chunk. Results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    getbit,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.operators.skew import join_null_safe, sample_for_skew, skew_sample_size

_CHUNK = "_piece"
_IS_BOUNDARY = "_is_cut"
_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over all rows preceding, or all rows following, the current row.

    `fold` aggregates ordered values, farthest first. `summarize` computes the same result from
    unordered values and their positions. `combine` merges the aggregate within the row's chunk
    with the aggregate over the preceding or following chunks.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_back: bool = True

    def over(self, value: Column, by: Sequence[str], order: Sequence[str]) -> Column:
        direction = asc if self.looks_back else desc
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over preceding rows, returning 0 if there are none."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda local, carry_over: zeroifnull(local) + zeroifnull(carry_over),
    )


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over following rows, returning 0 if there are none."""
    return replace(sum_before(value), looks_back=False)


def count_before() -> RunningAggregate:
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Find the maximum value in preceding rows."""
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), greatest)


def last_before(value: Column) -> RunningAggregate:
    """Find the last non-null value in preceding rows."""
    return _nearest(value, max_by, looks_back=True)


def first_after(value: Column) -> RunningAggregate:
    """Find the first non-null value in following rows."""
    return _nearest(value, min_by, looks_back=False)


def _nearest(
    value: Column, agg_fn: Callable[[Column, Column], Column], looks_back: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, position: agg_fn(
            values, when(values.isNotNull(), position)
        ),
        combine=coalesce,
        looks_back=looks_back,
    )


def with_running(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to rows grouped by `by`, which may be empty, and sorted by `order`.

    The last `order` column must break all ties; it is normally the row ID. `rows` is read more than
    once, so materialize it first if it is expensive to compute.
    """
    if not by:
        # The optimizer would constant-fold a literal group key and leave the joins without a key.
        constant_key = least(F.abs(F.hash(order[-1]).cast("bigint")), lit(0))
        keyed = rows.withColumn("_group", constant_key)
        return with_running(keyed, ["_group"], order, **columns).drop("_group")

    chunked = _split_into_chunks(rows, by, order)
    chunk_keys = [*by, _CHUNK]
    position = struct(*order)
    summaries = (
        chunked.filter(_IS_BOUNDARY)
        .groupBy(*chunk_keys)
        .agg(
            *[
                agg.summarize(agg.value, position).alias(name)
                for name, agg in columns.items()
            ]
        )
    )
    carry_over = summaries.select(
        *chunk_keys,
        *[
            agg.over(col(name), by, [_CHUNK]).alias(f"_{name}")
            for name, agg in columns.items()
        ],
    )
    within_chunk = chunked.withColumns(
        {name: agg.over(agg.value, chunk_keys, order) for name, agg in columns.items()}
    )
    # Each sampled row borders at most two chunks, which bounds the broadcast size.
    return join_null_safe(
        within_chunk, broadcast(carry_over), chunk_keys, "left"
    ).select(
        *rows.columns,
        *[
            agg.combine(col(name), col(f"_{name}")).alias(name)
            for name, agg in columns.items()
        ],
    )


def mark_median(
    histogram: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add `is_median` to a table with one row per group and value. Null values have zero weight.

    The middle one or two rows of each group are flagged, so their mean is the weighted median.
    """
    row_weight = when(col(value).isNotNull(), col(weight))
    cumulative = with_running(
        histogram,
        by,
        [value],
        below=sum_before(row_weight),
        above=sum_after(row_weight),
    )
    is_median = F.abs(col("below") - col("above")) <= row_weight
    return cumulative.select(
        *histogram.columns, is_median.eqNullSafe(True).alias("is_median")
    )


def steps_passed(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], steps: Sequence[Column]
) -> DataFrame:
    """Count the funnel steps that each group completes in order, as `steps_passed`.

    Matching rows need not be adjacent, each row satisfies at most one step, and duplicates count
    once. Groups that match no step are omitted.

    A run of rows is summarized as a transition table from steps completed before it (0, 1, 2...)
    to steps completed after it. These tables are built for blocks of bounded size, then composed.
    """
    step_mask = sum(when(step, 1 << i).otherwise(0) for i, step in enumerate(steps))
    events = (
        rows.select(*by, *order, step_mask.alias("_meets"))
        .filter(col("_meets") > 0)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(*by, _CHUNK).orderBy(*order))
    numbered = _split_into_chunks(events, by, order).withColumn("_number", row_number)
    initial_states = sequence(lit(0), lit(len(steps)))

    def compose_transitions(
        order_col: str, value_col: str, advance: Callable[[Column, Column], Column]
    ) -> Column:
        sorted_values = sort_array(collect_list(struct(order_col, value_col)))[
            value_col
        ]
        return aggregate(
            sorted_values,
            initial_states,
            lambda acc, x: transform(acc, lambda state: advance(state, x)),
        ).alias("_exits")

    block = floor(col("_number") / _ROWS_PER_BLOCK).alias("_block")
    return (
        numbered.groupBy(*by, _CHUNK, block)
        .agg(
            compose_transitions(
                "_number", "_meets", lambda state, mask: state + getbit(mask, state)
            )
        )
        .groupBy(*by, _CHUNK)
        .agg(
            compose_transitions(
                "_block", "_exits", lambda state, transitions: transitions[state]
            )
        )
        .groupBy(*by)
        .agg(
            compose_transitions(
                _CHUNK, "_exits", lambda state, transitions: transitions[state]
            )
        )
        .select(*by, col("_exits")[0].alias("steps_passed"))
    )


def _split_into_chunks(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a chunk index: the number of sampled rows at or before it in its group."""
    position = struct(*order)
    boundaries = (
        sample_for_skew(rows.select(*by, *order), order[-1])
        .groupBy(*by)
        .agg(sort_array(collect_list(position)).alias("_cuts"))
    )
    chunked = join_null_safe(rows, broadcast(boundaries), by, "left").withColumn(
        _CHUNK, lit(0)
    )
    # Binary search with one projection per bit. An array function would fall back from codegen and
    # copy a hot group's boundaries into each of its rows.
    for bit in reversed(range(skew_sample_size(rows.sparkSession).bit_length())):
        candidate = col(_CHUNK) + (1 << bit)
        reached_boundary = get("_cuts", candidate - 1) <= position
        chunked = chunked.withColumn(
            _CHUNK, when(reached_boundary, candidate).otherwise(col(_CHUNK))
        )
    # The optimizer traces join keys back through projections, which here would triple the
    # expression size with every bit. A generator acts as an optimization barrier.
    chunked = chunked.withColumn(_CHUNK, explode(array(_CHUNK)))
    return chunked.withColumn(_IS_BOUNDARY, col("_cuts").isNotNull()).drop("_cuts")
