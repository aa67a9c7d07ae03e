"""Test that running aggregates over chunked groups match a single pass over each full group."""

import random
import statistics
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import collect_sorted
from tillhouse.operators import sequences
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.sequences import (
    count_before,
    first_after,
    last_before,
    mark_median,
    max_before,
    steps_passed,
    sum_after,
    sum_before,
    with_running,
)
from tillhouse.session import settings

EVENTS_SCHEMA = "key string, time int, id int, value int"

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_events(null_share: float) -> list[tuple]:
    """Generate events with one hot key, a null key, many rare keys, and tied and null times."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(80)}"]),
            rng.choice([None, *range(12)]),
            row_id,
            None if rng.random() < null_share else rng.randrange(-5, 20),
        )
        for row_id in range(900)
    ]


def group_and_sort_events(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-1 if row[1] is None else row[1], row[2])):
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("null_share", [0.2, 0.97])
def test_running_aggregates_match_python_reference(spark, null_share):
    rows = generate_events(null_share)
    value = col("value")
    expected = []
    for group in group_and_sort_events(rows).values():
        for index, row in enumerate(group):
            preceding = [r[3] for r in group[:index] if r[3] is not None]
            following = [r[3] for r in group[index + 1 :] if r[3] is not None]
            lag_lead = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            sums = sum(preceding), sum(following)
            expected.append(
                (*row, index, *sums, max(preceding, default=None), *lag_lead)
            )

    actual_df = with_running(
        create_small_dataframe(spark, rows, EVENTS_SCHEMA),
        ["key"],
        ["time", "id"],
        place=count_before(),
        before=sum_before(value),
        after=sum_after(value),
        peak=max_before(value),
        previous=last_before(value),
        following=first_after(value),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected)


def test_empty_partition_keys_treat_table_as_one_group(spark):
    numbered_df = with_running(spark.range(500), [], ["id"], place=count_before())
    assert collect_sorted(numbered_df) == collect_sorted(
        (number, number) for number in range(500)
    )


def test_group_with_identical_times_is_split_into_chunks(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CAST(id DIV 20000 AS INT) AS key", "5 AS time"
    )
    chunked_df = sequences._split_into_chunks(df, ["key"], ["time", "id"])
    assert (
        max(row["count"] for row in chunked_df.groupBy("_piece").count().collect())
        < 2_000
    )


def test_marked_values_average_to_the_median(spark):
    rows = generate_events(null_share=0.2)
    counts = [
        (*entry, count) for entry, count in Counter((r[0], r[3]) for r in rows).items()
    ]
    histogram_df = create_small_dataframe(
        spark, counts, "key string, value int, rows bigint"
    )
    median_df = mark_median(histogram_df, ["key"], "value", weight="rows").filter(
        "is_median"
    )

    values_by_key = {
        key: [r[3] for r in group if r[3] is not None]
        for key, group in group_and_sort_events(rows).items()
    }
    expected = {
        key: statistics.median(values)
        for key, values in values_by_key.items()
        if values
    }
    assert dict(median_df.groupBy("key").avg("value").collect()) == expected


def test_funnel_steps_match_in_order_across_blocks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_ROWS_PER_BLOCK", 2)
    rows = generate_events(null_share=0)
    steps = [
        range(-5, 10),
        range(5, 20),
        range(5, 20),
        [1],
        [2],
        [3],
        [3],
        [4],
        [5],
        [6],
        [7],
        [8],
    ]
    expected = {}
    for key, group in group_and_sort_events(rows).items():
        completed = 0
        for row in group:
            completed += completed < len(steps) and row[3] in steps[completed]
        expected[key] = completed

    duplicated_df = create_small_dataframe(spark, rows + rows, EVENTS_SCHEMA)
    conditions = [col("value").isin(list(step)) for step in steps]
    actual_df = steps_passed(duplicated_df, ["key"], ["time", "id"], conditions)
    assert dict(actual_df.collect()) == expected


def test_planning_time_stays_bounded_with_many_shuffle_partitions(spark):
    def measure_planning_seconds(partitions: int) -> float:
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            df = spark.range(1_000).withColumn("key", col("id") % 3)
            numbered_df = with_running(df, ["key"], ["id"], earlier=count_before())
            start = time.perf_counter()
            numbered_df._jdf.queryExecution().optimizedPlan()
            return time.perf_counter() - start

    baseline_seconds, scaled_seconds = (
        min(measure_planning_seconds(count) for _ in range(3)) for count in (4, 1_000)
    )
    assert scaled_seconds < 10 * baseline_seconds + 1
