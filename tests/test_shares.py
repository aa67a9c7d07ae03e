"""Test that task count, not task size, grows with the input and that results are unchanged."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tests.support import (
    assert_same_rows,
    collect_sorted,
    get_executed_plan,
    run_reference_sql,
    get_shuffle_metric,
    write_export,
)
from tillhouse.audits.advice import recommend_layouts
from tillhouse.audits.keys import evaluate_key_candidates
from tillhouse.catalogue import QUERIES
from tillhouse.folders import generate_unique_name
from tillhouse.operators.shares import (
    ROWS_PER_TASK_SETTING,
    aggregate_balanced,
    distinct_balanced,
)
from tillhouse.plans.incremental import deduplicate_table
from tillhouse.schema import ORDERS, PAGEVIEWS, SESSIONS
from tillhouse.session import settings
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import Layout

ROWS_PER_TASK = 500
PAGEVIEW_COUNT = 8_000
# The file open cost is Spark's minimum split size, and its default exceeds the test file sizes.
ZERO_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": 0}


@pytest.fixture(autouse=True)
def small_shares(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: ROWS_PER_TASK}):
        yield


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write an export with hot session and user ids, null foreign keys, orphans and duplicates."""

    def timestamp(n: int) -> datetime | None:
        return datetime(2024, 3, 1) + timedelta(minutes=7 * n) if n % 97 else None

    def foreign_key(n: int) -> int | None:
        return {0: 7, 1: None}.get(n % 10, n // 2)

    sessions = [
        (
            n,
            timestamp(n),
            foreign_key(n),
            0,
            [None, "ads", "mail"][n % 3],
            [None, "spring"][n % 2],
            f"{n % 7}",
        )
        for n in range(3_900)
    ]
    views = [
        (n, timestamp(n), foreign_key(n), f"/{n % 5}") for n in range(PAGEVIEW_COUNT)
    ]
    orders = [
        (n, timestamp(n), foreign_key(9 * n), n, 1, 1, Decimal("9.99"))
        for n in range(900)
    ]
    tables = {SESSIONS: sessions, PAGEVIEWS: views, ORDERS: orders}
    with_duplicates = {
        table: rows + rows[:50] + rows[:1] * 300 for table, rows in tables.items()
    }
    return write_export(tmp_path_factory.mktemp("busy"), with_duplicates)


def get_max_shuffle_partitions(df) -> int:
    """Return the largest explicit repartition count in the executed plan, or 0 if there is none."""
    counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(df))
    return max(map(int, counts), default=0)


def write_sparse_export(folder, pageview_count: int) -> str:
    """Write pageviews with sparse ids, a hot session and null session ids in many row groups."""
    session_overrides = {0: 7, 1: None}
    rows = [
        (n * 7_919 - 10**6, None, session_overrides.get(n % 10, n**3 % 10**9))
        for n in range(pageview_count)
    ]
    write_export(folder, {PAGEVIEWS: rows})
    file = folder / f"{PAGEVIEWS.name}.parquet"
    pq.write_table(pq.read_table(file), file, row_group_size=ROWS_PER_TASK // 2)
    return str(folder)


def measure_max_task_shuffle_rows(spark, action) -> int:
    """Run the action and return the maximum number of shuffle records written by a single task."""
    context = spark.sparkContext
    job_group = generate_unique_name("measured")
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [store.taskList(stage, 0, 10**6) for job in jobs for stage in job.stageIds]
    metrics = [
        tasks.apply(n).taskMetrics() for tasks in stages for n in range(tasks.size())
    ]
    return max(
        m.get().shuffleWriteMetrics().recordsWritten() for m in metrics if m.isDefined()
    )


def assert_correct_with_bounded_tasks(spark, name: str, data_dir: str):
    result_df = QUERIES[name](spark, data_dir)
    assert get_max_shuffle_partitions(result_df) >= 0.8 * PAGEVIEW_COUNT / ROWS_PER_TASK
    assert_same_rows(result_df.toArrow(), run_reference_sql(name, data_dir))


@pytest.mark.parametrize("count", [0, 5_000, 20_000])
def test_groups_per_task_stay_bounded_as_input_grows(spark, count):
    distinct_df = distinct_balanced(spark.range(count))
    partition_sizes = [
        size for _, size in distinct_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count
    assert max(partition_sizes, default=0) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize("misled", [False, True])
def test_hot_and_null_keys_each_form_one_group_regardless_of_sample(spark, misled):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id DIV 8 END AS key"
    df = spark.range(4_000).selectExpr(key_expr, "string(NULL) AS tag", "id")
    sizing_df = df.withColumn("key", col("id") % 2) if misled else None
    sums_df = aggregate_balanced(
        df, ["key", "tag"], F.sum("id").alias("sum"), sized_by=sizing_df
    )
    assert collect_sorted(sums_df) == collect_sorted(df.groupBy("key", "tag").sum("id"))


def test_distribution_key_profile_has_bounded_task_size(spark, busy_dir):
    assert_correct_with_bounded_tasks(spark, "distribution_key_profile", busy_dir)


def test_hash_layout_scales_bucket_count_and_uses_bucketed_scan(spark, busy_dir):
    bucketed_df = QUERIES["layout_hash"](spark, busy_dir)
    assert "Bucketed: true" in get_executed_plan(bucketed_df)
    assert (
        bucketed_df.select("bucket").distinct().count()
        >= PAGEVIEW_COUNT / ROWS_PER_TASK
    )
    grouped = spark.read.parquet(f"{busy_dir}/{PAGEVIEWS.name}.parquet").groupBy(
        bucketed_df.columns[0]
    )
    expected_df = grouped.agg(F.count("*"), count_distinct(PAGEVIEWS.primary_key))
    assert collect_sorted(bucketed_df.drop("bucket")) == collect_sorted(expected_df)


def test_layout_recommendations_are_independent_of_task_size(spark, busy_dir):
    shop = Shop.from_export(spark, busy_dir)
    assert (
        get_max_shuffle_partitions(evaluate_key_candidates(shop, 16))
        >= PAGEVIEW_COUNT / ROWS_PER_TASK
    )
    small_task_result = collect_sorted(recommend_layouts(shop, 16))
    with settings(spark, {ROWS_PER_TASK_SETTING: 10**9}):
        assert small_task_result == collect_sorted(recommend_layouts(shop, 16))


def test_daily_load_volume_has_bounded_task_size(spark, busy_dir):
    assert_correct_with_bounded_tasks(spark, "daily_load_volume", busy_dir)


def test_deduplication_uses_bucketed_scan_despite_hot_key(
    spark, warehouse, monkeypatch
):
    df = spark.range(6_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    warehouse.replace("t", df.union(df.filter("id < 100")), Layout.hashed("key", 16))
    plans, original_replace = [], warehouse.replace

    def replace_and_capture_plan(name, deduplicated_df, layout, sized_by):
        plans.append(get_executed_plan(deduplicated_df))
        return original_replace(name, deduplicated_df, layout, sized_by)

    monkeypatch.setattr(warehouse, "replace", replace_and_capture_plan)
    assert collect_sorted(deduplicate_table(warehouse, "t")) == [
        ("t", 6_100, 6_000, 100, 2)
    ]
    assert "Bucketed: true" in plans[0]
    assert collect_sorted(warehouse.table("t")) == collect_sorted(df)


def test_referential_integrity_audit_has_bounded_task_size(spark, busy_dir):
    assert_correct_with_bounded_tasks(spark, "relationship_audit", busy_dir)


def test_store_deduplicates_with_bounded_task_size(
    spark, busy_dir, warehouse, monkeypatch
):
    shop = Shop.from_export(spark, busy_dir)
    captured_dfs = []
    warehouse.store(shop, [PAGEVIEWS], distinct=True)
    assert collect_sorted(warehouse.shop.pageviews) == collect_sorted(
        shop.pageviews.distinct()
    )

    monkeypatch.setattr(
        warehouse, "replace", lambda _, df, *args, sized_by: captured_dfs.append(df)
    )
    warehouse.store(shop, [PAGEVIEWS], distinct=True)
    assert (
        get_max_shuffle_partitions(captured_dfs[0])
        >= 0.8 * PAGEVIEW_COUNT / ROWS_PER_TASK
    )


def test_per_key_splits_skewed_bucket_across_tasks(spark, warehouse):
    df = spark.range(PAGEVIEW_COUNT).selectExpr("id", "IF(id % 2 = 0, 7, id) AS key")
    warehouse.replace("t", df, Layout.hashed("key", 16))
    result_df = warehouse.per_key(
        lambda t: t.withColumn("task", spark_partition_id()), "key", "t"
    )
    partition_sizes = result_df.filter("key = 7").groupBy("task").count().collect()
    assert max(count for _, count in partition_sizes) < 1.5 * ROWS_PER_TASK
    assert collect_sorted(result_df.drop("task")) == collect_sorted(df)


def test_key_evaluation_shuffles_narrow_rows_without_expand(spark, busy_dir):
    candidates_df = evaluate_key_candidates(Shop.from_export(spark, busy_dir), 16)
    assert "Expand" not in get_executed_plan(candidates_df)
    assert (
        get_shuffle_metric(candidates_df, "dataSize")
        / get_shuffle_metric(candidates_df)
        < 32
    )


@pytest.mark.parametrize("views", [PAGEVIEW_COUNT, 3 * PAGEVIEW_COUNT])
@pytest.mark.parametrize(
    "name", ["distribution_key_advice", "distribution_key_profile"]
)
def test_key_evaluation_shuffle_rows_per_task_stay_bounded_as_input_grows(
    spark, tmp_path, name, views
):
    data_dir = write_sparse_export(tmp_path, views)
    actual = []
    with settings(spark, ZERO_OPEN_COST_CONF):
        max_task_rows = measure_max_task_shuffle_rows(
            spark, lambda: actual.extend(collect_sorted(QUERIES[name](spark, data_dir)))
        )
    assert 0 < max_task_rows <= 3 * ROWS_PER_TASK
    with settings(spark, {ROWS_PER_TASK_SETTING: 10**9}):
        assert actual == collect_sorted(QUERIES[name](spark, data_dir))


def test_warehouse_key_scan_has_bounded_task_size_and_preserves_session_conf(
    spark, tmp_path, warehouse
):
    shop = Shop.from_export(
        spark, write_sparse_export(tmp_path / "export", 2 * PAGEVIEW_COUNT)
    )
    with settings(spark, {"parquet.block.size": 2_000}):
        warehouse.store(shop, [PAGEVIEWS])
    with settings(spark, ZERO_OPEN_COST_CONF):
        original_conf = spark.conf.getAll
        candidates_df = evaluate_key_candidates(warehouse.shop, 16, [PAGEVIEWS])
        assert (
            0
            < measure_max_task_shuffle_rows(spark, candidates_df.collect)
            <= 3 * ROWS_PER_TASK
        )
        assert (
            candidates_df.sparkSession is spark and spark.conf.getAll == original_conf
        )
    assert collect_sorted(candidates_df) == collect_sorted(
        evaluate_key_candidates(shop, 16, [PAGEVIEWS])
    )
