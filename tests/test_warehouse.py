from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, spark_partition_id

from tests.support import collect_sorted, get_executed_plan, collect_tuples
from tillhouse.operators.frames import compare_rows, create_small_dataframe
from tillhouse.operators.shares import ROWS_PER_TASK_SETTING
from tillhouse.plans import layouts, queries
from tillhouse.schema import FACT_TABLES
from tillhouse.session import settings
from tillhouse.sources.shop import read_export
from tillhouse.warehouse import Layout, Policy, Warehouse, bucket_count_for


class SimulatedFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise SimulatedFailure


@pytest.fixture
def rows(spark):
    return spark.range(400).selectExpr(
        "id DIV 2 AS id", "nullif(id DIV 2 % 37, 0) AS key"
    )


def list_versions(warehouse: Warehouse, table_name: str) -> set[Path]:
    return set(Path(warehouse.root.removeprefix("file:"), table_name).iterdir())


def assert_keys_in_expected_buckets(warehouse: Warehouse, table_name: str):
    layout = warehouse.layout(table_name)
    expected_bucket = pmod(F.hash(layout.key), lit(layout.buckets))
    assert (
        warehouse.table_with_buckets(table_name)
        .filter(col("bucket") != expected_bucket)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "layout",
    [Layout.hashed("key", 3), Layout.random(5), Layout.replicated(), Layout()],
    ids=str,
)
def test_rows_and_layout_persist_across_sessions(warehouse, rows, layout):
    warehouse.replace("t", rows, layout)
    reader = Warehouse(
        warehouse.spark.newSession(), warehouse.database, warehouse.root, buckets=1
    )
    assert reader.layout("t") == layout
    assert collect_sorted(reader.table("t")) == collect_sorted(rows)


def test_invalid_layouts_are_rejected():
    with pytest.raises(ValueError):
        Layout.random(0)
    with pytest.raises(ValueError):
        Layout(Policy.HASH)


def test_bucket_count_scales_with_data_size(spark):
    assert bucket_count_for(spark.range(10)) == 4
    assert bucket_count_for(spark.range(10), spark.range(10**10)) == 512
    assert bucket_count_for(spark.range(10**15)) == 65_536


def test_append_resolves_columns_by_position_and_casts_before_hashing(spark, warehouse):
    warehouse.create("t", "key bigint, label string", Layout.hashed("key", 4))
    int_keys_df = spark.range(50).selectExpr("CAST(id AS INT) AS label", "'x' AS key")
    warehouse.append("t", int_keys_df)
    warehouse.append("t", int_keys_df)
    assert collect_sorted(warehouse.table("t")) == collect_sorted(
        [(key, "x") for key in range(50)] * 2
    )
    assert_keys_in_expected_buckets(warehouse, "t")


def test_failed_write_preserves_existing_table(warehouse, rows):
    warehouse.replace("t", rows, Layout.hashed("key", 4))
    with pytest.raises(PySparkException):
        warehouse.replace("t", rows.selectExpr("id", "1 DIV (id - 150) AS key"))
    assert collect_sorted(warehouse.table("t")) == collect_sorted(rows)
    assert warehouse.replace("t", rows.limit(3)).count() == 3


def test_interrupted_swap_recovers_to_new_table(warehouse, rows, monkeypatch):
    warehouse.replace("t", rows, Layout.hashed("key", 4))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Warehouse, "_promote_successor", stop)
        warehouse.change_layout("t", Layout.hashed("id", 4))

    restarted = Warehouse(
        warehouse.spark, warehouse.database, warehouse.root, buckets=4
    )
    assert restarted.layout("t").key == "id"
    assert collect_sorted(restarted.table("t")) == collect_sorted(rows)


def test_rekey_redistributes_rows_refreshes_statistics_and_rolls_back_on_failure(
    warehouse, rows
):
    warehouse.replace("t", rows, Layout.hashed("key", 3))
    with pytest.raises(SimulatedFailure), layouts.rekeyed(warehouse, "t", "id"):
        assert warehouse.layout("t") == Layout.hashed("id", 3)
        assert warehouse.describe("t")["statistics"]["num_rows"] == 400
        assert_keys_in_expected_buckets(warehouse, "t")
        stop()
    assert warehouse.layout("t") == Layout.hashed("key", 3)
    assert warehouse.describe("t")["statistics"]["num_rows"] == 400
    assert collect_sorted(warehouse.table("t")) == collect_sorted(rows)


def test_resize_resumes_after_partial_run(warehouse, rows):
    for name in "ab":
        warehouse.replace(name, rows, Layout.hashed("key", 2))
    layouts.resize(warehouse, ["a"], 8)
    resized_versions = list_versions(warehouse, "a")
    layouts.resize(warehouse, ["a", "b"], 8)

    assert list_versions(warehouse, "a") == resized_versions
    assert collect_sorted(warehouse.table_with_buckets("a")) == collect_sorted(
        warehouse.table_with_buckets("b")
    )
    assert collect_sorted(warehouse.table("b")) == collect_sorted(rows)


def test_fan_out_is_idempotent(warehouse, rows):
    for _ in range(2):
        layouts.fan_out(warehouse, rows, {"by_id": "id", "by_key": "key"})
    for key in ("id", "key"):
        assert warehouse.layout(f"by_{key}").key == key
        assert collect_sorted(warehouse.table(f"by_{key}")) == collect_sorted(rows)


def test_replace_partitions_overwrites_only_incoming_partitions(spark, warehouse):
    def create_df(*values):
        return create_small_dataframe(spark, values, "n int, part string")

    layout = Layout(partition_by="part")
    warehouse.replace(
        "t", create_df((1, "kept"), (2, "it's 5%/a=b"), (3, None)), layout
    )
    unchanged_files = {
        file for file in warehouse.table("t").inputFiles() if "kept" in file
    }
    incoming = [(4, "it's 5%/a=b"), (5, None), (6, "new one")]
    warehouse.replace_partitions("t", create_df(*incoming))

    assert collect_sorted(warehouse.table("t")) == [(1, "kept"), *incoming]
    assert unchanged_files < set(warehouse.table("t").inputFiles())


def test_purge_removes_only_superseded_versions_from_current_run(warehouse, rows):
    warehouse.replace("t", rows)
    earlier_run_versions = list_versions(warehouse, "t")
    later_run = Warehouse(
        warehouse.spark, warehouse.database, warehouse.root, buckets=4
    )
    superseded_df = later_run.replace("t", rows)
    later_run.replace("t", rows)
    assert superseded_df.count() == 400

    later_run.purge("t")
    assert len(list_versions(warehouse, "t")) == 2
    assert earlier_run_versions < list_versions(warehouse, "t")
    assert later_run.table("t").count() == 400


def test_replace_and_drop_reject_managed_table_and_preserve_its_data(warehouse, rows):
    rows.write.saveAsTable(warehouse.qualified("t"))
    for operation in (
        lambda: warehouse.replace("t", rows.limit(1)),
        lambda: warehouse.drop("t"),
    ):
        with pytest.raises(ValueError, match="not an external table"):
            operation()
    assert warehouse.table("t").count() == 400


def test_replace_succeeds_when_concurrent_reader_completes_swap(
    warehouse, rows, monkeypatch
):
    reader = Warehouse(
        warehouse.spark.newSession(), warehouse.database, warehouse.root, buckets=4
    )
    unregister = warehouse._unregister
    monkeypatch.setattr(
        warehouse, "_unregister", lambda name: (unregister(name), reader.has("t"))
    )
    warehouse.replace("t", rows)
    assert warehouse.replace("t", rows.limit(3)).count() == 3


def test_drop_removes_table_and_is_idempotent(warehouse, rows):
    warehouse.replace("t", rows)
    warehouse.drop("t")
    warehouse.drop("t")
    with pytest.raises(LookupError):
        warehouse.table("t")


def test_replicated_table_is_broadcast_only_below_threshold(spark, warehouse, rows):
    warehouse.replace("t", rows, Layout.replicated())
    facts_df = spark.range(3_000_000)
    assert "BroadcastHashJoin" in get_executed_plan(
        facts_df.join(warehouse.table("t"), "id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert "BroadcastHashJoin" not in get_executed_plan(
            facts_df.join(warehouse.table("t"), "id")
        )


def test_bucket_skewed_by_duplicate_rows_is_split_across_write_tasks(spark, warehouse):
    skewed_df = spark.range(240_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    stored_df = warehouse.replace(
        "t", skewed_df, Layout.hashed("key", 16), sized_by=skewed_df
    )
    assert collect_tuples(compare_rows(stored_df, skewed_df)) == [(240_000, 0, 0)]
    assert_keys_in_expected_buckets(warehouse, "t")
    rows_per_file_df = stored_df.groupBy("_metadata.file_name").count()
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect())
        < 1.5 * 240_000 / 16
    )


def test_skewed_bucket_is_written_and_read_by_multiple_tasks(spark, warehouse):
    columns = "xxhash64(id) AS id", "IF(id % 3 = 0, 7, id) AS key"
    skewed_df = spark.range(200_000, numPartitions=16).selectExpr(*columns)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.files.maxPartitionBytes": "100k",
    }
    with settings(spark, small_partition_conf):
        stored_df = warehouse.replace("t", skewed_df, Layout.hashed("key", 32))
        grouped_by_key = stored_df.withColumn("task", spark_partition_id()).groupBy(
            "key"
        )
        ((max_tasks_per_key,),) = collect_tuples(
            grouped_by_key.agg(count_distinct("task").alias("n")).agg(F.max("n"))
        )
        assert max_tasks_per_key > 1
        duplicate_keys_df = stored_df.groupBy("key").count().filter("count > 1")
        assert "Bucketed: true" not in get_executed_plan(duplicate_keys_df)
    assert_keys_in_expected_buckets(warehouse, "t")


def test_skew_from_small_appends_disables_bucketed_scan(spark, warehouse):
    warehouse.create("t", "key bigint", Layout.hashed("key", 8))
    for is_skewed in (False, False, True):
        warehouse.append("t", spark.range(800).selectExpr("IF(id % 2 = 0, 7, id)"))
        plan = get_executed_plan(warehouse.table("t").groupBy("key").count())
        assert ("Bucketed: true" not in plan) == is_skewed
    bucket_counts_df = warehouse.table_with_buckets("t").groupBy("bucket").count()
    assert [*enumerate(warehouse.bucket_rows("t"))] == collect_sorted(bucket_counts_df)


def test_compaction_writes_one_file_per_bucket_unless_skewed(
    spark, warehouse, monkeypatch
):
    skewed_df = spark.range(3_000).selectExpr("id", "IF(id % 2 = 0, 7, id) AS key")
    layout = Layout.hashed("key", 4)
    warehouse.create("t", "id bigint, key bigint", layout)
    for _ in range(3):
        warehouse.append("t", skewed_df)
    rows_before = collect_sorted(warehouse.table_with_buckets("t"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Warehouse, "_record_bucket_rows", stop)
        layouts.compact(warehouse, ["t"])
    assert collect_sorted(warehouse.table_with_buckets("t")) == rows_before

    report_df = layouts.compact(warehouse, ["t"], target_bytes=1_000).orderBy(
        "rows_after"
    )
    assert collect_tuples(report_df["files_before", "files_after"]) == [(3, 1)] * 3 + [
        (3, 3)
    ]
    assert collect_sorted(warehouse.table_with_buckets("t")) == rows_before
    assert warehouse.layout("t") == layout
    assert len(list_versions(warehouse, "t")) == 1


@pytest.mark.parametrize("buckets", [1, 2])
def test_compaction_splits_large_balanced_buckets_across_write_tasks(
    spark, warehouse, buckets
):
    warehouse.create("t", "key bigint", Layout.hashed("key", buckets))
    for batch_index in range(4):
        warehouse.append("t", spark.range(batch_index, 8_000, 4))
    rows_before = collect_sorted(warehouse.table_with_buckets("t"))
    ((stored_bytes,),) = collect_tuples(warehouse.files("t").agg(F.sum("bytes")))

    with settings(spark, {ROWS_PER_TASK_SETTING: 2_000}):
        report_df = layouts.compact(
            warehouse, ["t"], target_bytes=stored_bytes // buckets * 2 // 3
        )
    assert (
        collect_tuples(report_df["files_before", "files_after"]) == [(4, 2)] * buckets
    )
    assert collect_sorted(warehouse.table_with_buckets("t")) == rows_before
    assert warehouse.files("t").filter(col("rows") > 0.6 * 8_000 / buckets).isEmpty()


@pytest.mark.parametrize("shop_dir", ["awkward_dir", "empty_dir"])
def test_fact_table_compaction_preserves_bucket_row_counts(spark, request, shop_dir):
    data_dir = request.getfixturevalue(shop_dir)
    report = queries.warehouse_compaction(spark, data_dir, loads=2).collect()
    assert collect_sorted(
        (r.table_name, r.bucket, r.layout_key, r.total_rows) for r in report
    ) == collect_sorted(
        (
            table.name,
            bucket,
            table.layout_key,
            read_export(spark, data_dir, table).count(),
        )
        for table in FACT_TABLES
        for bucket in range(2)
    )
    for row in report:
        assert (row.rows_after, row.files_after) == (
            row.rows_before,
            min(row.files_before, 1),
        )
