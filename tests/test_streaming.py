"""Test that stream output is unaffected by arrival order, batch boundaries, restarts or replays."""

import dataclasses
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.awkward_shop import generate_edge_case_shop
from tests.support import (
    collect_sorted,
    get_executed_plan,
    get_selected_cases,
    get_shuffle_metric,
    side_by_side,
    write_parquet,
)
from tillhouse.folders import generate_unique_name
from tillhouse.operators.frames import create_small_dataframe, filter_to_batch_ranges
from tillhouse.schema import CSV_RECORDS, PAGEVIEWS
from tillhouse.sources.shop import Shop, stream_export
from tillhouse.streaming import loads, matches, summaries
from tillhouse.streaming.batches import StreamJob
from tillhouse.streaming.tables import BatchTable, KeyedTable
from tillhouse.warehouse import Layout, Warehouse

# Job factories by name. Each takes the streaming shop, the static shop and the warehouse.
JOBS = {
    "stream_csv_ingest": lambda streams, _, w: loads.ingest_csv(
        streams[CSV_RECORDS], w
    ),
    "stream_pageview_load": lambda streams, _, w: loads.load_deduplicated(
        streams.pageviews, PAGEVIEWS, w
    ),
    "stream_hourly_device_traffic": lambda streams, shop, w: summaries.hourly_device_traffic(
        streams.pageviews, shop.sessions, w
    ),
    "stream_product_sales": lambda streams, shop, w: summaries.product_sales(
        streams.items, shop.products, w
    ),
    "stream_visit_windows": lambda streams, _, w: summaries.visit_windows(
        streams.pageviews, w
    ),
    "stream_user_profile_upsert": lambda streams, _, w: summaries.user_profiles(
        streams.sessions, w
    ),
    "stream_conversion_by_source": lambda streams, _, w: matches.conversion_by_source(
        streams.sessions, streams.orders, w
    ),
    "stream_refund_match": lambda streams, _, w: matches.refund_matches(
        streams.items, streams.refunds, w
    ),
}


def read_stored_result(name: str, job: StreamJob):
    if name == "stream_csv_ingest":
        return loads.ingest_audit(job.warehouse)
    return job.warehouse.table(job.name).drop("first_session_id", "last_session_id")


def inject_failure_before_commit(job: StreamJob) -> StreamJob:
    """Return a copy of the job that fails after writing a batch but before Spark commits it."""

    def apply_then_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise ConnectionError("stopped for the test")

    return dataclasses.replace(job, apply=apply_then_fail)


def run_with_interruptions(spark, name: str, data_dir: str, folder: Path):
    """Stream the shuffled edge-case data in three parts, one per run, failing the second run."""
    database = generate_unique_name("test")
    shop = generate_edge_case_shop()
    for rows in shop.values():
        random.Random(5).shuffle(rows)

    def write_input_part(part: int):
        for table, rows in shop.items():
            write_parquet(
                folder / f"{table.name}.parquet/{part}.parquet", table, rows[part::3]
            )

    def create_job() -> StreamJob:
        streams = Shop(lambda table: stream_export(spark, str(folder), table))
        reopened = Warehouse(spark, database, str(folder / "warehouse"), buckets=2)
        return JOBS[name](streams, Shop.from_export(spark, data_dir), reopened)

    write_input_part(0)
    create_job().drain()
    write_input_part(1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        inject_failure_before_commit(create_job()).drain()
    write_input_part(2)
    job = create_job()
    job.drain()
    return read_stored_result(name, job).toArrow()


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")

    def run_job(session, name: str):
        return run_with_interruptions(session, name, awkward_dir, folder / name)

    with side_by_side(spark, run_job, get_selected_cases(request, "name")) as futures:
        yield futures


def test_stream_reprocesses_input_when_catalog_tables_are_dropped(
    spark, awkward_dir, warehouse
):
    def load_and_count() -> int:
        reopened = Warehouse(spark, warehouse.database, warehouse.root, buckets=2)
        loads.load_deduplicated(
            stream_export(spark, awkward_dir, PAGEVIEWS), PAGEVIEWS, reopened
        ).drain()
        return reopened.shop.pageviews.count()

    initial_count = load_and_count()
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    assert load_and_count() == initial_count > 0


def test_stream_rejects_batch_loaded_target_table(spark, awkward_dir, warehouse):
    warehouse.store(Shop.from_export(spark, awkward_dir), [PAGEVIEWS])
    with pytest.raises(ValueError, match="a table of its own"):
        loads.load_deduplicated(
            stream_export(spark, awkward_dir, PAGEVIEWS), PAGEVIEWS, warehouse
        )


def test_keyed_table_compacts_batches_and_is_idempotent_on_replay(spark, warehouse):
    schema = "id int, tag string, n bigint"
    table = KeyedTable(warehouse, "t", schema, key=["id", "tag"], compact_after=2)

    def sum_by_key(df):
        return df.groupBy("id", "tag").agg(F.sum("n").alias("n"))

    for batch_id in (0, 1, 1, 2, 3, 3):
        changes = [(0, None, 1), (batch_id, "own", 1)]
        table.merge(
            batch_id, create_small_dataframe(spark, changes, schema), sum_by_key
        )

    assert collect_sorted(warehouse.table("t")) == collect_sorted(
        [(0, None, 4), *[(n, "own", 1) for n in range(4)]]
    )
    assert len(warehouse.partitions("t_batches")) == 2
    assert (
        len(list(Path(warehouse.root.removeprefix("file:"), "t_batches").iterdir()))
        <= 4
    )


def test_small_merge_with_old_key_does_not_shuffle_unrelated_rows(
    spark, warehouse, monkeypatch
):
    schema = "id bigint, n bigint"
    table = KeyedTable(warehouse, "t", schema, key=["id"])

    def sum_by_key(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table.merge(0, spark.range(100_000).withColumn("n", lit(1)), sum_by_key)
    batch_df = create_small_dataframe(
        spark, [(3, 1), *[(key, 1) for key in range(99_995, 100_005)]], schema
    )
    assert filter_to_batch_ranges(warehouse.table("t"), batch_df, "id").count() == 6
    filtered_df = filter_to_batch_ranges(warehouse.table("t_batches"), batch_df, "id")
    assert "PushedFilters: [Or(" in get_executed_plan(filtered_df)

    shuffle_row_counts = []
    monkeypatch.setattr(
        table,
        "write",
        lambda _, df, sized_by: shuffle_row_counts.append(get_shuffle_metric(df)),
    )
    table.merge(1, batch_df, sum_by_key)
    assert 0 < shuffle_row_counts[0] <= 4 * batch_df.count()


def test_compaction_rewrites_only_new_batches(spark, warehouse):
    table = BatchTable(
        warehouse, "t", "id bigint", Layout.hashed("id", 2), compact_after=3
    )
    for batch_id in range(4):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    compacted_files = {
        file for file in warehouse.table("t").inputFiles() if "batch_id=2" in file
    }
    for batch_id in (4, 5, 5):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))

    assert warehouse.partitions("t_batches") == [
        f"batch_id={last}" for last in (2, 4, 5)
    ]
    active_files_df = (
        warehouse.table("t_batches").select("_metadata.file_name").distinct()
    )
    assert compacted_files and {Path(file).name for file in compacted_files} < {
        name for (name,) in collect_sorted(active_files_df)
    }
    assert collect_sorted(warehouse.table("t")) == collect_sorted(spark.range(6))


def test_load_state_store_contains_only_ids(spark, awkward_dir, warehouse):
    loads.load_deduplicated(
        stream_export(spark, awkward_dir, PAGEVIEWS), PAGEVIEWS, warehouse
    ).drain()
    state_df = spark.read.format("statestore").load(
        warehouse.checkpoint_folder(PAGEVIEWS.name)
    )
    flattened_df = state_df.select("key.*", "value.*")
    assert [dtype for _, dtype in flattened_df.dtypes if dtype != "void"] == ["bigint"]


def load_pageviews(spark, folder: Path, warehouse: Warehouse, part: int, ids) -> None:
    rows = [(n, None, 7, "/") for n in ids]
    write_parquet(folder / f"{PAGEVIEWS.name}.parquet/{part}.parquet", PAGEVIEWS, rows)
    loads.load_deduplicated(
        stream_export(spark, str(folder), PAGEVIEWS), PAGEVIEWS, warehouse
    ).drain()


def test_load_does_not_store_one_state_entry_per_id(spark, tmp_path, warehouse):
    load_pageviews(spark, tmp_path, warehouse, 0, range(6_400))
    state_df = spark.read.format("statestore").load(
        warehouse.checkpoint_folder(PAGEVIEWS.name)
    )
    assert state_df.count() == 1
    assert warehouse.table(f"{PAGEVIEWS.name}_seen").count() == 100
    assert warehouse.shop.pageviews.count() == 6_400


def test_load_deduplicates_contiguous_sparse_and_boundary_ids(
    spark, tmp_path, warehouse
):
    rng = random.Random(3)
    sparse_ids = [rng.randrange(-(2**63), 2**63) for _ in range(200)]
    ids = [None, -(2**63), 2**63 - 1, *range(-130, 130), *sparse_ids]
    for part, incoming_ids in enumerate([ids[::2] * 2, ids[::3], ids]):
        load_pageviews(spark, tmp_path, warehouse, part, incoming_ids)
    assert collect_sorted(warehouse.shop.pageviews) == collect_sorted(
        [(n, None, 7, "/") for n in ids]
    )


def test_resume_fails_when_seen_ids_view_is_missing(spark, tmp_path, warehouse):
    load_pageviews(spark, tmp_path, warehouse, 0, [1])
    spark.sql(f"DROP VIEW {warehouse.qualified(f'{PAGEVIEWS.name}_seen')}")
    with pytest.raises(ValueError, match="cannot resume"):
        load_pageviews(spark, tmp_path, warehouse, 1, [1])


def test_hourly_traffic_deduplicates_pageviews_and_counts_sessions_once_per_hour(
    spark, tmp_path, warehouse
):
    nine_am = datetime(2024, 3, 1, 9)
    ten_am = datetime(2024, 3, 1, 10)
    sessions_df = create_small_dataframe(
        spark, [(7, "mobile")], "website_session_id bigint, device_type string"
    )
    parts = [
        [(1, nine_am, 7), (2, nine_am, 7)],
        [(2, nine_am, 7), (3, nine_am, 7), (4, ten_am, 7)],
    ]
    for part, rows in enumerate(parts):
        write_parquet(
            tmp_path / f"{PAGEVIEWS.name}.parquet/{part}.parquet", PAGEVIEWS, rows
        )
    stream_df = stream_export(spark, str(tmp_path), PAGEVIEWS, batch_bytes=1)
    job = summaries.hourly_device_traffic(stream_df, sessions_df, warehouse)
    batch_sizes = []

    def record_size_and_apply(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        job.apply(batch_df, batch_id)

    dataclasses.replace(job, apply=record_size_and_apply).drain()
    assert len(batch_sizes) == 2 and sum(batch_sizes) == 4
    expected = [(nine_am, "mobile", 3, 1), (ten_am, "mobile", 1, 1)]
    assert collect_sorted(warehouse.table(job.name).drop("avg_pv")) == collect_sorted(
        expected
    )
