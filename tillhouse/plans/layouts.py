"""Load tables with a given storage layout and change the layout of existing tables."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from tillhouse.audits.storage import get_bucket_file_stats
from tillhouse.folders import materialize, materialized
from tillhouse.functions.text import ascii_lower
from tillhouse.functions.times import date_of
from tillhouse.session import run_in_parallel
from tillhouse.warehouse import Layout, Policy, Warehouse

_TAGGED_TRAFFIC_DDL = (
    "website_session_id bigint, session_date date, user_id bigint,"
    " source string, utm_campaign string, device_type string"
)


def append_tagged_traffic(
    warehouse: Warehouse, table_name: str, sessions: DataFrame
) -> DataFrame:
    """Append sessions with a non-null UTM source to a table, trimming and lowercasing the source."""
    warehouse.create(
        table_name, _TAGGED_TRAFFIC_DDL, warehouse.layout_by("website_session_id")
    )
    tagged_sessions = sessions.filter(col("utm_source").isNotNull()).select(
        "website_session_id",
        date_of("created_at"),
        "user_id",
        ascii_lower(trim("utm_source")),
        "utm_campaign",
        "device_type",
    )
    warehouse.append(table_name, tagged_sessions)
    return warehouse.table(table_name)


def fan_out(
    warehouse: Warehouse, df: DataFrame, keys_by_table: Mapping[str, str]
) -> None:
    """Overwrite several tables, each with its own layout key, from a single read of `df`."""
    with materialized(warehouse.spark, df) as snapshot:

        def load_table(name: str) -> None:
            warehouse.replace(
                name,
                snapshot,
                warehouse.layout_by(keys_by_table[name]),
                sized_by=snapshot,
            )

        run_in_parallel(warehouse.spark, load_table, keys_by_table)


def compact(
    warehouse: Warehouse, table_names: Sequence[str], target_bytes: int = 2**27
) -> DataFrame:
    """Compact small files left by appends, and purge superseded files written by this run.

    Returns each bucket's row, file and byte counts before, and its row and file counts after.
    """
    join_keys = ["table_name", "bucket", "layout_key"]
    stats_before = materialize(get_bucket_file_stats(warehouse, table_names))
    for name in table_names:
        warehouse.compact(name, target_bytes)
        warehouse.purge(name)
    stats_after = (
        get_bucket_file_stats(warehouse, table_names)
        .drop("bytes")
        .toDF(*join_keys, "rows_after", "files_after")
    )
    return (
        stats_before.toDF(*join_keys, "rows_before", "files_before", "bytes_before")
        .join(stats_after, join_keys)
        .withColumn(
            "total_rows", F.sum("rows_after").over(Window.partitionBy("table_name"))
        )
    )


def rekey(warehouse: Warehouse, table_name: str, key: str) -> None:
    """Rebucket a table by a new key, keeping its bucket count if it has one, and analyze it."""
    layout = warehouse.layout(table_name)
    buckets = (
        layout.buckets
        if layout.policy in (Policy.HASH, Policy.RANDOM)
        else warehouse.buckets
    )
    _apply_layout(
        warehouse, table_name, Layout(Policy.HASH, key, buckets, layout.partition_by)
    )


@contextmanager
def rekeyed(warehouse: Warehouse, table_name: str, key: str) -> Iterator[None]:
    """Temporarily rebucket a table by `key`. Restores the original layout, even on error."""
    original_layout = warehouse.layout(table_name)
    try:
        rekey(warehouse, table_name, key)
        yield
    finally:
        _apply_layout(warehouse, table_name, original_layout)


def resize(warehouse: Warehouse, table_names: Sequence[str], buckets: int) -> None:
    """Change each table's bucket count. A rerun after an interruption skips resized tables."""

    def resize_table(name: str) -> None:
        warehouse.change_layout(
            name, dataclasses.replace(warehouse.layout(name), buckets=buckets)
        )

    run_in_parallel(warehouse.spark, resize_table, table_names)


def _apply_layout(warehouse: Warehouse, table_name: str, layout: Layout) -> None:
    warehouse.change_layout(table_name, layout)
    warehouse.analyze(table_name)
