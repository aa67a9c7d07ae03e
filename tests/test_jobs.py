"""Tests for multi-step jobs: side effects, idempotency and recovery after interruption."""

from datetime import date, datetime

import pytest

from tests.support import collect_sorted, create_table_df, collect_tuples
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.plans import incremental
from tillhouse.schema import ORDERS, PRODUCTS
from tillhouse.warehouse import Layout

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day, 23, 30) for day in (1, 2, 3))


def products(spark, *rows):
    return create_small_dataframe(spark, rows, PRODUCTS.ddl)


def test_append_new_is_idempotent(spark, warehouse):
    layout = Layout.hashed("product_id", 2)
    warehouse.replace(PRODUCTS.name, products(spark, (1, MONDAY, "stored")), layout)
    incoming_df = products(spark, (1, TUESDAY, "changed"), (2, None, "new"))

    first_run = collect_sorted(incremental.append_new(warehouse, PRODUCTS, incoming_df))
    assert first_run == collect_sorted([(date(2024, 1, 1), 1, 0, 1), (None, 0, 1, 1)])
    second_run = collect_sorted(
        incremental.append_new(warehouse, PRODUCTS, incoming_df)
    )
    assert second_run == collect_sorted([(date(2024, 1, 1), 1, 0, 1), (None, 1, 0, 1)])
    assert collect_sorted(warehouse.shop.products) == [
        (1, MONDAY, "stored"),
        (2, None, "new"),
    ]
    assert warehouse.layout(PRODUCTS.name) == layout


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, warehouse):
    layout = Layout.hashed("product_id", 2)
    existing_rows = [(1, None, None), (2, MONDAY, ""), (3, MONDAY, "not delivered")]
    warehouse.replace(PRODUCTS.name, products(spark, *existing_rows), layout)
    incoming_rows = [(1, None, None), (2, MONDAY, None), (4, None, None)]
    merged_rows = collect_sorted([*incoming_rows, existing_rows[2]])

    for outcomes in (
        ["unchanged", "updated", "unchanged", "inserted"],
        ["unchanged"] * 4,
    ):
        result_df = incremental.upsert(
            warehouse, PRODUCTS, products(spark, *incoming_rows)
        )
        assert collect_sorted(result_df) == [
            (*row, outcome) for row, outcome in zip(merged_rows, outcomes)
        ]
        assert collect_sorted(warehouse.shop.products) == merged_rows
        assert warehouse.layout(PRODUCTS.name) == layout


def test_reload_days_is_idempotent_and_does_not_rewrite_other_partitions(
    spark, warehouse
):
    def create_orders_df(*rows):
        return create_table_df(spark, ORDERS, "order_id created_at", rows)

    incremental.write_partitioned_by_day(
        warehouse, "t", create_orders_df((1, MONDAY), (2, TUESDAY), (3, None))
    )
    untouched_files = {
        file for file in warehouse.table("t").inputFiles() if "2024-01-02" not in file
    }
    for _ in range(2):
        incremental.reload_days(
            warehouse, "t", create_orders_df((1, TUESDAY), (4, WEDNESDAY), (5, None))
        )
        stored_df = warehouse.table("t")
        expected = [(1, MONDAY), (1, TUESDAY), (3, None), (4, WEDNESDAY)]
        assert collect_sorted(stored_df["order_id", "created_at"]) == expected
        assert untouched_files < set(stored_df.inputFiles())


def test_deduplicate_table_is_idempotent(spark, warehouse):
    layout = Layout.hashed("product_name", 2)
    warehouse.replace(
        "t", products(spark, *[(1, None, "a")] * 3, (2, None, "a")), layout
    )
    assert collect_tuples(incremental.deduplicate_table(warehouse, "t")) == [
        ("t", 4, 2, 1, 3)
    ]
    assert collect_tuples(incremental.deduplicate_table(warehouse, "t")) == [
        ("t", 2, 2, 0, 1)
    ]
    assert warehouse.layout("t") == layout
