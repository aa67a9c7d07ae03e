"""Test the standard reports on small, hand-verifiable inputs and check their query plans."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NO_BROADCAST_CONF,
    collect_sorted,
    get_executed_plan,
    create_table_df,
    collect_tuples,
    write_export,
)
from tillhouse.functions.numbers import rate_per_hundred
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.reports import everyday
from tillhouse.schema import ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SESSIONS
from tillhouse.session import settings
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import scratch


@pytest.fixture(scope="module")
def shop(spark) -> Shop:
    item_rows = [(100, 10, 1, 10), (101, 11, 2, 20), (102, 12, 3, 5), (103, 13, 99, 7)]
    item_rows.append((104, 13, 5, None))
    tables = {
        SESSIONS: (
            "website_session_id utm_source device_type",
            [
                (1, "a", "desktop"),
                (2, "a", "desktop"),
                (3, "b", "mobile"),
                (4, None, None),
            ],
        ),
        PAGEVIEWS: (
            "website_pageview_id website_session_id",
            list(enumerate([1, 1, 1, 3, 4, 99])),
        ),
        ORDERS: ("order_id website_session_id", [(10, 1), (11, 1), (12, 1), (13, 4)]),
        PRODUCTS: (
            "product_id product_name",
            [(1, "bear"), (2, "bear"), (3, "kite"), (4, "unsold"), (5, "unpriced")],
        ),
        ITEMS: ("order_item_id order_id product_id price_usd", item_rows),
        REFUNDS: (
            "order_item_id order_id refund_amount_usd",
            [(100, 10, 3), (100, 10, 4), (102, 99, 5)],
        ),
    }
    return Shop(lambda table: create_table_df(spark, table, *tables[table]))


def test_duplicate_rows_are_listed_but_not_double_counted_in_amounts(spark, tmp_path):
    item = (1, None, 5, 9, 1, 10, 4)
    refund = (1, None, 1, 5, 3)
    view = (1, None, 7, "/")
    tables = {
        ITEMS: [item, item, (2, *item[1:])],
        REFUNDS: [refund, refund, (2, *refund[1:])],
        ORDERS: [(5,), (5,), (6,)],
        SESSIONS: [(7,), (7,)],
        PAGEVIEWS: [view, view],
    }
    export_dir = write_export(tmp_path, tables)
    assert collect_tuples(everyday.agg_sum_decimal(spark, export_dir)) == [(9, 20, 8)]
    assert collect_sorted(everyday.coalesce_default(spark, export_dir)) == [
        (5, 6),
        (6, 0),
    ]
    assert (
        collect_tuples(everyday.join_inner(spark, export_dir))
        == [(7, 1, None, "/", None)] * 2
    )


def test_rates_round_half_up_at_any_magnitude(spark):
    pairs = [(23, 160), (1, 800), (10**12, 8 * 10**14 + 1), (1, 0)]
    counts_df = create_small_dataframe(spark, pairs, "orders long, sessions long")
    rates_df = counts_df.select(rate_per_hundred(col("orders"), col("sessions")))
    assert collect_tuples(rates_df) == [
        (Decimal("14.38"),),
        (Decimal("0.13"),),
        (Decimal("0.12"),),
        (None,),
    ]


def test_sorts_treat_null_as_the_greatest_value(spark, sample_dir):
    def is_asc_nulls_last(values):
        return values[-1] is None and values == sorted(
            values, key=lambda v: (v is None, v or 0)
        )

    assert is_asc_nulls_last(
        [row[1] for row in collect_tuples(everyday.sort_asc(spark, sample_dir))]
    )
    assert is_asc_nulls_last(
        [row[1] for row in collect_tuples(everyday.sort_desc(spark, sample_dir))][::-1]
    )


def count_shuffles_on(column: str, df) -> int:
    return get_executed_plan(df).count(f"Exchange hashpartitioning({column}#")


def test_joins_shuffle_only_the_side_not_bucketed_by_join_key(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in get_executed_plan(
            everyday.join_colocated(spark, awkward_dir)
        )
        assert (
            get_executed_plan(everyday.join_redistributed(spark, awkward_dir)).count(
                "Exchange"
            )
            == 1
        )
    assert "hashpartitioning" not in get_executed_plan(
        everyday.join_broadcast(spark, awkward_dir)
    )
