"""Storage layout report tests. Bucket assignment is unspecified, so they check invariants and totals."""

import math
from collections import Counter
from decimal import Decimal

import pytest

from tests.support import collect_sorted, run_reference_sql, run_sql, collect_tuples
from tillhouse.audits import advice, storage
from tillhouse.audits import queries as audits
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.plans import queries as plans
from tillhouse.schema import PRODUCTS, TABLES, TEXT, TIME
from tillhouse.sources.shop import Shop

DECLARED_KEYS = {table.name: table.layout_key for table in TABLES}


def create_bucket_counts_df(spark, counts_per_table):
    rows = [
        (str(counts), bucket, "key", n)
        for counts in counts_per_table
        for bucket, n in enumerate(counts)
    ]
    schema = "table_name string, bucket int, layout_key string, row_count long"
    return create_small_dataframe(spark, rows, schema)


def test_skew_and_verdict_for_two_buckets(spark):
    expected = {
        (1, 3): ("50.0", "SKEW!"),
        (236_511, 236_360): ("0.0", "OK"),
        (16_166, 16_147): ("0.1", "OK"),
        (19_955, 20_070): ("0.3", "OK"),
        (831, 900): ("4.0", "OK"),
        (45, 55): ("10.0", "SKEW!"),
        (45_001, 54_999): ("10.0", "OK"),
        (0, 100): ("100.0", "SKEW!"),
        (0, 0): ("0.0", None),
    }
    counts_df = create_bucket_counts_df(spark, expected)
    rows = storage.build_distribution_report(counts_df).collect()
    report = {row.table_name: (str(row.skew_pct), row.verdict) for row in rows}
    assert report == {str(counts): metrics for counts, metrics in expected.items()}
    verdicts = dict(
        storage.check_bucket_balance(counts_df)["table_name", "verdict"].collect()
    )
    assert verdicts == {
        name: verdict for name, (_, verdict) in report.items() if verdict
    }


def test_balance_check_detects_skew_with_many_buckets(spark):
    (row,) = storage.check_bucket_balance(
        create_bucket_counts_df(spark, [(30, *[10] * 99)])
    ).collect()
    assert (row.bucket_count, row.largest_pct, row.verdict) == (
        100,
        Decimal("2.9"),
        "SKEW!",
    )


def test_bar_has_one_character_per_two_full_percentage_points(spark):
    percentages_df = storage.add_bucket_percentages(
        create_bucket_counts_df(spark, [(1, 3)])
    ).orderBy("bucket")
    assert collect_tuples(percentages_df["pct", "bar"]) == [
        (25, "#" * 12),
        (75, "#" * 37),
    ]


def test_stored_bucket_sizes_match_predicted_table_skew(spark, awkward_dir):
    report = audits.distribution_report(spark, awkward_dir, buckets=16).collect()
    assert len(report) == len(TABLES) * 16
    for name, num_buckets, *expected_stats, _ in collect_tuples(
        run_reference_sql("table_skew", awkward_dir)
    ):
        if num_buckets == 16:
            table_rows = [row for row in report if row.table_name == name]
            sizes = [row.row_count for row in table_rows]
            assert [
                sum(sizes),
                min(sizes),
                max(sizes),
                table_rows[0].skew_pct,
            ] == expected_stats
    assert {(row.table_name, row.layout_key) for row in report} == set(
        DECLARED_KEYS.items()
    )
    assert sum(row.row_count for row in report if row.table_name == PRODUCTS.name) == 8


def test_empty_tables_have_empty_buckets_and_no_verdict(spark, empty_dir):
    percentages_df = audits.bucket_row_share(spark, empty_dir)
    assert (
        collect_tuples(percentages_df["row_count", "pct", "bar"]) == [(0, 0, "")] * 12
    )
    assert audits.balance_verdict(spark, empty_dir).isEmpty()


def test_hash_layout_assigns_each_key_to_one_bucket_and_is_balanced(spark, sample_dir):
    assignments = plans.layout_hash(spark, sample_dir).toArrow()
    expected_sql = """SELECT website_session_id, count(*), count(DISTINCT website_pageview_id)
                  FROM website_pageviews GROUP BY ALL"""
    assert collect_sorted(assignments.drop_columns("bucket")) == collect_sorted(
        run_sql(expected_sql, sample_dir)
    )
    keys_per_bucket = Counter(assignments["bucket"].to_pylist())
    assert set(keys_per_bucket) == set(range(4))
    assert max(keys_per_bucket.values()) < 1.1 * keys_per_bucket.total() / 4


def test_random_layout_is_balanced_despite_hot_key_and_duplicates(spark, awkward_dir):
    stats_by_table = {
        row.table_name: row for row in plans.layout_random(spark, awkward_dir).collect()
    }
    assert len(stats_by_table) == 2
    for name, row in stats_by_table.items():
        expected = run_sql(
            f"SELECT count(*), count(DISTINCT #1) FROM {name}", awkward_dir
        )
        assert [(row.total_rows, row.distinct_ids)] == collect_tuples(expected)
        mean = row.total_rows / row.bucket_count
        assert mean - 2 <= row.smallest_bucket <= row.largest_bucket <= mean + 2


def test_rebucketed_tables_remain_colocated(spark, awkward_dir):
    assignments = plans.layout_resize(spark, awkward_dir).toArrow()
    expected_sql = """
        SELECT website_session_id, 16, count(*) FILTER (t = 1), count(*) FILTER (t = 2),
               count(*) FILTER (t = 3)
        FROM (SELECT website_session_id, 1 AS t FROM website_sessions
              UNION ALL SELECT website_session_id, 2 FROM website_pageviews
              UNION ALL SELECT website_session_id, 3 FROM shop_orders)
        WHERE website_session_id IS NOT NULL GROUP BY 1"""
    assert collect_sorted(assignments.drop_columns("bucket")) == collect_sorted(
        run_sql(expected_sql, awkward_dir)
    )
    assert set(assignments["bucket"].to_pylist()) == set(range(16))


@pytest.mark.parametrize("shop", ["awkward_dir", "empty_dir"])
def test_column_statistics_match_table_data(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    stats_by_column = {
        row[:2]: row[2:]
        for row in collect_tuples(audits.table_statistics(spark, data_dir))
    }
    assert len(stats_by_column) == 36
    for table in TABLES:
        for column in table.columns:
            name = column.name
            value_expr = {TEXT: "NULL", TIME: f"date_trunc('second', {name})"}.get(
                column.type, name
            )
            query = f"""SELECT count(*), count(*) - count({name}), min({value_expr})::TEXT,
                        max({value_expr})::TEXT, count(DISTINCT {name}) FROM {table.name}"""
            ((*expected_stats, exact_distinct),) = collect_tuples(
                run_sql(query, data_dir)
            )
            *actual_stats, approx_distinct = stats_by_column[table.name, name]
            assert actual_stats == expected_stats
            assert approx_distinct == pytest.approx(exact_distinct, rel=0.2, abs=2)


def test_session_sample_includes_all_child_rows_and_is_deterministic(spark, sample_dir):
    all_sessions_sql = """
        SELECT website_session_id,
          (SELECT count(DISTINCT website_pageview_id) FROM website_pageviews
           WHERE website_session_id = s.website_session_id),
          count(DISTINCT order_id), count(DISTINCT i.order_item_id),
          count(DISTINCT order_item_refund_id)
        FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
        LEFT JOIN order_items i USING (order_id) LEFT JOIN order_item_refunds USING (order_id)
        GROUP BY s.website_session_id"""
    all_sessions = set(collect_tuples(run_sql(all_sessions_sql, sample_dir)))
    sample = collect_sorted(plans.session_sample_extract(spark, sample_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= all_sessions
    assert abs(len(sample) - len(all_sessions) / 10) <= 1.5 * math.sqrt(
        len(all_sessions)
    )
    assert collect_sorted(plans.session_sample_extract(spark, sample_dir)) == sample


def test_advice_colocates_joined_tables_and_replicates_products(spark, sample_dir):
    rows = audits.distribution_key_advice(spark, sample_dir).collect()
    recommendations = {row.table_name: row for row in rows}
    assert {
        name: row.layout_key for name, row in recommendations.items()
    } == DECLARED_KEYS
    assert recommendations[PRODUCTS.name].layout == "replicated"
    assert recommendations["shop_orders"].reason.endswith(
        "moves when joined with order_items"
    )


def test_advice_avoids_hot_key_on_large_cluster(spark, sample_dir):
    shop = Shop.from_export(spark, sample_dir)
    rows = advice.recommend_layouts(shop, buckets=64, max_replicated_bytes=0).collect()
    recommendations = {row.table_name: row for row in rows}
    assert recommendations["website_pageviews"].layout == "random"
    assert recommendations["website_sessions"].layout_key == "website_session_id"
    assert recommendations[PRODUCTS.name].layout != "replicated"
