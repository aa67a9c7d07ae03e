"""Check that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql, collect_tuples
from tillhouse.audits import queries as audits
from tillhouse.audits.keys import estimate_split_points
from tillhouse.schema import FACT_TABLES, SESSIONS
from tillhouse.sources.shop import Shop


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_quantile(value, sorted_values: list, quantile: float, error: float):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + error) * len(sorted_values) and upper_rank >= (
        quantile - error
    ) * len(sorted_values)


def test_split_points_are_within_error_bound(spark, data_dir):
    rows = sorted(collect_tuples(audits.approx_split_points(spark, data_dir)))
    for table in FACT_TABLES:
        query = f"SELECT {table.layout_key} AS k FROM {table.name} WHERE k IS NOT NULL ORDER BY k"
        keys = run_sql(query, data_dir)[0].to_pylist()
        table_splits = [row[1:] for row in rows if row[0] == table.name]
        assert [row[:2] for row in table_splits] == [
            (split, len(keys)) for split in range(1, 16) if keys
        ]
        for split, _, boundary in table_splits:
            assert_is_quantile(boundary, keys, split / 16, error=0.005)


def test_split_points_are_existing_keys_beyond_double_precision(spark):
    keys = range(2**62, 2**62 + 150_000, 3)
    shop = Shop(
        lambda table: spark.range(keys.start, keys.stop, 3).toDF(table.layout_key)
    )
    for _, split, _, boundary in estimate_split_points(shop, 4, [SESSIONS]).collect():
        assert_is_quantile(boundary, keys, split / 4, error=0.005)
