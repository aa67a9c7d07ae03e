"""Check that every query with a SQL definition returns the same rows as that SQL."""

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_reference_sql,
    get_selected_cases,
    side_by_side,
)
from tillhouse.catalogue import QUERIES
from tillhouse.definitions import list_sql_definitions
from tillhouse.session import settings

SETTINGS_BY_SHOP = {"awkward": LARGE_DATA_CONF, "sample": {}, "empty": {}}


@pytest.fixture(scope="module")
def data_dirs(awkward_dir, sample_dir, empty_dir):
    return {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(session, name: str, shop: str):
        with settings(session, SETTINGS_BY_SHOP[shop]):
            return QUERIES[name](session, data_dirs[shop]).toArrow()

    with side_by_side(
        spark, run_query, get_selected_cases(request, "name", "shop")
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(list_sql_definitions() & set(QUERIES)))
@pytest.mark.parametrize("shop", SETTINGS_BY_SHOP)
def test_query_matches_reference_sql(results, data_dirs, name, shop):
    actual = results[name, shop].result()
    assert_same_rows(actual, run_reference_sql(name, data_dirs[shop]))
    assert actual.num_rows > 0 or shop == "empty"
