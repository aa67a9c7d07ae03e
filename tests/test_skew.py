import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import collect_sorted, get_executed_plan
from tillhouse.operators import skew
from tillhouse.operators.skew import (
    fits_broadcast,
    join_skewed_lookup,
    sample_for_skew,
    skew_sample_size,
    left_join_children,
)
from tillhouse.session import settings


@pytest.fixture
def children(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 200 END AS key"
    )
    return spark.range(6_000).selectExpr(key_expr, "id")


@pytest.fixture
def parents(spark):
    """Return parent rows with keys below 20 duplicated. Both join sides have unmatched keys."""
    return spark.range(170).selectExpr("id % 150 AS key", "id AS payload")


@pytest.mark.parametrize("has_copies", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(
    as_if_large, children, parents, how, has_copies
):
    salted_df = join_skewed_lookup(children, parents, ["key"], "id", how, has_copies)
    assert collect_sorted(salted_df) == collect_sorted(
        children.join(parents, "key", how)
    )


def test_left_join_children_matches_plain_left_join(as_if_large, children, parents):
    joined_df = left_join_children(parents, children, ["key"], "id")
    assert collect_sorted(joined_df) == collect_sorted(
        parents.join(children, "key", "left")
    )


@pytest.mark.parametrize("has_copies", [False, True])
def test_hot_key_is_split_across_tasks(
    spark, as_if_large, children, parents, has_copies
):
    if has_copies:
        children = children.repartition(24).selectExpr(
            "key", "IF(key = 7, 0, id) AS id"
        )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        unique_parents_df = parents.dropDuplicates(["key"])
        joined_df = join_skewed_lookup(
            children, unique_parents_df, ["key"], "id", "left", has_copies
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("payload"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 6_000 / 10


def test_parents_are_broadcast_only_within_the_threshold(spark, children, parents):
    assert fits_broadcast(parents)
    assert "_salt" not in get_executed_plan(
        join_skewed_lookup(children, parents, ["key"], "id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert not fits_broadcast(parents)
        assert "_salt" in get_executed_plan(
            join_skewed_lookup(children, parents, ["key"], "id")
        )


def test_skew_sample_is_bounded_and_independent_of_partitioning(
    as_if_large, children, monkeypatch
):
    sample = collect_sorted(sample_for_skew(children, "id"))
    assert len(sample) == skew_sample_size(children.sparkSession)

    monkeypatch.setattr(skew, "_LARGE_INPUT_BYTES", 0)
    large_input_sample_df = sample_for_skew(children.repartition(7), "id")
    assert "REBALANCE" in get_executed_plan(large_input_sample_df)
    assert collect_sorted(large_input_sample_df) == sample
