"""Pairwise co-occurrence counts of members within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
)

from tillhouse.folders import materialize
from tillhouse.operators.sequences import count_before, with_running


def count_cooccurrences(
    rows: DataFrame, group: str, member: str, tile_size: int = 64
) -> DataFrame:
    """Count the `groups` containing both `member` and `other`, returning each pair in both orders.

    Each member is also paired with itself, which gives the number of groups containing it.

    To avoid a row-level self-join, each group's distinct members are packed into tiles of bounded
    size. Identical tile pairs from different groups are merged into one weighted pair, and the
    tiles of a large group are distributed across tasks. Counts are pre-aggregated before shuffling.
    """
    members = rows.select(group, member).dropna().distinct()
    tiles = materialize(
        with_running(members, [group], [member], earlier=count_before())
        .groupBy(group, floor(col("earlier") / tile_size).alias("tile"))
        .agg(sort_array(collect_list(member)).alias("low"))
    )
    same_tile_pairs = tiles.select("low", col("low").alias("high"))
    preceding_tile = explode(sequence(lit(0), col("tile") - 1)).alias("tile")
    cross_tile_pairs = (
        tiles.filter(col("tile") > 0)
        .select(group, preceding_tile, col("low").alias("high"))
        .join(tiles, [group, "tile"])
        .select("low", "high")
    )
    pair_counts = (
        same_tile_pairs.unionByName(cross_tile_pairs)
        .groupBy("low", "high")
        .count()
        .select(explode("low").alias("member"), "high", "count")
        .select("member", explode("high").alias("other"), "count")
        .filter(col("member") <= col("other"))
        .groupBy("member", "other")
        .agg(F.sum("count").alias("groups"))
    )
    reversed_pair = struct(col("other").alias("member"), col("member").alias("other"))
    symmetric_pairs = array_distinct(array(struct("member", "other"), reversed_pair))
    return pair_counts.select(inline(symmetric_pairs), "groups")
