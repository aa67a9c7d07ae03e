"""Aggregation by high-cardinality keys, with a fixed target number of rows per task.

Spark sizes tasks by compressed bytes. IDs compress to a few bytes each but take about a hundred in
a task's hash table, so this module derives the partition count from the row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

ROWS_PER_TASK_SETTING = "spark.tillhouse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = str(2**20)

_SAMPLES_PER_TASK = 256
_HOT_KEY_TASK_FRACTION = 1 / 8
_MAX_HOT_KEYS = 65_536
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hash or sort."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK))


def scan_balanced(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return `read(spark)` with input splits that average at most `rows_per_task` rows.

    A task that shuffles to many partitions buffers all its input, and a bucket or default-sized
    split can hold tens of millions of IDs. Parquet row groups are never split.
    """
    rows = read(spark)
    num_splits = math.ceil(rows.count() / rows_per_task(spark))
    if num_splits <= 1:
        return rows
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    # A scan is split using the config of the session that created it, whichever session runs it.
    # The union binds the result to the caller's session, whose config is left unchanged.
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.set(_MIN_PARTITIONS_SETTING, max(num_splits, int(min_partitions)))
    scan_session.conf.set("spark.sql.sources.bucketing.enabled", "false")
    return rows.limit(0).unionByName(read(scan_session))


def aggregate_balanced(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    sized_by: DataFrame | None = None,
    placed_by: Sequence[str] = (),
) -> DataFrame:
    """Return `rows.groupBy(keys).agg(*aggregates)`, or the distinct keys if given no aggregates.

    Rows are repartitioned before grouping, so no task holds all the keys of a file. Only hot keys,
    which would overload a task, are pre-aggregated map-side. A small sample determines the hot keys
    and the partition count, and never affects the result.

    If `rows` is expensive, pass as `sized_by` a table that is cheap to scan and has the same keys.
    `placed_by` is a subset of the keys to partition by, to colocate small sets of related groups.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys).agg(*aggregates)
            if aggregates
            else df.select(*keys).distinct()
        )

    spark, key = rows.sparkSession, struct(*keys)
    target_rows = rows_per_task(spark)
    samples_per_task = min(_SAMPLES_PER_TASK, target_rows)
    source = (rows if sized_by is None else sized_by).select(*keys)
    sample_counts = (
        source.sample(samples_per_task / target_rows, seed=0)
        .groupBy(key.alias("_key"))
        .count()
    )
    is_hot = col("count") > max(samples_per_task * _HOT_KEY_TASK_FRACTION, 1)
    ranked_hot_keys = sort_array(
        collect_list(when(is_hot, struct("count", "_key"))), asc=False
    )
    sample_stats = sample_counts.agg(
        zeroifnull(F.sum("count")).alias("draws"),
        F.slice(ranked_hot_keys["_key"], 1, _MAX_HOT_KEYS).alias("hot"),
    ).toArrow()

    num_partitions = math.ceil(sample_stats["draws"][0].as_py() / samples_per_task)
    if num_partitions <= 1:
        return aggregate(rows)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    partition_keys = placed_by or keys
    if not len(sample_stats["hot"][0]):
        return aggregate(rows.repartition(num_partitions, *partition_keys))
    hot_keys = broadcast(
        spark.createDataFrame(sample_stats).select(explode("hot").alias("_key"))
    )
    regular_rows, hot_rows = (
        rows.join(hot_keys, key == col("_key"), how) for how in ("anti", "semi")
    )
    return aggregate(
        regular_rows.repartition(num_partitions, *partition_keys)
    ).unionByName(aggregate(hot_rows))


def distinct_balanced(rows: DataFrame) -> DataFrame:
    """Deduplicate rows like `rows.distinct()`, partitioning the work with `aggregate_balanced`."""
    return aggregate_balanced(rows, rows.columns)
