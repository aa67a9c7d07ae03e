"""Cheap hot key detection, and skew joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.frames import estimated_bytes, filter_to_batch_ranges

_SAMPLES_PER_TASK = 8
_MIN_SAMPLE_SIZE = 127
_MAX_SAMPLE_SIZE = 16_383
_LARGE_INPUT_BYTES = 2**33

# Groups with far fewer rows than this are never worth splitting or salting.
ROWS_PER_SAMPLE_SETTING = "spark.tillhouse.rowsPerProbe"
_DEFAULT_ROWS_PER_SAMPLE = "256"


def is_sampled(hash_col: Column, fraction: float) -> Column:
    """Check whether a 64-bit hash falls in the lowest `fraction` of its range."""
    return hash_col <= min(-(2**63) + int(fraction * 2**64), 2**63 - 1)


def skew_sample_size(spark: SparkSession) -> int:
    """Return a sample size large enough to detect any key that would overload a task."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, spark.sparkContext.defaultParallelism)
    return min(max(num_tasks * _SAMPLES_PER_TASK, _MIN_SAMPLE_SIZE), _MAX_SAMPLE_SIZE)


def sample_for_skew(rows: DataFrame, id_col: str) -> DataFrame:
    """Return a small uniform sample of at most `skew_sample_size` rows.

    The sample only affects partitioning, never results. Rows are selected by a hash of `id_col`,
    so a recomputed stage selects the same rows, and the filter is pushed down through shuffles
    and joins to the scan.
    """
    spark = rows.sparkSession
    id_hash = xxhash64(id_col)
    sample = rows.filter(
        is_sampled(
            id_hash,
            1 / int(spark.conf.get(ROWS_PER_SAMPLE_SETTING, _DEFAULT_ROWS_PER_SAMPLE)),
        )
    )
    if estimated_bytes(rows) > _LARGE_INPUT_BYTES:
        # Every partition sends its lowest hashes to a single task, so use fewer, larger partitions.
        sample = sample.hint("rebalance", col(id_col))
    return sample.orderBy(id_hash, *rows.columns).limit(skew_sample_size(spark))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def filter_to_batch_keys(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter stored rows to the keys present in a batch. The first key column must be non-null.

    The scan skips data outside the batch's key ranges. If the batch is small enough, its keys are
    broadcast so that unmatched rows are dropped before any shuffle.
    """
    keys = batch.select(*on)
    distinct_keys = (
        broadcast(keys.distinct()) if fits_broadcast(keys) else keys.distinct()
    )
    return join_null_safe(
        filter_to_batch_ranges(stored, batch, on[0]), distinct_keys, on, "left_semi"
    )


def join_copartitioned(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that were each just aggregated to one row per key.

    No skew remains and both sides are already partitioned by the join key, so no shuffle is needed.
    A broadcast, which Spark would otherwise choose for a small side, would only add work.
    """
    return left.join(right.hint("merge"), on, how)


def join_skewed_lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    has_copies: bool = False,
) -> DataFrame:
    """Join rows to the `parents` lookup table, where one key may match a large fraction of the rows.

    A small lookup table is broadcast. Otherwise each hot key is salted by `spread_by`, a column
    that varies within a key, with a salt count proportional to the key's frequency. Only the
    parents of hot keys are replicated. `how` is inner, left, left_semi or left_anti.

    No column varies among duplicate rows, so set `has_copies` if the input contains duplicates.
    Keys are then counted exactly instead of sampled, and the salt also includes the partition ID.
    """
    keys = list(on)
    if fits_broadcast(parents):
        return rows.join(broadcast(parents), keys, how)

    if has_copies:
        key_fraction = col("_rows") / rows.select(count("*")).scalar()
        expected_samples = floor(
            key_fraction * skew_sample_size(rows.sparkSession)
        ).alias("_ways")
        salt_counts = (
            rows.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .select(*keys, expected_samples)
        )
        salt_hash = F.hash(spread_by, spark_partition_id())
    else:
        sample = sample_for_skew(rows.select(*keys, spread_by), spread_by)
        salt_counts = sample.groupBy(*keys).agg(count("*").alias("_ways"))
        salt_hash = F.hash(spread_by)
    hot_keys = salt_counts.filter(col("_ways") > 1)
    num_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(df, broadcast(hot_keys), keys, "left")
        return joined.withColumn("_salt", salt).drop("_ways")

    salted_rows = add_salt(rows, pmod(salt_hash, num_salts))
    replicated_parents = add_salt(parents, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_parents, [*keys, "_salt"], how).drop("_salt")


def left_join_children(
    parents: DataFrame, children: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Compute `parents LEFT JOIN children`, where `children` may be skewed on the join key.

    Spark cannot split skewed partitions on the right side of a left join, so matched rows come from
    `join_skewed_lookup` and are unioned with the unmatched parents.
    """
    unmatched_parents = parents.join(
        children.select(*on).distinct(), list(on), "left_anti"
    )
    matched = join_skewed_lookup(children, parents, on, spread_by)
    return unmatched_parents.unionByName(matched, allowMissingColumns=True)
