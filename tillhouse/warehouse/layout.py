"""Physical table layouts: how rows are bucketed and partitioned across files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import accumulate
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from tillhouse.functions.text import quote_sql_identifier
from tillhouse.operators.frames import estimated_bytes, create_small_dataframe
from tillhouse.operators.shares import rows_per_task

_POLICY_PROPERTY = "tillhouse.policy"
_BUCKETS_PROPERTY = "tillhouse.buckets"
_BYTES_PER_BUCKET = 256 * 2**20
_MAX_BUCKETS = 65_536
_MIN_ROWS_PER_WRITER = 10_000
_MAX_ROWS_PER_WRITER = 20_000_000
_HOT_BUCKET_FACTOR = 2
_MIN_HOT_BUCKET_ROWS = 1_000


class Policy(StrEnum):
    HASH = "hash"
    RANDOM = "random"
    REPLICATED = "replicated"
    PLAIN = "plain"


@dataclass(frozen=True)
class Layout:
    """A distribution policy, with an optional partition column for per-partition overwrites."""

    policy: Policy = Policy.PLAIN
    key: str | None = None
    buckets: int = 1
    partition_by: str | None = None

    def __post_init__(self):
        if self.buckets < 1:
            raise ValueError(f"a table needs at least one bucket, not {self.buckets}")
        if (self.policy == Policy.HASH) != (self.key is not None):
            raise ValueError("a layout has a key if, and only if, it is a hash layout")

    @classmethod
    def hashed(cls, key: str, buckets: int) -> Layout:
        """Bucket by `key`, so tables with the same key and bucket count join without a shuffle."""
        return cls(Policy.HASH, key, buckets)

    @classmethod
    def random(cls, buckets: int) -> Layout:
        """Distribute rows round-robin, so buckets are balanced regardless of data skew."""
        return cls(Policy.RANDOM, buckets=buckets)

    @classmethod
    def replicated(cls) -> Layout:
        """Store the table once and broadcast it as long as it is small enough."""
        return cls(Policy.REPLICATED)

    @classmethod
    def partitioned(cls, column: str, num_writers: int) -> Layout:
        """Partition the table by `column`, range-partitioning rows evenly across write tasks."""
        return cls(buckets=num_writers, partition_by=column)

    @classmethod
    def from_catalog(cls, metadata: dict) -> Layout:
        """Parse the layout from the output of `DESCRIBE TABLE EXTENDED ... AS JSON`."""
        partition_by = next(iter(metadata.get("partition_columns", ())), None)
        if "bucket_columns" in metadata:
            (key,) = metadata["bucket_columns"]
            return cls(Policy.HASH, key, metadata["num_buckets"], partition_by)
        properties = metadata.get("table_properties", {})
        policy = Policy(properties.get(_POLICY_PROPERTY, Policy.PLAIN))
        return cls(
            policy, None, int(properties.get(_BUCKETS_PROPERTY, 1)), partition_by
        )

    def clauses(self) -> str:
        """Return the `CREATE TABLE` clauses that define this layout."""
        clauses = [
            f"TBLPROPERTIES ('{_POLICY_PROPERTY}' = '{self.policy}',"
            f" '{_BUCKETS_PROPERTY}' = '{self.buckets}')"
        ]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({quote_sql_identifier(self.partition_by)})"
            )
        if self.key:
            key = quote_sql_identifier(self.key)
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)

    def bucket_of_key(self) -> Column:
        """Return an expression for a row's bucket ID under a hash layout."""
        return pmod(F.hash(self.key), lit(self.buckets))

    def rows_per_bucket(self, df: DataFrame) -> list[int]:
        """Count the rows of `df` that hash to each bucket."""
        counts = dict(df.groupBy(self.bucket_of_key()).count().collect())
        return [counts.get(bucket, 0) for bucket in range(self.buckets)]

    def arrange(self, df: DataFrame, row_counts: Sequence[int] = ()) -> DataFrame:
        """Repartition `df` for writing, with one task per bucket and more for hot buckets.

        Spark detects skew by compressed size, so it misses buckets full of duplicates. Given
        per-bucket `row_counts`, which may be estimates, tasks are allocated by row count instead.
        """
        if self.policy == Policy.HASH:
            num_tasks = max(
                self.buckets, df.sparkSession.sparkContext.defaultParallelism
            )
            rows_per_writer = max(sum(row_counts) / num_tasks, _MIN_ROWS_PER_WRITER)
            rows_per_writer = min(rows_per_writer, _MAX_ROWS_PER_WRITER)
            writer_counts = [
                max(round(count / rows_per_writer), 1) for count in row_counts
            ]
            if sum(writer_counts) > self.buckets:
                return self.dealt_out(df, writer_counts)
            return df.hint("rebalance", self.buckets, col(self.key))
        if self.policy == Policy.RANDOM:
            return df.repartition(self.buckets)
        if self.partition_by and self.buckets > 1:
            return df.repartitionByRange(
                self.buckets, self.partition_by, F.hash(*df.columns)
            )
        if self.partition_by:
            return df.hint("rebalance", col(self.partition_by))
        return df

    def stored_bucket(self) -> Column:
        """Extract the bucket ID from a row's source file name. Random layouts use the task ID.

        Spark names its files `part-<task>-<job>_<bucket>.<suffixes>`.
        """
        file_name = col("_metadata.file_name")
        if self.policy == Policy.HASH:
            return substring_index(substring_index(file_name, "_", -1), ".", 1).cast(
                "int"
            )
        if self.policy == Policy.RANDOM:
            return substring_index(substring_index(file_name, "-", 2), "-", -1).cast(
                "int"
            )
        return lit(0)

    def dealt_out(self, df: DataFrame, writer_counts: Sequence[int]) -> DataFrame:
        """Salt and repartition each bucket's rows across `writer_counts[bucket]` tasks."""
        assignments = zip(
            range(self.buckets), accumulate(writer_counts, initial=0), writer_counts
        )
        assignments_df = create_small_dataframe(
            df.sparkSession, assignments, "_bucket int, _first int, _ways int"
        )
        # Adding the partition ID spreads duplicate rows and is deterministic across task retries.
        # Avoid the bucketing hash here, since its values are correlated within a bucket.
        row_hash = shiftright(xxhash64(*df.columns), 32)
        salt = pmod(row_hash + spark_partition_id(), col("_ways"))
        return (
            df.join(broadcast(assignments_df), self.bucket_of_key() == col("_bucket"))
            .withColumn("_writer", (col("_first") + salt).cast("int"))
            .repartitionById(sum(writer_counts), "_writer")
            .select(df.columns)
        )


def find_hot_buckets(row_counts: Sequence[int]) -> set[int]:
    """Return the IDs of buckets far above the median row count, and so too large for one task."""
    threshold = max(
        _HOT_BUCKET_FACTOR * median_low(row_counts or [0]), _MIN_HOT_BUCKET_ROWS
    )
    return {bucket for bucket, count in enumerate(row_counts) if count > threshold}


def bucket_count_for(*tables: DataFrame) -> int:
    """Return a power of two that uses all cores and keeps the largest table's buckets ~256 MiB."""
    buckets_by_size = math.ceil(max(map(estimated_bytes, tables)) / _BYTES_PER_BUCKET)
    return _bucket_count(
        max(buckets_by_size, tables[0].sparkSession.sparkContext.defaultParallelism)
    )


def bucket_count_by_rows(*tables: DataFrame) -> int:
    """Return a power of two that lets a task sort or group a bucket of the largest table in memory.

    File size is a poor proxy: 256 MiB of Parquet can hold tens of millions of narrow rows.
    """
    max_rows = max(table.count() for table in tables)
    return _bucket_count(math.ceil(max_rows / rows_per_task(tables[0].sparkSession)))


def _bucket_count(target_count: int) -> int:
    return min(1 << (max(target_count, 2) - 1).bit_length(), _MAX_BUCKETS)
