"""Warehouse tables that serve as exactly-once streaming sinks.

Each micro-batch writes its own partition, so a replayed batch overwrites its output and can still
read the prior table state. Readers query a view with the table's name, which hides the batch IDs.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.folders import materialized
from tillhouse.operators.skew import filter_to_batch_keys
from tillhouse.warehouse import Layout, Warehouse


class BatchTable:
    """A table to which each micro-batch appends rows.

    Once there are `compact_after` partitions, the newest are compacted into one. An older partition
    is included only if it covers no more batches than they do, which limits write amplification.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        layout: Layout = Layout(),
        compact_after: int = 1_000,
    ):
        if warehouse.has(name) and warehouse.describe(name)["type"] != "VIEW":
            raise ValueError(
                f"{name} is loaded by batch jobs; a stream needs a table of its own"
            )
        self.warehouse = warehouse
        self._compact_after = compact_after
        self._columns = StructType.fromDDL(columns)
        self._batches = f"{name}_batches"
        self._layout = dataclasses.replace(layout, partition_by="batch_id")
        warehouse.create(self._batches, f"{columns}, batch_id bigint", self._layout)
        view_query = self._current(warehouse.qualified(self._batches))
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {warehouse.qualified(name)} AS {view_query}"
        )

    def write(
        self, batch_id: int, df: DataFrame, sized_by: DataFrame | None = None
    ) -> None:
        """Write a batch to its partition. See `Warehouse.replace` for `sized_by`."""
        if len(self._batch_ids()) >= self._compact_after:
            self._compact(batch_id)
        self.warehouse.replace_partitions(
            self._batches, self._stamped(df, batch_id), sized_by
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the table state before `batch_id` was applied."""
        return self._as_read(self._stored_before(batch_id))

    def _stored_before(self, batch_id: int) -> DataFrame:
        stored_df = self.warehouse.spark.table(self.warehouse.qualified(self._batches))
        return stored_df.filter(col("batch_id") < batch_id)

    def _as_read(self, stored_df: DataFrame) -> DataFrame:
        return self.warehouse.spark.sql(self._current("{stored}"), stored=stored_df)

    def _current(self, source_table: str) -> str:
        """Build the query that selects the current rows from `source_table`."""
        return f"SELECT {', '.join(self._columns.names)} FROM {source_table}"

    def _batch_ids(self) -> list[int]:
        """Return the last batch ID covered by each partition, in ascending order."""
        return sorted(
            int(p.partition("=")[2]) for p in self.warehouse.partitions(self._batches)
        )

    def _compact(self, batch_id: int) -> None:
        # Readers have had time to finish with the files that the previous compaction replaced.
        self.warehouse.purge(self._batches)
        end_ids = [-1, *(end_id for end_id in self._batch_ids() if end_id < batch_id)]
        if len(end_ids) <= max(self._compact_after, 2):
            return  # A replayed batch counted its own partition toward the threshold.
        start = len(end_ids) - 2
        while (
            start > 1
            and end_ids[start - 1] - end_ids[start - 2]
            <= end_ids[-1] - end_ids[start - 1]
        ):
            start -= 1
        compacted_df = self._as_read(
            self._stored_before(batch_id).filter(f"batch_id >= {end_ids[start]}")
        )
        partitions = [f"batch_id={end_id}" for end_id in end_ids[start:]]
        self.warehouse.merge_partitions(
            self._batches, partitions, self._stamped(compacted_df, end_ids[-1])
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.to(self._columns).withColumn("batch_id", lit(batch_id).cast("bigint"))


class KeyedTable(BatchTable):
    """A merge-on-read table in which a micro-batch's rows replace earlier rows with the same key.

    A batch writes only the keys it changes. Superseded rows are filtered out on read and removed
    by compaction. The first key column is used to prune scans and must not be null.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        key: Sequence[str],
        layout: Layout = Layout(),
        compact_after: int = 32,
    ):
        self._key = list(key)
        super().__init__(warehouse, name, columns, layout, compact_after)

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `changes_df`, which has the table's columns, combining it with the stored rows.

        `combine` must be associative and commutative.
        """
        with materialized(
            self.warehouse.spark, combine(changes_df.to(self._columns))
        ) as updates_df:
            merged_df = updates_df
            if self._batch_ids():
                matched_df = filter_to_batch_keys(
                    self._stored_before(batch_id), updates_df, self._key
                )
                merged_df = combine(
                    updates_df.to(self._columns).unionByName(self._as_read(matched_df))
                )
            self.write(batch_id, merged_df, sized_by=updates_df)

    def _current(self, source_table: str) -> str:
        return f"""
            SELECT {", ".join(self._columns.names)}
            FROM (
                SELECT *, max(batch_id) OVER (PARTITION BY {", ".join(self._key)}) AS latest_batch
                FROM {source_table})
            WHERE batch_id = latest_batch"""
