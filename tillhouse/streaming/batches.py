"""Micro-batch processing with `foreachBatch`, and deduplication across batches.

The shop's feeds contain duplicates and rows that arrive weeks late. Late rows must be counted, so
no watermark is used, as it would drop them. Seen ids are stored as bitmaps in a warehouse table.
RocksDB only tracks which zones (hashed id ranges) have been seen, so new zones can skip the lookup.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.folders import path_exists, materialized
from tillhouse.operators.shares import aggregate_balanced
from tillhouse.operators.skew import filter_to_batch_keys
from tillhouse.session import settings
from tillhouse.streaming.tables import BatchTable
from tillhouse.warehouse import Warehouse

_BLOCK_BITS = 6
_MAX_BLOCK_OFFSET = 2**_BLOCK_BITS - 1
_NULL_ID_BLOCK = 2**63 - 1
_ZONE_BITS = 16
_ZONES = 2**20
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so concurrent starts must not change it meanwhile.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class DeduplicatedStream:
    """A stream that may contain duplicates, prepared for deduplication by `deduplicate_stream`.

    A row is identified by its `block` of 64 consecutive ids and its offset in it (`_place`).
    `stream` also carries one marker row per `_zone`, in the batch where that zone first appears.
    """

    stream: DataFrame
    columns: list[str]
    block: list[str]

    def packed_ids(self, df: DataFrame) -> DataFrame:
        """Return one row per block, with a `_places` bitmap of the ids present in `df`."""
        bitmap = expr("bit_or(shiftleft(1L, _place))")
        return df.groupBy(self.block).agg(bitmap.alias("_places"))

    def revisited_blocks(self, batch: DataFrame) -> DataFrame:
        """Return the blocks that may have appeared in earlier batches. All other ids are new."""
        blocks = batch.filter(isnull("_zone")).select(self.block)
        new_zones = broadcast(batch.filter(isnotnull("_zone")).select("_zone"))
        return blocks.join(
            new_zones, _zone_of(self.block) == col("_zone"), "anti"
        ).distinct()

    def new_rows(self, batch: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
        """Deduplicate a batch by id and drop the ids already recorded in `seen_bitmaps`."""
        all_offsets = sequence(lit(0), lit(_MAX_BLOCK_OFFSET))
        seen_offsets = F.filter(
            all_offsets, lambda offset: bit_get("_places", offset) == 1
        )
        seen_ids = seen_bitmaps.select(
            *self.block,
            explode(seen_offsets).alias("_place"),
            lit(True).alias("_is_known"),
        )
        data_rows = batch.filter(isnull("_zone")).withColumn("_is_known", lit(False))
        deduplicated_df = aggregate_balanced(
            data_rows.unionByName(seen_ids, allowMissingColumns=True),
            [*self.block, "_place"],
            bool_or("_is_known").alias("_is_known"),
            *[first(column).alias(column) for column in self.columns],
            placed_by=self.block,
        )
        return deduplicated_df.filter(~col("_is_known")).drop("_is_known")


def deduplicate_stream(
    stream: DataFrame, row_id: Column | str, *scope: Column | str
) -> DeduplicatedStream:
    """Deduplicate a stream by integer id, keeping each row in the first micro-batch it arrives in.

    The `scope` columns are also part of the deduplication key. A state store read and write cost
    far more than shuffling a row, so the state only tracks a fixed number of zones.
    """
    id_col = coalesce(row_id)
    block_cols = {
        "_block": coalesce(shiftright(id_col, _BLOCK_BITS), lit(_NULL_ID_BLOCK))
    }
    block_cols |= {f"_scope_{n}": coalesce(column) for n, column in enumerate(scope)}
    offset = zeroifnull(id_col).bitwiseAND(_MAX_BLOCK_OFFSET).cast("int")
    data_rows = stream.withColumns({**block_cols, "_place": offset})

    def deduplicate_zones(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_seen = np.zeros(_ZONES, bool)
        for batch in batches:
            is_seen[batch["_zone"].to_numpy()] = True
        yield pa.record_batch({"_zone": np.flatnonzero(is_seen)})

    zones = data_rows.select(_zone_of(list(block_cols)).alias("_zone"))
    markers = zones.mapInArrow(deduplicate_zones, zones.schema).dropDuplicates()
    combined_df = data_rows.unionByName(markers, allowMissingColumns=True)
    return DeduplicatedStream(combined_df, stream.columns, list(block_cols))


def _zone_of(block_cols: Sequence[str]) -> Column:
    """Hash a range of consecutive blocks to a zone. A collision only costs an extra lookup."""
    block_range = shiftright(block_cols[0], _ZONE_BITS - _BLOCK_BITS)
    return pmod(xxhash64(block_range, *block_cols[1:]), lit(_ZONES))


@dataclass(frozen=True)
class StreamJob:
    """A stream and its micro-batch handler.

    After a restart, Spark replays the unfinished batch to `apply` with the same batch id and rows.
    Writing through `BatchTable` makes the replay idempotent.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame | DeduplicatedStream
    apply: Callable[[DataFrame, int], None]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        checkpoint = self.warehouse.checkpoint_folder(self.name)
        stream, handler = self.rows, self._run_batch
        if isinstance(self.rows, DeduplicatedStream):
            stream = self.rows.stream
            handler = partial(self._run_new_rows, self._seen_ids(checkpoint))
        # The number of state partitions is fixed by the first run, so size it to the data volume.
        state_conf = {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": self.warehouse.buckets,
        }
        with _QUERY_START_LOCK, settings(self.warehouse.spark, state_conf):
            return (
                stream.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(handler)
                .trigger(**(trigger or {"processingTime": "0 seconds"}))
                .start()
            )

    def drain(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated only once, however often `apply` reads it. This
        # also moves the rows into the main session, where joins use adaptive query execution.
        with materialized(self.warehouse.spark, batch) as df:
            self.apply(df, batch_id)

    def _seen_ids(self, checkpoint: str) -> BatchTable:
        name = f"{self.name}_seen"
        if path_exists(self.warehouse.spark, checkpoint) and not self.warehouse.has(
            name
        ):
            raise ValueError(
                f"{self.name} cannot resume without the table {name} of its ids"
            )
        ddl = self.rows.packed_ids(self.rows.stream).schema.toNullable().toDDL()
        layout = self.warehouse.layout_by("_block")
        return BatchTable(self.warehouse, name, ddl, layout, compact_after=32)

    def _run_new_rows(
        self, seen_table: BatchTable, batch: DataFrame, batch_id: int
    ) -> None:
        with ExitStack() as stack:

            def materialize_for_batch(df: DataFrame) -> DataFrame:
                return stack.enter_context(materialized(self.warehouse.spark, df))

            incoming_df, seen_bitmaps = materialize_for_batch(batch), seen_table.before(
                batch_id
            )
            if batch_id:
                candidate_blocks = materialize_for_batch(
                    self.rows.revisited_blocks(incoming_df)
                )
                seen_bitmaps = filter_to_batch_keys(
                    seen_bitmaps, candidate_blocks, self.rows.block
                )
            new_df = materialize_for_batch(
                self.rows.new_rows(incoming_df, seen_bitmaps)
            )
            seen_table.write(batch_id, self.rows.packed_ids(new_df))
            self.apply(new_df.select(self.rows.columns), batch_id)
