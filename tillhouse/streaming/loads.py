"""Streaming jobs that load rows into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillhouse.folders import materialized
from tillhouse.operators.frames import with_labels, union_all
from tillhouse.plans.ingest import QUARANTINE
from tillhouse.schema import TABLES, TableSpec
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_records import REJECT_DDL, ParsedBatch
from tillhouse.streaming.batches import StreamJob, deduplicate_stream
from tillhouse.streaming.tables import BatchTable
from tillhouse.warehouse import Warehouse


def load_deduplicated(
    stream: DataFrame, table: TableSpec, warehouse: Warehouse
) -> StreamJob:
    """Deduplicate a stream by primary key and append it to its table, with no lateness limit."""
    target = _target_table(warehouse, table)
    return StreamJob(
        table.name,
        warehouse,
        deduplicate_stream(stream, table.primary_key),
        lambda batch, batch_id: target.write(batch_id, batch, sized_by=batch),
    )


def ingest_csv(
    records: DataFrame, warehouse: Warehouse, tables: Sequence[TableSpec] = TABLES
) -> StreamJob:
    """Route a stream of raw CSV records: valid ones to their tables, invalid ones to quarantine.

    The warehouse does not enforce primary keys, so duplicates are kept and the stream is stateless.
    """
    spark = warehouse.spark
    targets = dict(
        zip(
            tables,
            run_in_parallel(spark, lambda t: _target_table(warehouse, t), tables),
        )
    )
    quarantine = BatchTable(warehouse, QUARANTINE, REJECT_DDL)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            parsed_batch = ParsedBatch(
                batch, tables, lambda df: stack.enter_context(materialized(spark, df))
            )
            routes = {
                target: parsed_batch.valid(table) for table, target in targets.items()
            }
            routes[quarantine] = parsed_batch.invalid()
            run_in_parallel(
                spark,
                lambda t: t.write(batch_id, routes[t], sized_by=routes[t]),
                routes,
            )

    return StreamJob("ingest_csv", warehouse, records, route_batch)


def ingest_audit(
    warehouse: Warehouse, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return per-table statistics on the rows `ingest_csv` has loaded and quarantined so far."""

    def compute_load_stats(table: TableSpec) -> DataFrame:
        stats = warehouse.table(table.name).agg(
            count("*").alias("rows_loaded"),
            count_distinct(table.primary_key).alias("distinct_ids"),
            F.max("created_at").alias("last_created"),
        )
        return with_labels(stats, table_name=table.name)

    quarantine_counts = warehouse.table(QUARANTINE).groupBy("target_table").count()
    return (
        union_all(map(compute_load_stats, tables))
        .join(
            quarantine_counts.toDF("table_name", "rows_quarantined"),
            "table_name",
            "left",
        )
        .fillna({"rows_quarantined": 0})
    )


def _target_table(warehouse: Warehouse, table: TableSpec) -> BatchTable:
    return BatchTable(
        warehouse, table.name, table.ddl, warehouse.layout_by(table.layout_key)
    )
