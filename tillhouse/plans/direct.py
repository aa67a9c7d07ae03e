"""Direct loading of CSV files into the warehouse, for batches too large for staging."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, octet_length

from tillhouse.audits.storage import count_nulls
from tillhouse.functions.numbers import sum_counts
from tillhouse.operators.frames import with_labels, union_all
from tillhouse.plans.ingest import quarantine
from tillhouse.schema import TEXT, TableSpec
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import read_data_records
from tillhouse.sources.csv_records import ParsedBatch
from tillhouse.warehouse import Warehouse


def load_files(
    warehouse: Warehouse, paths: Mapping[TableSpec, str], strict: bool = False
) -> DataFrame:
    """Overwrite each table with the parseable records from its files and return audit metrics.

    Keys and staging limits are not validated. Malformed records are quarantined. Missing files, or
    any malformed record in strict mode, fail the job before any table is overwritten.
    """
    spark = warehouse.spark
    sources = run_in_parallel(
        spark, lambda table: read_data_records(spark, table, paths[table]), paths
    )
    batches = run_in_parallel(
        spark, lambda pair: ParsedBatch(pair[0], pair[1:]), zip(sources, paths)
    )
    rejects = quarantine(
        warehouse, union_all(batch.unreadable() for batch in batches), strict
    )
    reject_counts = dict(rejects.groupBy("target_table").count().collect())

    def load_table(batch: ParsedBatch) -> DataFrame:
        (table,) = batch.tables
        rows = batch.readable(table).drop("record_id")
        layout = warehouse.layout_by(table.layout_key)
        stored = warehouse.replace(table.name, rows, layout, sized_by=rows)
        text_cols = [column.name for column in table.columns if column.type == TEXT]
        metrics = stored.agg(
            count("*").alias("rows_loaded"),
            lit(reject_counts.get(table.name, 0)).cast("bigint").alias("rows_refused"),
            count_nulls(stored),
            sum_counts(octet_length(concat_ws("", *text_cols))).alias("text_bytes"),
            F.max("created_at").alias("last_created"),
        )
        return with_labels(
            metrics, table_name=table.name, layout_key=warehouse.layout(table.name).key
        )

    return union_all(run_in_parallel(spark, load_table, batches))
