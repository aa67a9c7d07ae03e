"""A database of Parquet tables in the Spark catalog."""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, least

from tillhouse.folders import ManagedFolder, qualify_path, generate_unique_name
from tillhouse.functions.text import quote_sql_identifier, quote_sql_string
from tillhouse.operators.shares import distinct_balanced, rows_per_task, scan_balanced
from tillhouse.operators.skew import fits_broadcast
from tillhouse.schema import TableSpec
from tillhouse.session import run_in_parallel, settings
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.layout import Layout, Policy, find_hot_buckets

log = logging.getLogger(__name__)

_REPLACEMENT_SUFFIX = "__next"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_ROWS_PROPERTY = "tillhouse.bucketRows"
_FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


class Warehouse:
    """External tables in one catalog database, stored under a common root folder.

    Data files are never overwritten. New data goes to a new folder and the catalog is updated once
    the write completes, so an interrupted job leaves either the old or the new table and active
    readers are unaffected. Each table supports one writer at a time. Tables last only as long as
    the catalog: use a metastore to persist them across sessions.
    """

    def __init__(self, spark: SparkSession, database: str, root: str, buckets: int):
        self.spark = spark
        self.database = database
        self.root = qualify_path(spark, root)
        self.buckets = buckets
        self._written: dict[str, list[ManagedFolder]] = defaultdict(list)
        self._superseded: dict[str, list[ManagedFolder]] = defaultdict(list)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_sql_identifier(database)} LOCATION {quote_sql_string(self.root)}"
            f" COMMENT '{generate_unique_name('tillhouse')}'"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int) -> Warehouse:
        """Create an empty warehouse in the cluster's shared working folder."""
        return cls(
            spark,
            generate_unique_name("tillhouse"),
            ManagedFolder(spark, "warehouse").path,
            buckets,
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_sql_identifier(self.database)}.{quote_sql_identifier(name)}"

    def layout_by(self, key: str | None) -> Layout:
        """Return a hash layout on `key` (random if no key) with this warehouse's bucket count."""
        return Layout.hashed(key, self.buckets) if key else Layout.random(self.buckets)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse.

        The path is tied to the database's catalog entry. If the catalog loses the tables, the
        stream restarts from the beginning rather than resuming into empty tables.
        """
        comment = (
            self.spark.catalog.getDatabase(self.database).description or self.database
        )
        return f"{self.root}/checkpoints/{uuid.uuid5(uuid.NAMESPACE_OID, comment)}/{stream_name}"

    # Reading

    @property
    def shop(self) -> Shop:
        return _StoredShop(self)

    def has(self, name: str) -> bool:
        """Return whether the table exists, completing any swap interrupted before its rename."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return True
        if not self.spark.catalog.tableExists(
            self.qualified(name + _REPLACEMENT_SUFFIX)
        ):
            return False
        self._promote_successor(name)
        return True

    def describe(self, name: str) -> dict:
        """Return the table's catalog metadata."""
        if not self.has(name):
            raise LookupError(f"no table {name} in {self.database}")
        return self._described(self.qualified(name))

    def layout(self, name: str) -> Layout:
        return Layout.from_catalog(self.describe(name))

    def table(self, name: str) -> DataFrame:
        """Read the table using the strategy that suits its layout.

        A bucketed scan assigns each bucket to one task. That avoids a shuffle before a join but
        performs poorly under skew, so a table with hot buckets is read as plain Parquet files. Use
        `per_key` to join its remaining buckets without a shuffle.
        """
        metadata = self.describe(name)
        layout = Layout.from_catalog(metadata)
        df = self.spark.table(self.qualified(name))
        if layout.policy == Policy.REPLICATED and fits_broadcast(df):
            return broadcast(df)
        return (
            _read_unbucketed(df, metadata)
            if find_hot_buckets(_recorded_bucket_rows(metadata))
            else df
        )

    def per_key(
        self, transform: Callable[..., DataFrame], key: str, *names: str
    ) -> DataFrame:
        """Apply a transform that processes each `key` value independently to the named tables.

        If all are co-bucketed on `key`, non-skewed buckets are joined without a shuffle. Buckets
        that are hot in any table are read as file splits and transformed separately, so only their
        rows are shuffled. Splits can far exceed a task's row limit, so they are rebalanced by rows.
        """
        table_metadata = [self.describe(name) for name in names]
        layout, *other_layouts = {
            Layout.from_catalog(metadata) for metadata in table_metadata
        }
        hot_buckets = set().union(
            *[
                find_hot_buckets(_recorded_bucket_rows(metadata))
                for metadata in table_metadata
            ]
        )
        bucketed_dfs = [self.spark.table(self.qualified(name)) for name in names]
        if not hot_buckets:
            return transform(*bucketed_dfs)
        if other_layouts or layout.key != key:
            return transform(*map(self.table, names))
        is_hot = layout.stored_bucket().isin(hot_buckets)
        task_row_limit = rows_per_task(self.spark)

        def read_hot_buckets(df: DataFrame, metadata: dict) -> DataFrame:
            df = _read_unbucketed(df, metadata).filter(is_hot)
            row_counts = [
                n if b in hot_buckets else 0
                for b, n in enumerate(_recorded_bucket_rows(metadata))
            ]
            if sum(row_counts) <= task_row_limit:
                return df
            return layout.dealt_out(
                df, [math.ceil(count / task_row_limit) for count in row_counts]
            )

        non_skewed_df = transform(*[df.filter(~is_hot) for df in bucketed_dfs])
        return non_skewed_df.unionByName(
            transform(*map(read_hot_buckets, bucketed_dfs, table_metadata))
        )

    def bucket_rows(self, name: str) -> list[int]:
        """Return the per-bucket row counts recorded on write for an unpartitioned hash layout."""
        return _recorded_bucket_rows(self.describe(name))

    def files(self, name: str) -> DataFrame:
        """Return the `bucket`, `bytes` and `rows` of each non-empty data file."""
        path = col("_metadata.file_path")
        size = col("_metadata.file_size").alias("bytes")
        by_file = self.table_with_buckets(name).groupBy(path, "bucket", size)
        return by_file.agg(F.count("*").alias("rows"))

    def table_with_buckets(self, name: str) -> DataFrame:
        """Read the table with a `bucket` column derived from each row's source file."""
        return self.table(name).withColumn("bucket", self.layout(name).stored_bucket())

    def partitions(self, name: str) -> list[str]:
        """List the table's partitions as `column=value`, escaped as in folder names."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}")
        return [row.partition for row in partitions_df.collect()]

    # Writing

    def create(self, name: str, columns: str, layout: Layout) -> None:
        """Create an empty table if it does not already exist."""
        if self.has(name):
            return
        folder = self._new_folder(name)
        folder.create()
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns}) {_using_clause(layout, folder)}"
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = Layout(),
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the table with `df` and return the stored result. `df` may read from the table.

        If keys may be skewed, pass as `sized_by` a DataFrame that is cheap to scan and has the same
        keys: `df` itself or its source. Its row counts determine the write tasks per bucket.
        """
        row_counts = _count_bucket_rows(layout, sized_by)
        exact_counts = row_counts if sized_by is df else ()
        return self._swap_in(name, layout.arrange(df, row_counts), layout, exact_counts)

    def replace_in_place(self, name: str, df: DataFrame, layout: Layout) -> DataFrame:
        """Like `replace`, but without a shuffle, for data already partitioned by the layout key."""
        return self._swap_in(name, df, layout)

    def store(
        self, shop: Shop, tables: Iterable[TableSpec], distinct: bool = False
    ) -> None:
        """Replace the given tables with those in `shop`, each bucketed by its declared layout key.

        Duplicate rows are kept unless `distinct` is set.
        """

        def copy_table(table: TableSpec) -> None:
            df = distinct_balanced(shop[table]) if distinct else shop[table]
            self.replace(
                table.name, df, self.layout_by(table.layout_key), sized_by=shop[table]
            )

        run_in_parallel(self.spark, copy_table, tables)

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` by column position, preserving the layout. Its key is scanned twice."""
        layout = self.layout(name)
        schema = self.spark.table(self.qualified(name)).schema
        typed_df = df.toDF(*schema.names).to(schema)
        new_counts = _count_bucket_rows(layout, typed_df)
        existing_counts = self.bucket_rows(name) or _count_bucket_rows(
            layout, self.table(name)
        )
        layout.arrange(typed_df, new_counts).write.insertInto(self.qualified(name))
        self._record_bucket_rows(
            name, layout, [*map(sum, zip(existing_counts, new_counts))]
        )

    def replace_partitions(
        self, name: str, df: DataFrame, sized_by: DataFrame | None = None
    ) -> None:
        """Replace only the partitions present in `df`.

        Each partition is swapped atomically, so an interrupted call is safe to retry.
        """
        layout = self.layout(name)
        if not layout.partition_by:
            raise ValueError(f"{name} has no partitions")
        folder = self._new_folder(name)
        staging_table = f"{name}__incoming"
        self._write(
            staging_table,
            layout.arrange(df, _count_bucket_rows(layout, sized_by)),
            layout,
            folder,
        )

        existing_partitions = set(self.partitions(name))
        alter = f"ALTER TABLE {self.qualified(name)}"
        add_clauses = []
        for partition in self.partitions(staging_table):
            location = f"LOCATION {quote_sql_string(f'{folder.path}/{partition}')}"
            if partition in existing_partitions:
                self.spark.sql(f"{alter} {_partition_clause(partition)} SET {location}")
            else:
                add_clauses.append(f"{_partition_clause(partition)} {location}")
        if add_clauses:
            self.spark.sql(f"{alter} ADD {' '.join(add_clauses)}")
        self._unregister(staging_table)

    def merge_partitions(
        self, name: str, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Replace `partitions` with `df` in one table swap. Other partitions keep their files."""
        layout = self.layout(name)
        retained_locations = {
            clause: self._described(f"{self.qualified(name)} {clause}")["location"]
            for clause in map(
                _partition_clause, set(self.partitions(name)) - set(partitions)
            )
        }
        folder = self._new_folder(name)
        staging_table = f"{name}__incoming"
        self._write(
            staging_table,
            layout.arrange(df, _count_bucket_rows(layout, df)),
            layout,
            folder,
        )
        alter = f"ALTER TABLE {self.qualified(staging_table)}"
        for clause, location in retained_locations.items():
            self.spark.sql(
                f"{alter} ADD {clause} LOCATION {quote_sql_string(location)}"
            )
        self._unregister(name + _REPLACEMENT_SUFFIX)
        self.spark.sql(
            f"{alter} RENAME TO {self.qualified(name + _REPLACEMENT_SUFFIX)}"
        )
        self._unregister(name)
        self._promote_successor(name)
        self._supersede_all_but(name, [folder.path, *retained_locations.values()])

    def compact(self, name: str, target_bytes: int = 128 * 2**20) -> None:
        """Compact the small files in each bucket of a hash layout. Rows stay in their buckets.

        A normal bucket is rewritten as one file by the task that reads it. A hot or oversized
        bucket is shuffled into files of about `target_bytes`, without increasing its file count.
        Each task therefore sorts only one file's rows, however large the bucket grows.
        """
        metadata = self.describe(name)
        layout = Layout.from_catalog(metadata)
        hot_buckets = find_hot_buckets(_recorded_bucket_rows(metadata))
        if not layout.key or layout.partition_by:
            raise ValueError(f"{name} does not have a hash layout without partitions")
        df = self.spark.table(self.qualified(name))
        target_file_count = least(
            F.count("*"), 1 + floor(F.sum("bytes") / target_bytes)
        )
        is_oversized = F.sum("rows") > rows_per_task(self.spark)
        bucket_stats = (
            self.files(name)
            .groupBy("bucket")
            .agg(target_file_count, is_oversized)
            .collect()
        )
        file_counts = {bucket: count for bucket, count, _ in bucket_stats}
        split_buckets = hot_buckets | {
            bucket
            for bucket, count, oversized in bucket_stats
            if oversized and count > 1
        }
        if split_buckets:
            writer_counts = [
                file_counts.get(b, 1) if b in split_buckets else 0
                for b in range(layout.buckets)
            ]
            needs_split = layout.stored_bucket().isin(split_buckets)
            repartitioned_df = layout.dealt_out(
                _read_unbucketed(df, metadata).filter(needs_split), writer_counts
            )
            df = df.filter(~needs_split).unionByName(repartitioned_df)
        with settings(self.spark, _FORCE_BUCKETED_SCAN_CONF):
            self.replace_in_place(name, df, layout)

    def change_layout(self, name: str, layout: Layout) -> None:
        """Rewrite the table with a different layout, preserving its name and data."""
        if self.layout(name) != layout:
            df = self.table(name)
            self.replace(name, df, layout, sized_by=df)

    def analyze(self, *names: str) -> None:
        """Refresh the table and column statistics used by the optimizer."""
        statement = "ANALYZE TABLE {} COMPUTE STATISTICS FOR ALL COLUMNS"
        run_in_parallel(
            self.spark,
            self.spark.sql,
            [statement.format(self.qualified(name)) for name in names],
        )

    def drop(self, name: str) -> None:
        """Drop the table from the catalog if it exists, without deleting its files."""
        self._unregister(name + _REPLACEMENT_SUFFIX)
        self._unregister(name)
        self._superseded[name] += self._written.pop(name, [])

    def purge(self, name: str) -> None:
        """Delete the table's files that this instance wrote and has since replaced or dropped.

        Call only when those versions have no active readers. Files from other runs are untouched.
        """
        for folder in self._superseded.pop(name, []):
            folder.remove()

    def _described(self, target: str) -> dict:
        ((metadata_json,),) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {target} AS JSON"
        ).collect()
        return json.loads(metadata_json)

    def _swap_in(
        self,
        name: str,
        partitioned_df: DataFrame,
        layout: Layout,
        row_counts: Sequence[int] = (),
    ) -> DataFrame:
        table_exists = self.has(name)
        folder = self._new_folder(name)
        target = name + _REPLACEMENT_SUFFIX if table_exists else name
        self._write(target, partitioned_df, layout, folder)
        written_df = self.spark.table(self.qualified(target))
        self._record_bucket_rows(
            target, layout, row_counts or _count_bucket_rows(layout, written_df)
        )
        if table_exists:
            self._unregister(name)
            self._promote_successor(name)
        self._supersede_all_but(name, [folder.path])
        log.info("wrote %s.%s to %s", self.database, name, folder.path)
        return self.table(name)

    def _record_bucket_rows(
        self, name: str, layout: Layout, row_counts: Sequence[int]
    ) -> None:
        if layout.key and not layout.partition_by:
            table_property = f"'{_BUCKET_ROWS_PROPERTY}' = '{json.dumps(row_counts)}'"
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({table_property})"
            )

    def _supersede_all_but(self, name: str, locations: Sequence[str]) -> None:
        active_path_parts = {
            part for location in locations for part in location.split("/")
        }
        for folder in self._written.pop(name, []):
            is_active = folder.path.rpartition("/")[2] in active_path_parts
            (self._written if is_active else self._superseded)[name].append(folder)

    def _new_folder(self, name: str) -> ManagedFolder:
        folder = ManagedFolder(self.spark, "version", f"{self.root}/{name}")
        self._written[name].append(folder)
        return folder

    def _write(
        self, name: str, df: DataFrame, layout: Layout, folder: ManagedFolder
    ) -> None:
        """Write a table. Spark registers it in the catalog only after all files are committed."""
        self._unregister(name)
        view = generate_unique_name("rows")
        df.createTempView(view)
        try:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} {_using_clause(layout, folder)} AS TABLE {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def _unregister(self, name: str) -> None:
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return
        # Dropping a managed table would also delete its files.
        if self.describe(name)["type"] != "EXTERNAL":
            raise ValueError(
                f"{self.database}.{name} is not an external table, so it is kept"
            )
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    def _promote_successor(self, name: str) -> None:
        replacement = self.qualified(name + _REPLACEMENT_SUFFIX)
        table = self.qualified(name)
        try:
            self.spark.sql(f"ALTER TABLE {replacement} RENAME TO {table}")
        except AnalysisException:
            # A concurrent reader may have found the table missing and completed the rename first.
            if not self.spark.catalog.tableExists(table):
                raise


class _StoredShop(Shop):
    def __init__(self, warehouse: Warehouse):
        super().__init__(lambda table: warehouse.table(table.name))
        self._warehouse = warehouse

    def in_shares(self, table: TableSpec) -> DataFrame:
        warehouse = self._warehouse

        def read_table(spark: SparkSession) -> DataFrame:
            return Warehouse(
                spark, warehouse.database, warehouse.root, warehouse.buckets
            ).table(table.name)

        return scan_balanced(warehouse.spark, read_table)

    def per_key(
        self, transform: Callable[..., DataFrame], *tables: TableSpec
    ) -> DataFrame:
        return self._warehouse.per_key(
            transform, tables[0].layout_key, *[t.name for t in tables]
        )


def _using_clause(layout: Layout, folder: ManagedFolder) -> str:
    return f"USING parquet {layout.clauses()} LOCATION {quote_sql_string(folder.path)}"


def _partition_clause(partition: str) -> str:
    column, _, value = partition.partition("=")
    literal = "NULL" if value == _NULL_PARTITION else quote_sql_string(unquote(value))
    return f"PARTITION ({quote_sql_identifier(column)} = {literal})"


def _count_bucket_rows(layout: Layout, df: DataFrame | None) -> list[int]:
    return layout.rows_per_bucket(df) if layout.key and df is not None else []


def _recorded_bucket_rows(metadata: dict) -> list[int]:
    return json.loads(
        metadata.get("table_properties", {}).get(_BUCKET_ROWS_PROPERTY, "[]")
    )


def _read_unbucketed(df: DataFrame, metadata: dict) -> DataFrame:
    """Read the table as plain Parquet files, so the bucket count does not limit parallelism."""
    return df.sparkSession.read.schema(df.schema).parquet(metadata["location"])
