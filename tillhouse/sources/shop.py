"""A common interface to the shop's tables, independent of where they are stored."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.shares import scan_balanced
from tillhouse.schema import (
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SESSIONS,
    TableSpec,
)


def read_export(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read an exported table from the Parquet file or directory `<data_dir>/<table>.parquet`."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def stream_export(
    spark: SparkSession, data_dir: str, table: TableSpec, batch_bytes: int | None = None
) -> DataFrame:
    """Read an exported Parquet table as a stream, including files added later.

    Each micro-batch reads about `batch_bytes`, which defaults to one full input split per core.
    """
    batch_bytes = batch_bytes or spark.sparkContext.defaultParallelism * 128 * 2**20
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{table.name}}}.parquet"
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.option("maxFileAge", "36500d").parquet(pattern)


class Shop:
    """The shop's six tables, each resolved lazily on first access.

    Batches may be redelivered, so tables can contain duplicates; rows with the same primary key are
    identical. All other columns are nullable, and foreign keys may reference missing rows.
    """

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]):
        self._read = cache(read_table)

    @staticmethod
    def from_export(spark: SparkSession, data_dir: str) -> Shop:
        return _ExportedShop(spark, data_dir)

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return self._read(table)

    def in_shares(self, table: TableSpec) -> DataFrame:
        """Read a table ahead of a full shuffle. File input splits are sized by row count."""
        return self[table]

    def per_key(
        self, transform: Callable[..., DataFrame], *tables: TableSpec
    ) -> DataFrame:
        """Apply a transform to tables sharing a layout key. It must process keys independently.

        This lets a warehouse join regular buckets without a shuffle and handle hot ones separately.
        """
        return transform(*[self[table] for table in tables])

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def sessions(self) -> DataFrame:
        return self[SESSIONS]

    @property
    def pageviews(self) -> DataFrame:
        return self[PAGEVIEWS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def items(self) -> DataFrame:
        return self[ITEMS]

    @property
    def refunds(self) -> DataFrame:
        return self[REFUNDS]


class _ExportedShop(Shop):
    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(lambda table: read_export(spark, data_dir, table))
        self._spark = spark
        self._data_dir = data_dir

    def in_shares(self, table: TableSpec) -> DataFrame:
        return scan_balanced(
            self._spark, lambda spark: read_export(spark, self._data_dir, table)
        )
