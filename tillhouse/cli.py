"""Load, lay out and query a web shop's warehouse on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import advice, storage
from tillhouse.catalogue import QUERIES
from tillhouse.errors import DataError
from tillhouse.plans import direct, layouts, rebuild, refresh, reporting
from tillhouse.schema import (
    FACT_TABLES,
    ORDERS,
    SESSIONS,
    TABLE_NAMES,
    TABLES,
    TableSpec,
)
from tillhouse.session import session_builder
from tillhouse.sources.connections import Connection
from tillhouse.sources.csv_files import read_records
from tillhouse.sources.staging import StagingDatabase
from tillhouse.warehouse import Warehouse, bucket_count_for

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in sorted(QUERIES.items()):
            print(f"{name:30}{inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    builder = session_builder()
    if "warehouse" in args:
        builder = builder.enableHiveSupport()
    spark = builder.config(
        map=dict(setting.split("=", 1) for setting in args.conf)
    ).getOrCreate()
    try:
        result = args.command(spark, args)
    except (DataError, FileNotFoundError, LookupError) as error:
        raise SystemExit(f"tillhouse: {error}") from error
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries on a Parquet export."""
    return QUERIES[args.query](spark, args.data)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files straight into the warehouse, without a staging database."""
    return direct.load_files(
        _create_warehouse(spark, args), _get_csv_paths(args.csv), args.strict
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files through staging into the warehouse, and write the reports."""
    records = read_records(spark, _get_csv_paths(args.csv))
    staging = StagingDatabase.from_settings(spark)
    return rebuild.rebuild(
        records, staging, _create_warehouse(spark, args), args.strict, args.start_at
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry what has changed in staging since the last rebuild into the warehouse."""
    Connection.named(spark, "staging").attach(spark)
    return refresh.catch_up(_open_warehouse(spark, args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files in each bucket of the fact tables."""
    return layouts.compact(
        _open_warehouse(spark, args), [table.name for table in FACT_TABLES]
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a table from its CSV files and from staging, and compare both with the warehouse."""
    table = TABLES[TABLE_NAMES.index(args.table)]
    staging = StagingDatabase(spark, Connection.named(spark, "staging"))
    files = _get_csv_pattern(args.csv, table)
    return refresh.reconcile_load_paths(
        table, files, staging, _open_warehouse(spark, args)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh statistics and write the conversion, pageview and revenue reports."""
    return reporting.run_reports(_open_warehouse(spark, args))


def _distribution(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show how each table's rows are spread over its buckets."""
    counts = storage.count_bucket_rows(_open_warehouse(spark, args), TABLE_NAMES)
    return storage.build_distribution_report(counts).orderBy("table_name", "bucket")


def _advise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recommend a layout for each table."""
    warehouse = _open_warehouse(spark, args)
    return advice.recommend_layouts(warehouse.shop, args.buckets or warehouse.buckets)


def _rekey(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Distribute a table by another key, and show its new balance."""
    warehouse = _open_warehouse(spark, args)
    layouts.rekey(warehouse, args.table, args.key)
    return storage.check_bucket_balance(
        storage.count_bucket_rows(warehouse, [args.table])
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the warehouse. `orders` is `shop_orders`; `staged_<table>` is in staging."""
    with suppress(LookupError):
        Connection.named(spark, "staging").attach(spark)
    spark.catalog.setCurrentDatabase(_open_warehouse(spark, args).database)
    spark.table(ORDERS.name).createOrReplaceTempView("orders")
    return spark.sql(args.statement)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """The warehouse, with a bucket count that suits the size of the CSV files."""
    buckets = args.buckets or bucket_count_for(spark.read.text(args.csv))
    return Warehouse(spark, args.database, args.warehouse, buckets)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """The warehouse that an earlier load left, with the bucket count that it has."""
    warehouse = Warehouse(spark, args.database, args.warehouse, buckets=1)
    warehouse.buckets = warehouse.layout(SESSIONS.name).buckets
    return warehouse


def _get_csv_paths(folder: str) -> dict[TableSpec, str]:
    return {table: _get_csv_pattern(folder, table) for table in TABLES}


def _get_csv_pattern(folder: str, table: TableSpec) -> str:
    """A table's files begin with its name; those of orders may leave out the `shop_`."""
    return f"{folder}/{'{shop_orders,orders}' if table == ORDERS else table.name}*.csv*"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
    )
    common.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="rows to print without --out"
    )
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="folder for the tables' files"
    )
    stored.add_argument("--database", default="shop", help="database in the metastore")
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--csv", required=True, help="folder with files named <table>*.csv"
    )
    sized = argparse.ArgumentParser(add_help=False)
    sized.add_argument(
        "--buckets", type=int, help="buckets per table (default: to suit the data)"
    )

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(
            name, parents=[common, *parents], help=text, description=text
        )
        added.set_defaults(command=command)
        return added

    run = add(_run)
    run.add_argument("query", choices=sorted(QUERIES), metavar="QUERY")
    run.add_argument(
        "--data", required=True, help="folder with a <table>.parquet for each table"
    )
    load = add(_load, stored, files, sized)
    load.add_argument(
        "--strict", action="store_true", help="fail if any record is unreadable"
    )
    full = add(_rebuild, stored, files, sized)
    full.add_argument(
        "--strict", action="store_true", help="fail if any record is refused"
    )
    full.add_argument("--start-at", choices=rebuild.STAGES, default=rebuild.STAGES[0])
    add(_reconcile, stored, files).add_argument("table", choices=TABLE_NAMES)
    add(_catch_up, stored)
    add(_compact, stored)
    add(_report, stored)
    add(_distribution, stored)
    add(_advise, stored, sized)
    rekey = add(_rekey, stored)
    rekey.add_argument("table", choices=TABLE_NAMES)
    rekey.add_argument("key")
    add(_sql, stored).add_argument("statement")
    return parser
