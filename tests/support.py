"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.definitions import load_sql_definition
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.skew import ROWS_PER_SAMPLE_SETTING
from tillhouse.schema import (
    CSV_RECORDS,
    ID,
    INT,
    MONEY,
    OUTLET_TABLES,
    TABLES,
    TEXT,
    TIME,
    TableSpec,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Force small inputs through the large-data code paths: salted joins and group splitting.
LARGE_DATA_CONF = {**NO_BROADCAST_CONF, ROWS_PER_SAMPLE_SETTING: "3"}

_ARROW_TYPES = {
    ID: pa.int64(),
    INT: pa.int32(),
    MONEY: pa.decimal128(10, 2),
    TIME: pa.timestamp("us"),
    TEXT: pa.string(),
}


def write_parquet(path: Path, table: TableSpec, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [(column.name, _ARROW_TYPES[column.type]) for column in table.columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(
    output_dir: Path, rows_by_table: Mapping[TableSpec, Iterable[Sequence]]
) -> str:
    """Write a Parquet export. Tables missing from `rows_by_table` are written empty."""
    for table in (*TABLES, *OUTLET_TABLES, CSV_RECORDS):
        write_parquet(
            output_dir / f"{table.name}.parquet", table, rows_by_table.get(table, ())
        )
    return str(output_dir)


def create_table_df(
    spark: SparkSession, table: TableSpec, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a shop table DataFrame from values for the named columns; other columns are null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_small_dataframe(
        spark, [list(map(row.get, table.column_names)) for row in records], table.ddl
    )


def create_csv_records_df(
    spark: SparkSession, table: TableSpec, *lines: str
) -> DataFrame:
    """Create the raw records of one CSV file. The header has record id 0, so `lines` start at 1."""
    raw_lines = [",".join(table.column_names), *lines]
    rows = [
        (record_id, table.name, "a.csv", record_id + 1, text)
        for record_id, text in enumerate(raw_lines)
    ]
    return create_small_dataframe(spark, rows, CSV_RECORDS.ddl)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an export."""
    with duckdb.connect() as connection:
        for table in (*TABLES, CSV_RECORDS):
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_sql_definition(name), data_dir)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted(data: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows in a deterministic order, so that equal multisets give equal lists."""

    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(
        collect_tuples(data) if isinstance(data, DataFrame | pa.Table) else data,
        key=sort_key,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def side_by_side(
    spark: SparkSession, run_case: Callable, cases: Iterable[tuple]
) -> Iterator[dict[tuple, Future]]:
    """Submit `run_case(session, *case)` to a thread pool, using a new session for each case.

    On small inputs, query planning dominates, so a sequential run leaves all but one core idle.
    """
    pool = ThreadPoolExecutor(5)
    try:
        yield {case: pool.submit(run_case, spark.newSession(), *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request, *param_names: str) -> list[tuple]:
    """Return the values of the named parameters for each selected test in the calling module."""
    module_tests = [test for test in request.session.items if test.path == request.path]
    return [
        tuple(map(t.callspec.getparam, param_names))
        for t in module_tests
        if hasattr(t, "callspec")
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Run the query and return its total shuffle write: rows by default, or bytes for `dataSize`."""
    df.collect()
    return _sum_shuffle_metric(df._jdf.queryExecution().executedPlan(), metric)


def _sum_shuffle_metric(node, metric: str) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _sum_shuffle_metric(node.executedPlan(), metric)
    if name.endswith("QueryStage"):
        return _sum_shuffle_metric(node.plan(), metric)
    node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
    children = node.children()
    return node_value + sum(
        _sum_shuffle_metric(children.apply(n), metric) for n in range(children.size())
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
