"""Incremental stream-stream joins that handle out-of-order and arbitrarily late rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.folders import materialized
from tillhouse.functions.times import days
from tillhouse.operators.skew import join_skewed_lookup, filter_to_batch_keys
from tillhouse.reports.conversion import conversion_rate
from tillhouse.reports.facts import ITEM_KEY, SESSION, filter_not_null
from tillhouse.session import run_in_parallel
from tillhouse.streaming.batches import StreamJob, deduplicate_stream
from tillhouse.streaming.tables import BatchTable, KeyedTable
from tillhouse.warehouse import Warehouse

_CONVERSION_DDL = (
    "utm_source string, sessions bigint, orders bigint, conv_rate decimal(20,2)"
)
_REFUND_MATCH_DDL = (
    "order_item_refund_id bigint, order_item_id bigint, order_id bigint, product_id bigint,"
    " price_usd decimal(10,2), refund_amount_usd decimal(10,2),"
    " sold_at timestamp_ntz, refunded_at timestamp_ntz"
)


class IncrementalJoin:
    """An inner join of a parent and a child stream that emits each match exactly once.

    With unbounded lateness, Spark's stream-stream join would keep both inputs in state forever,
    with all children of a hot key in one partition. This class stores them in tables instead, and
    runs a salted join between each batch and the stored rows that match its join keys. The last
    column of `on` is the parent's primary key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        parents: DataFrame,
        children: DataFrame,
        on: Sequence[str],
        child_id: str,
    ):
        self._spark = warehouse.spark
        self._on = list(on)
        self._child_id = child_id
        streams = {
            "parents": filter_not_null(parents, *on),
            "children": filter_not_null(children, *on),
        }
        self._columns = {side: df.columns for side, df in streams.items()}
        self._seen = {
            side: BatchTable(warehouse, f"{name}_{side}", df.schema.toDDL())
            for side, df in streams.items()
        }
        parent_df, child_df = (
            df.withColumn("_side", lit(side)) for side, df in streams.items()
        )
        combined_df = parent_df.unionByName(child_df, allowMissingColumns=True)
        self.arrivals = deduplicate_stream(
            combined_df, coalesce(child_id, self._on[-1]), "_side"
        )

    def new_parents(self, batch: DataFrame) -> DataFrame:
        return self._side(batch, "parents")

    def new_pairs(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch of `arrivals` and return the new matches it produces."""
        new_rows = {side: self._side(batch, side) for side in self._seen}
        run_in_parallel(
            self._spark,
            lambda side: self._seen[side].write(batch_id, new_rows[side]),
            new_rows,
        )

        def read_history(side: str, probe_side: str) -> DataFrame:
            return filter_to_batch_keys(
                self._seen[side].before(batch_id), new_rows[probe_side], self._on
            )

        parents = read_history("parents", probe_side="children").unionByName(
            new_rows["parents"]
        )
        pending_children = read_history("children", probe_side="parents")
        return join_skewed_lookup(
            new_rows["children"], parents, self._on, self._child_id
        ).unionByName(
            join_skewed_lookup(
                pending_children, new_rows["parents"], self._on, self._child_id
            )
        )

    def _side(self, batch: DataFrame, side: str) -> DataFrame:
        return batch.filter(col("_side") == side).select(self._columns[side])


def conversion_by_source(
    sessions: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    name: str = "conversion_by_source",
) -> StreamJob:
    """Incrementally update the conversion report. An order counts once its session has arrived."""
    join = IncrementalJoin(
        warehouse,
        name,
        parents=filter_not_null(sessions, "utm_source").select(SESSION, "utm_source"),
        children=orders.select(SESSION, "order_id"),
        on=[SESSION],
        child_id="order_id",
    )
    report = KeyedTable(warehouse, name, _CONVERSION_DDL, key=["utm_source"])

    def aggregate_by_source(counts: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in ("sessions", "orders")]
        return counts.groupBy("utm_source").agg(*sums).select("*", conversion_rate())

    def update_report(batch: DataFrame, batch_id: int) -> None:
        new_sessions = join.new_parents(batch).selectExpr(
            "utm_source", "1 AS sessions", "0 AS orders"
        )
        new_orders = join.new_pairs(batch, batch_id).selectExpr("utm_source", "0", "1")
        report.merge(
            batch_id,
            aggregate_by_source(new_sessions.union(new_orders)),
            aggregate_by_source,
        )

    return StreamJob(name, warehouse, join.arrivals, update_report)


def refund_matches(
    items: DataFrame,
    refunds: DataFrame,
    warehouse: Warehouse,
    name: str = "refund_matches",
    return_days: int = 30,
) -> StreamJob:
    """Join refunds to their order items and append those paid within `return_days` of the sale."""
    sales = items.select(
        *ITEM_KEY, "product_id", "price_usd", col("created_at").alias("sold_at")
    )
    join = IncrementalJoin(
        warehouse,
        name,
        parents=filter_not_null(sales, "sold_at"),
        children=filter_not_null(refunds, "created_at").withColumnRenamed(
            "created_at", "refunded_at"
        ),
        on=ITEM_KEY,
        child_id="order_item_refund_id",
    )
    target = BatchTable(
        warehouse, name, _REFUND_MATCH_DDL, warehouse.layout_by("order_id")
    )
    in_return_period = col("refunded_at").between(
        col("sold_at"), col("sold_at") + days(return_days)
    )

    def append_matches(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            warehouse.spark, join.new_pairs(batch, batch_id).filter(in_return_period)
        ) as matched_df:
            target.write(batch_id, matched_df, sized_by=matched_df)

    return StreamJob(name, warehouse, join.arrivals, append_matches)
