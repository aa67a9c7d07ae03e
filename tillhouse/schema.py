"""Schema definitions for the shop's six tables.

CSV parsing, staging tables, warehouse layouts and audits are all derived from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

ID = "bigint"
INT = "int"
MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"
TEXT = "string"


@dataclass(frozen=True)
class ColumnSpec:
    """A column and its staging size limit: decimal digits for integers, UTF-8 bytes for text."""

    name: str
    type: str
    limit: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first column is the primary key.

    Rows are distributed randomly if there is no layout key.
    """

    name: str
    layout_key: str | None
    columns: tuple[ColumnSpec, ...]

    @property
    def primary_key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """An unenforced reference from a child table's column to the parent table's primary key."""

    child: TableSpec
    column: str
    parent: TableSpec


@dataclass(frozen=True)
class JoinSpec:
    """A join commonly used by reports. The join keys have the same names in both tables."""

    left: TableSpec
    right: TableSpec
    columns: tuple[str, ...]


PRODUCTS = TableSpec(
    "products",
    layout_key=None,
    columns=(
        ColumnSpec("product_id", ID, 10),
        ColumnSpec("created_at", TIME),
        ColumnSpec("product_name", TEXT, 200),
    ),
)
SESSIONS = TableSpec(
    "website_sessions",
    layout_key="website_session_id",
    columns=(
        ColumnSpec("website_session_id", ID, 10),
        ColumnSpec("created_at", TIME),
        ColumnSpec("user_id", ID, 10),
        ColumnSpec("is_repeat_session", INT, 1),
        ColumnSpec("utm_source", TEXT, 100),
        ColumnSpec("utm_campaign", TEXT, 100),
        ColumnSpec("utm_content", TEXT, 100),
        ColumnSpec("device_type", TEXT, 50),
        ColumnSpec("http_referer", TEXT, 200),
    ),
)
PAGEVIEWS = TableSpec(
    "website_pageviews",
    layout_key="website_session_id",
    columns=(
        ColumnSpec("website_pageview_id", ID, 10),
        ColumnSpec("created_at", TIME),
        ColumnSpec("website_session_id", ID, 10),
        ColumnSpec("pageview_url", TEXT, 200),
    ),
)
ORDERS = TableSpec(
    "shop_orders",
    layout_key="website_session_id",
    columns=(
        ColumnSpec("order_id", ID, 10),
        ColumnSpec("created_at", TIME),
        ColumnSpec("website_session_id", ID, 10),
        ColumnSpec("user_id", ID, 10),
        ColumnSpec("primary_product_id", ID, 10),
        ColumnSpec("items_purchased", INT, 10),
        ColumnSpec("price_usd", MONEY),
        ColumnSpec("cogs_usd", MONEY),
    ),
)
ITEMS = TableSpec(
    "order_items",
    layout_key="order_id",
    columns=(
        ColumnSpec("order_item_id", ID, 10),
        ColumnSpec("created_at", TIME),
        ColumnSpec("order_id", ID, 10),
        ColumnSpec("product_id", ID, 10),
        ColumnSpec("is_primary_item", INT, 1),
        ColumnSpec("price_usd", MONEY),
        ColumnSpec("cogs_usd", MONEY),
    ),
)
REFUNDS = TableSpec(
    "order_item_refunds",
    layout_key="order_id",
    columns=(
        ColumnSpec("order_item_refund_id", ID, 10),
        ColumnSpec("created_at", TIME),
        ColumnSpec("order_item_id", ID, 10),
        ColumnSpec("order_id", ID, 10),
        ColumnSpec("refund_amount_usd", MONEY),
    ),
)

FACT_TABLES = (SESSIONS, PAGEVIEWS, ORDERS, ITEMS, REFUNDS)
TABLES = (PRODUCTS, *FACT_TABLES)
TABLE_NAMES = tuple(table.name for table in TABLES)

FOREIGN_KEYS = (
    ForeignKey(PAGEVIEWS, "website_session_id", SESSIONS),
    ForeignKey(ORDERS, "website_session_id", SESSIONS),
    ForeignKey(ORDERS, "primary_product_id", PRODUCTS),
    ForeignKey(ITEMS, "order_id", ORDERS),
    ForeignKey(ITEMS, "product_id", PRODUCTS),
    ForeignKey(REFUNDS, "order_id", ORDERS),
    ForeignKey(REFUNDS, "order_item_id", ITEMS),
)

JOINS = (
    JoinSpec(SESSIONS, PAGEVIEWS, ("website_session_id",)),
    JoinSpec(SESSIONS, ORDERS, ("website_session_id",)),
    JoinSpec(ORDERS, ITEMS, ("order_id",)),
    JoinSpec(ITEMS, REFUNDS, ("order_id", "order_item_id")),
    JoinSpec(PRODUCTS, ITEMS, ("product_id",)),
)

# The outlet site does not block bots. Many of its sessions are labelled: is_robot = 1 marks a bot.
OUTLET_SESSIONS = replace(SESSIONS, name="outlet_sessions")
OUTLET_PAGEVIEWS = replace(PAGEVIEWS, name="outlet_pageviews")
ROBOT_LABELS = TableSpec(
    "robot_labels",
    layout_key="website_session_id",
    columns=(
        ColumnSpec("website_session_id", ID),
        ColumnSpec("labelled_at", TIME),
        ColumnSpec("is_robot", INT),
    ),
)
OUTLET_TABLES = (OUTLET_SESSIONS, OUTLET_PAGEVIEWS, ROBOT_LABELS)

# Raw CSV landing table: one row per record of each file, including headers and blank lines.
# record_id increases in arrival order; record_no is the 1-based position within the file.
CSV_RECORDS = TableSpec(
    "csv_records",
    layout_key=None,
    columns=(
        ColumnSpec("record_id", ID),
        ColumnSpec("target_table", TEXT),
        ColumnSpec("file_name", TEXT),
        ColumnSpec("record_no", ID),
        ColumnSpec("raw_text", TEXT),
    ),
)
