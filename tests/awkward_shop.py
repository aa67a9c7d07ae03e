"""A small synthetic shop dataset covering the edge cases that its table schemas allow.

Includes nulls throughout, duplicates, skewed keys, orphaned foreign keys, boundary IDs, tied
timestamps, timestamps in a daylight saving gap, and deliberately corrupted CSV records.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillhouse.functions.csv import BYTE_ORDER_MARK
from tillhouse.schema import (
    CSV_RECORDS,
    FACT_TABLES,
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    PRODUCTS,
    REFUNDS,
    SESSIONS,
    TableSpec,
)

_BOUNDARY_IDS = [-(2**63), -7, 0, 10**10, 2**63 - 2, 2**63 - 1]
_UNICODE_FORMS = [
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
_SOURCES = ["ads"] * 6 + ["Ads", " ads ", "", "NULL", "start", "İX", *_UNICODE_FORMS]
_CAMPAIGNS = [
    "brand",
    "spring",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "é" * 51,
]
_DEVICES = ["desktop", "desktop", "mobile", "Mobile", "", "d" * 50, "d" * 51]
_REFERERS = [
    "https://Find.Example/a?b",
    "HTTP://find.example:80",
    "find.example",
    "file:///x",
    "x?to=https://É.example#top",
    "",
]
_PAGES = [
    "/",
    "/product/a",
    "/product/b",
    "/basket",
    "/delivery",
    "/payment",
    "/confirmation",
]
_EDGE_CASE_PAGES = ["/Basket", "/basket ", "", "/product", "start", "/" + "p" * 200]
_PRODUCT_NAMES = ["kite", "kite", "Kite", "kite ", None, "凧", "drum", "unsold"]
_EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        " ",
        "NULL",
        "x",
        " 7 ",
        "+7",
        "007",
        "-0",
        "7.0",
        "1e2",
        "٧",
        "\t7",
        '"7"',
    ],
    *[
        "3000000000",
        "12345678901",
        "9223372036854775808",
        "1.005",
        "-1.005",
        "5.",
        ".5",
    ],
    *["99999999.994", "99999999.995", '"a,b"', '"a""b"', 'a"b', '"7\n"', '"\n"', '","'],
    *[
        "2024-3-5 1:2:3",
        "2024-02-30 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 00:00:60",
    ],
    *[
        "2024-03-01",
        " 2024-03-01 00:00:00",
        "2024-03-01T00:00:00",
        "2024-03-10 02:30:00",
    ],
]


def generate_edge_case_shop(seed: int = 0) -> dict[TableSpec, list[tuple]]:
    """Generate rows for the six shop tables and a batch of raw CSV records."""
    rng = random.Random(seed)

    def make_ids(count: int) -> list[int]:
        return [*range(1, count + 1), *_BOUNDARY_IDS]

    def random_fk(count: int) -> int:
        """Return a skewed foreign key: a third reference ID 1, and a few are orphaned."""
        return 1 if rng.random() < 1 / 3 else rng.choice(make_ids(count + count // 10))

    def random_timestamp() -> datetime:
        """Return a timestamp on a coarse grid, so ties and exact interval boundaries are common."""
        day = rng.choice([-71, -37, -30, -8, -7, -1, 0, 0, 0, 1, 7, 23, 30, 31, 60])
        micros = rng.choice([0] * 8 + [1, 999_999])
        offset = timedelta(days=day, minutes=30 * rng.randrange(8), microseconds=micros)
        return datetime(2024, 3, 10) + offset

    def random_amount() -> Decimal:
        return Decimal(
            rng.choice(["0.00", "0.01", "-3.00", "9.99", "9.99", "20", "99999999.99"])
        )

    def make_row(row_id: int, *values) -> tuple:
        return row_id, *[
            None if rng.random() < 0.08 else value
            for value in (random_timestamp(), *values)
        ]

    def random_flag() -> int:
        return rng.choice([0, 0, 1, 1, -1, 10])

    def random_page() -> str:
        return rng.choice(_PAGES if rng.random() < 0.9 else _EDGE_CASE_PAGES)

    string_choices = (_SOURCES, _CAMPAIGNS, ["a", "b"], _DEVICES, _REFERERS)
    shop = {
        PRODUCTS: [
            (product_id, random_timestamp(), name)
            for product_id, name in enumerate(_PRODUCT_NAMES, 1)
        ],
        SESSIONS: [
            make_row(i, random_fk(50), random_flag(), *map(rng.choice, string_choices))
            for i in make_ids(150)
        ],
        PAGEVIEWS: [
            make_row(i, random_fk(110), random_page()) for i in make_ids(1_500)
        ],
        ORDERS: [
            make_row(
                i,
                random_fk(150),
                random_fk(50),
                random_fk(7),
                random_flag(),
                random_amount(),
                random_amount(),
            )
            for i in make_ids(90)
        ],
        ITEMS: [
            make_row(
                i,
                random_fk(90),
                random_fk(7),
                random_flag(),
                random_amount(),
                random_amount(),
            )
            for i in make_ids(200)
        ],
    }
    refunded_items = [
        rng.choice(shop[ITEMS][: rng.choice([2, 206, 206])]) for _ in make_ids(120)
    ]
    shop[REFUNDS] = [
        make_row(
            i,
            *(rng.choice([value] * 9 + [999]) for value in (item[0], item[2])),
            random_amount(),
        )
        for i, item in zip(make_ids(120), refunded_items)
    ]
    shop[CSV_RECORDS] = _generate_csv_records(shop, rng)
    for table in FACT_TABLES:
        rows = shop[table]
        rows += rng.sample(rows, len(rows) // 10) + [rows[2]] * (len(rows) // 5)
        rng.shuffle(rows)
    return shop


def _generate_csv_records(
    shop: dict[TableSpec, list[tuple]], rng: random.Random
) -> list[tuple]:
    """Generate existing, new, updated and malformed records across three CSV files per table."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        must_quote = any(char in text for char in ',"\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    def random_record(rows: list[tuple]) -> str:
        values = list(rng.choice(rows[:60]))
        if rng.random() < 0.3:
            values[0] = rng.randrange(5_000, 5_030)
        if rng.random() < 0.3:
            values[-1] = rng.choice(rows)[-1]
        fields = list(map(format_field, values))
        if rng.random() < 0.35:
            fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        return ",".join(
            rng.choice([fields] * 12 + [fields[:-1], fields[:1], [], [*fields, ""]])
        )

    records = [
        ("unknown_table", "other.csv", 1, "a,b"),
        ("unknown_table", "other.csv", 2, "1,2"),
    ]
    for table, rows in shop.items():
        header = ",".join(table.column_names)
        bom_header = BYTE_ORDER_MARK + ",".join(map(format_field, table.column_names))
        headers = [header, bom_header, header.upper(), ""]
        files = {
            "first.csv": enumerate(
                [rng.choice(headers), *[random_record(rows) for _ in range(80)]], 1
            ),
            "no header/é %.csv": enumerate(
                [header, *[random_record(rows) for _ in range(40)]], 2
            ),
            f"{table.name}.csv": [(1, random_record(rows))],
        }
        records += [
            (table.name, name, *line) for name, lines in files.items() for line in lines
        ]
    return [(10 * index, *record) for index, record in enumerate(records)]
