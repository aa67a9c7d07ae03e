"""End-to-end CLI tests, from synthetic CSV files to printed reports."""

import pytest

from tillhouse.catalogue import QUERIES
from tillhouse.cli import main

FILES = {
    "products.csv": ["1,2024-01-01 00:00:00,Kite"],
    "website_sessions_1.csv": ["1,,7,0,ads,,,mobile,", "2,,7,1,ads,,,mobile,"],
    "website_sessions_2.csv": ["2,,7,1,resent,,,mobile,"],
    "website_pageviews.csv": ["1,,1,/"],
    "orders.csv": ["1,,2,7,1,1,9.99,4.00"],
    "order_items.csv": ["1,,1,1,1,9.99,4.00"],
    "order_item_refunds.csv": [],
}


def parse_printed_rows(capsys) -> list[list[str]]:
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]]


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )
