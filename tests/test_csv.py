"""Tests for the CSV dialect. All records are synthetic, and many are intentionally malformed."""

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import create_csv_records_df, collect_tuples
from tillhouse.functions.csv import BYTE_ORDER_MARK
from tillhouse.plans import queries
from tillhouse.plans.direct import load_files
from tillhouse.schema import ITEMS, PRODUCTS, SESSIONS
from tillhouse.sources.csv_records import ParsedBatch, parse

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 64,
    "spark.sql.files.maxPartitionNum": 8,
}


def convert_fields(spark, column: str, fields: list[str]) -> dict:
    """Parse each field as `column` of the items table and map it to its value or rejection reason."""
    lines = [
        ",".join(
            {"order_item_id": "1", column: field}.get(name, "")
            for name in ITEMS.column_names
        )
        for field in fields
    ]
    parsed_df = parse(create_csv_records_df(spark, ITEMS, *lines), ITEMS).orderBy(
        "record_id"
    )
    return dict(
        zip(
            fields,
            [
                reason or value
                for reason, value in collect_tuples(parsed_df["reason", column])
            ],
        )
    )


def test_parses_integers(spark):
    valid = {
        " 7 ": 7,
        "+7": 7,
        "-007": -7,
        "0" * 40 + "7": 7,
        '"7"': 7,
        "": None,
        '""': None,
    }
    invalid = [
        " ",
        "NULL",
        "7.0",
        "1e2",
        "1_0",
        "- 7",
        "\t7",
        '"7\n"',
        "٧",
        "7L",
        str(2**63),
    ]
    boundary_cases = {
        "9" * 10: 10**10 - 1,
        "-" + "9" * 10: 1 - 10**10,
        str(-(2**63)): "over_limit",
    }
    expected = valid | boundary_cases | dict.fromkeys(invalid, "bad_value")
    assert convert_fields(spark, "order_id", list(expected)) == expected


def test_flags_must_be_single_digit_int32(spark):
    expected = {"-9": -9, "01": 1, "10": "over_limit", "3000000000": "bad_value"}
    assert convert_fields(spark, "is_primary_item", list(expected)) == expected


def test_money_rounds_half_away_from_zero(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 60: "1.00",
        " +3 ": "3.00",
    }
    invalid = [
        "5.",
        ".5",
        "1e2",
        "NaN",
        "$5",
        '"1,5"',
        "99999999.995",
        "123456789.00",
        "9" * 50,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid, "bad_value")
    assert convert_fields(spark, "price_usd", list(expected)) == expected


def test_parses_timestamps(spark):
    valid = {
        "2024-1-5 3:4:5": datetime(2024, 1, 5, 3, 4, 5),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid = [
        *[
            "2023-02-29 00:00:00",
            "2024-01-05 24:00:00",
            "2024-01-05 00:00:60",
            "2024-01-05",
        ],
        *["24-01-05 00:00:00", "0000-01-05 00:00:00", "2024-01-05T00:00:00"],
        *[" 2024-01-05 00:00:00", "2024-01-05 00:00:00.5", "2024-01-05 00:00:00Z"],
    ]
    expected = valid | dict.fromkeys(invalid, "bad_value")
    assert convert_fields(spark, "created_at", list(expected)) == expected


def test_preserves_text_verbatim(spark):
    long_text = 'a",' * 50_000
    expected = {
        " NULL ": " NULL ",
        '"a ""b"", c"': 'a "b", c',
        '"two\r\nlines"': "two\r\nlines",
        'say "hi",extra': 'say "hi"',
        '"back\\",extra': "back\\",
        '""""': '"',
        '""': None,
        '"' + long_text.replace('"', '""') + '"': long_text,
    }
    records_df = create_csv_records_df(
        spark, PRODUCTS, *[f"1,,{field}" for field in expected]
    )
    names_df = parse(records_df, PRODUCTS).orderBy("record_id").select("product_name")
    assert [name for (name,) in collect_tuples(names_df)] == list(expected.values())


def test_rejected_records_report_most_severe_error_and_its_first_column(spark):
    expected = {
        "x,,1": ("short_record", "is_repeat_session"),
        "12345678901,soon,x,,,,,,": ("bad_value", "created_at"),
        f",,,,,,,{'é' * 26},": ("over_limit", "device_type"),
        ",,,,,,,,": ("null_key", "website_session_id"),
        "7,,,10,,,,,": ("over_limit", "is_repeat_session"),
        f"7,,,,,,,{'é' * 25},": None,
        " 007 ,,,,other,,,,,extra": ("duplicate_key", "website_session_id"),
        "": None,
    }
    rejected_rows = (
        ParsedBatch(create_csv_records_df(spark, SESSIONS, *expected), [SESSIONS])
        .refused()
        .collect()
    )
    actual = {row.raw_text: (row.reason, row.column_name) for row in rejected_rows}
    assert {text: actual.get(text) for text in expected} == expected
