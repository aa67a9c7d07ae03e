"""Helpers for building and inspecting small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import create_small_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row doc words windows place fingerprint removed score kept size rank copy hash".split()

_SYLLABLES = [a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "u", "é")]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic pseudo-words. Texts with different seeds overlap only by chance."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=2)) for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and `extra_schema`, then add `CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def preserves_extra_columns(result_df: DataFrame, input_df: DataFrame) -> bool:
    extra_values = {
        tuple(row) for row in result_df.select(CONFLICTING_COLUMNS).distinct().collect()
    }
    return result_df.columns == input_df.columns and extra_values == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a corpus's `documents` and `conversations` tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))
