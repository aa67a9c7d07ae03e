"""Table access and column expressions shared by all text corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.skew import is_sampled

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_OVERSAMPLE_MARGIN = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or folder `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    return size(words(text)).cast("long")


def doc_key() -> Column:
    """Build the composite key `doc`, which distinguishes documents with duplicate or null IDs."""
    return struct("doc_id", xxhash64(null_to_empty()).alias("text_hash")).alias("doc")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Spark does not eliminate common subexpressions inside the lambdas of array functions.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(numbers: Iterable, element_type: str) -> Column:
    """Build an array from one constant-folded string, avoiding an expression per element."""
    serialized = lit(" ".join(map(str, numbers)))
    return words(serialized).cast(f"array<{element_type}>")


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` distinct rows for model training.

    Rows are downsampled before the shuffle, so few surplus rows reach the final task.
    """
    row_hash = xxhash64(*df.columns)
    estimate = df.agg(approx_count_distinct(row_hash)).first()[0]
    sampled = df.filter(
        is_sampled(row_hash, (2 * max_rows + _OVERSAMPLE_MARGIN) / max(estimate, 1))
    )
    return sampled.distinct().orderBy(row_hash).limit(max_rows)
