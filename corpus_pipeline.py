"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes a Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input columns, including extra ones, and an empty corpus produces
empty output. Each stage documents how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.folders import IterationCheckpoints
from tillhouse.llm import decontamination, mixing, quality, queries, simhash, substrings
from tillhouse.llm.corpus import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Does not deduplicate rows."""
    return quality.drop_low_quality(docs, queries.trusted_documents(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate group.

    Exact duplicate rows are also deduplicated, and all texts without words form one group.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and recompute `n_chars`.

    A document is dropped if all its words are removed. Null, empty and short texts pass through
    unchanged, and rows with the same ID are not deduplicated against each other.
    """
    deduped_df = substrings.drop_repeated_passages(docs, queries.PASSAGE_WORDS)
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return deduped_df.withColumns(length_columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Keep null or empty texts and duplicate rows."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled `copy` of a document.

    Null is treated as its own source, and duplicate rows are counted separately.
    """
    weights = mixing.assign_weights_round_robin(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_CONFIG)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    only recomputes its share of one stage. A checkpoint is deleted once the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints(keep=1)
    for _, stage in STAGES:
        docs = checkpoints.add(stage(spark, docs, sf_dir))
    return docs
