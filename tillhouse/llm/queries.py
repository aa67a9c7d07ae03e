"""Queries that run each operator with production settings on a full table in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, length, sha2, size

from tillhouse.llm import (
    decontamination,
    licences,
    main_text,
    mixing,
    quality,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from tillhouse.llm.corpus import read_table, words
from tillhouse.llm.labelled_pages import generate_labelled_pages

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
PASSAGE_WORDS = 50
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(total=1.5, max_copies=2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag (`p_toxic` > 0.5) and per-category probabilities."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier_chain = toxicity.train_chain(
        docs, labels, toxicity.categories_from_keywords()
    )
    scores = toxicity.score_toxicity(docs, classifier_chain)
    return scores.select(
        "doc_id", (col("p_toxic") > 0.5).alias("toxic"), *scores.columns[1:]
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices in each document and return their licence families."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan_licences(docs, licences.train_classifier(docs))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    tree = main_text.train_tree(generate_labelled_pages(spark))
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"), tree)
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and duplicate word counts and a checksum of the words kept."""
    deduplicated = substrings.deduplicate_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    return deduplicated.withColumn("kept", words()).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to trusted documents and filter result."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, trusted_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    allocations = mixing.allocate_copies(
        docs, mixing.assign_weights_round_robin(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    allocated_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", allocated_words, "source", "copies"
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
