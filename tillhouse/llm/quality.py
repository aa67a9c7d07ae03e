"""Quality filtering using count-based heuristics and similarity to trusted documents.

Hashed n-grams are counted over the full corpus and its trusted subset, giving two multinomial
distributions (as in Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). A document's score is its mean log-likelihood ratio per n-gram. The implementation uses only
built-in Spark functions. Only the counts are shuffled; documents are scored map-side.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    constant_array,
    let,
    null_to_empty,
    sample_training_rows,
    row_struct,
    words,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Tokenize runs of ASCII punctuation separately, so noise is detected regardless of adjacent words.
_TOKEN_PATTERN = r"[^ \t\n\x0B\f\r{0}]+|[{0}]+".format(re.escape(string.punctuation))
_REPETITION_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and scoring model settings.

    Text similar to the trusted documents scores slightly above 0. At the default `min_score`, an
    n-gram is on average two thirds as likely in the trusted set as in the corpus. `smoothing` is
    added to both counts of a bucket so that sparse buckets have a ratio near 1. The trusted
    distribution is fitted on at most `max_trusted` documents; the corpus distribution uses all.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.4
    bucket_bits: int = 14
    smoothing: float = 5.0
    max_trusted: int = 200_000


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and filter result.

    `trusted` contains the `doc_id` of known high-quality documents.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by trigrams that occur more than once in the text.
    - `base_failed`: whether the text fails the minimum word count or the repetition check.
    - `kept`: whether both checks pass and `score` is at least `min_score`.

    Null and empty texts have counts and a score of 0, and fail. Duplicate rows each contribute to
    the corpus counts and get the same result. A null id is never trusted. With no trusted
    documents, all scores are 0 and only the heuristics apply.
    """
    return _compute_quality_metrics(docs, trusted, rules, col("doc_id"))


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return (
        _compute_quality_metrics(docs, trusted, rules, row_struct())
        .filter("kept")
        .select("row.*")
    )


def _compute_quality_metrics(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules, passthrough_col: Column
) -> DataFrame:
    text_words = col("words")
    n_words = col("n_words")
    tokenized = docs.select(
        passthrough_col, null_to_empty().alias("text"), words().alias("words")
    )
    windowed = tokenized.withColumn("windows", _hash_and_sort_windows(text_words))
    n_repeat_words = let(
        _find_repeated_window_starts(text_words, col("windows")), _count_covered_words
    )
    filter_metrics = struct(
        size(text_words).cast("long").alias("n_words"),
        n_repeat_words.cast("long").alias("n_repeat_words"),
        _compute_quality_score(_compute_log_ratios(docs, trusted, rules), rules).alias(
            "score"
        ),
    )
    # Use a generator so the optimizer does not recompute these metrics in downstream filters.
    with_metrics = windowed.select("*", inline(array(filter_metrics)))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return with_metrics.select(
        with_metrics[0],
        n_words,
        length(concat_ws("", text_words)).cast("long").alias("word_chars"),
        regexp_count("text", lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        _count_duplicate_lines().cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("score") >= rules.min_score)).alias("kept"),
        "score",
    )


def _compute_log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules
) -> Column:
    """Return a constant array of log(trusted probability / corpus probability) per bucket."""
    trusted_ids = sample_training_rows(trusted.select("doc_id"), rules.max_trusted)
    buckets = _hash_ngrams_to_buckets(
        F.hash("token"), F.hash(get("tokens", col("place") + 1)), rules
    )
    # Avoid lambdas so the whole aggregation uses codegen. A non-outer explode would tokenize twice.
    counts = (
        docs.select("doc_id", "text")
        .join(broadcast(trusted_ids.withColumn("trusted", lit(True))), "doc_id", "left")
        .select("trusted", _tokenize().alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .filter(col("token").isNotNull())
        .select("trusted", explode(array(buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    ratios = [1.0] * 2**rules.bucket_bits
    for row in counts:
        ratios[row.bucket] = (row.trusted + rules.smoothing) / (
            row.raw * trusted_fraction + rules.smoothing
        )
    return constant_array((round(math.log(ratio), 4) for ratio in ratios), "double")


def _tokenize() -> Column:
    return regexp_extract_all(null_to_empty(), lit(_TOKEN_PATTERN), 0)


def _hash_ngrams_to_buckets(
    token_hash: Column, next_hash: Column, rules: QualityRules
) -> list[Column]:
    """Return the unigram and bigram buckets, given the hashes of a token and the next token."""
    bigram_hash = shiftright(token_hash, 16).bitwiseXOR(next_hash)
    return [
        ngram_hash.bitwiseAND(2**rules.bucket_bits - 1)
        for ngram_hash in (token_hash, bigram_hash)
    ]


def _compute_quality_score(log_ratios: Column, rules: QualityRules) -> Column:
    def score_token(token_hash: Column, next_hash: Column) -> Column:
        unigram_bucket, bigram_bucket = _hash_ngrams_to_buckets(
            token_hash, next_hash, rules
        )
        return log_ratios[unigram_bucket] + log_ratios[bigram_bucket]

    def compute_mean_log_ratio(hashes: Column) -> Column:
        end_of_text = F.hash(lit(None))
        token_scores = zip_with(
            hashes, _drop_first(array_append(hashes, end_of_text)), score_token
        )
        total = aggregate(token_scores, lit(0.0), lambda acc, score: acc + score)
        return total / greatest(2 * size(hashes), lit(1))

    return let(
        transform(_tokenize(), lambda token: F.hash(token)), compute_mean_log_ratio
    )


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, size(items))


def _count_duplicate_lines() -> Column:
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _hash_and_sort_windows(text_words: Column) -> Column:
    """Pack each window into a long (hash in the high 32 bits, start index in the low) and sort."""

    def encode_windows(hashes: Column) -> Column:
        def encode_window(_: Column, start: Column) -> Column:
            window_hash = xxhash64(
                *[hashes[start + offset] for offset in range(_REPETITION_NGRAM_SIZE)]
            )
            return shiftleft(window_hash, 32).bitwiseOR(start)

        n_windows = greatest(size(hashes) - _REPETITION_NGRAM_SIZE + 1, lit(0))
        return transform(F.slice(hashes, 1, n_windows), encode_window)

    return sort_array(
        let(transform(text_words, lambda word: F.hash(word)), encode_windows)
    )


def _find_repeated_window_starts(text_words: Column, windows: Column) -> Column:
    """Return the start indices of repeated windows, comparing text only when hashes match."""

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(2**31 - 1).cast("int")
        phrase = concat_ws(
            " ",
            *[text_words[start + offset] for offset in range(_REPETITION_NGRAM_SIZE)],
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    candidates = _find_adjacent_duplicates(
        windows, lambda window: shiftright(window, 32)
    )
    sorted_candidates = sort_array(transform(array_distinct(candidates), decode_window))
    duplicates = let(
        sorted_candidates,
        lambda items: _find_adjacent_duplicates(items, lambda window: window.phrase),
    )
    return sort_array(duplicates["start"])


def _find_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return both items of each adjacent pair with equal keys. Items in two pairs appear twice."""

    def pair_if_equal(item: Column, next_item: Column) -> Column:
        return when(key(item) == key(next_item), array(item, next_item))

    return flatten(
        array_compact(zip_with(sorted_items, _drop_first(sorted_items), pair_if_equal))
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, i: least(start - get(starts, i - 1), lit(_REPETITION_NGRAM_SIZE)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)
