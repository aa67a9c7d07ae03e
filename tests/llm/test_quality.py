import math
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted, get_executed_plan, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.quality import QualityRules, drop_low_quality, evaluate_quality


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_reference_and_determine_result_without_trusted_documents(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        None,
        "",
        " \n\n ",
        "a",
        "a a a",
        "a a a a",
        "x\nx\n x\nx\r\n\t\n\t\nx",
        "🧮é #<|> $",
    ]
    texts += [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated[5:],
        generate_text("long", 150_000),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[9])]
    docs = create_documents_df(spark, rows)
    quality_df = evaluate_quality(docs, docs.limit(0))
    assert collect_sorted(quality_df) == collect_sorted(
        (
            i,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
            0.0,
        )
        for i, text in rows
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(quality_df))


def test_score_is_mean_log_ratio_of_trusted_to_corpus_counts(spark):
    texts = ["aa bb, aa", "aa bb cc", "cc!! cc!!"]
    doc_tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    doc_ngrams = [[*tokens, *zip(tokens, [*tokens[1:], None])] for tokens in doc_tokens]
    trusted_counts = Counter(doc_ngrams[0])
    corpus_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    trusted_ratio = trusted_counts.total() / corpus_counts.total()
    expected = [
        sum(
            math.log(
                (trusted_counts[ngram] + 1) / (corpus_counts[ngram] * trusted_ratio + 1)
            )
            for ngram in ngrams
        )
        / len(ngrams)
        for ngrams in doc_ngrams
    ]
    docs = create_documents_df(spark, enumerate(texts))
    quality_df = evaluate_quality(
        docs, docs.filter("doc_id = 0"), QualityRules(smoothing=1)
    )
    scores = [score for _, score in collect_sorted(quality_df["doc_id", "score"])]
    assert scores == pytest.approx(expected, abs=1e-4)


def test_filter_drops_noisy_text_that_passes_base_rules(spark):
    # Synthetic, deliberately low-quality texts.
    noisy_rows = [
        (100 + n, generate_text(n, 200).replace(" ", " ## | ")) for n in range(8)
    ]
    clean_rows = [
        *[(n, generate_text(("clean", n), 200)) for n in range(60)],
        (None, generate_text("no id", 200)),
    ]
    docs = create_documents_df(
        spark, [*clean_rows, *noisy_rows, (200, None), clean_rows[0]]
    )
    filtered_df = drop_low_quality(docs, docs.filter("doc_id < 30"))
    assert collect_sorted(filtered_df["doc_id", "text"]) == collect_sorted(
        [*clean_rows, clean_rows[0]]
    )
    assert preserves_extra_columns(filtered_df, docs)


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    trusted_df = queries.trusted_documents(spark, sample_dir).filter("doc_id % 2 = 0")
    quality_df = evaluate_quality(docs, trusted_df).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    outcomes = [
        (labels[i], is_kept)
        for i, is_kept in collect_tuples(quality_df["doc_id", "kept"])
        if i in labels
    ]
    assert set(outcomes) == {(0, False), (1, True)}
