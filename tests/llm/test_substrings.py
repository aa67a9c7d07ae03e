import math
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_sorted
from tillhouse.definitions import load_sql_definition
from tillhouse.llm import queries, substrings
from tillhouse.session import settings


def deduplicate_by_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    tokenized_docs = [
        (math.inf if i is None else i, split_words(text)) for i, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(tokenized_docs):
        for pos in range(len(words) - width + 1):
            min_rank_by_ngram.setdefault(tuple(words[pos : pos + width]), rank)
    results = []
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs):
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            pos
            for pos in starts
            if min_rank_by_ngram[tuple(words[pos : pos + width])] < rank
        ]
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + width)
        }
        results.append(
            (
                doc_id,
                [w for pos, w in enumerate(words) if pos not in removed],
                sorted(removed),
            )
        )
    return results


def generate_edge_case_rows() -> list[tuple]:
    """Generate documents with shared passages, a two-word vocabulary, nulls and other edge cases."""
    rng = random.Random(2)
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate([4, 12, 49, 50, 51, 130])
    ]

    def build_text(doc_id: int) -> str:
        unique_passages = [
            generate_text((doc_id, n), rng.randrange(40)) for n in range(2)
        ]
        return rng.choice(" \n").join(rng.sample([*passages, *unique_passages], 4))

    rows = [(doc_id, build_text(doc_id)) for doc_id in rng.sample(range(-50, 500), 120)]
    rows += [(600 + n, " ".join(rng.choices("ab", [20, 1], k=200))) for n in range(12)]
    rows += [(700 + n, "same " * (40 + 70 * n)) for n in range(4)]
    rows += [
        (800, None),
        (801, ""),
        (802, " \n"),
        (None, passages[5]),
        (None, generate_text("new", 60)),
    ]
    return [
        *rows,
        *rows[:5],
        rows[-1],
        (900, generate_text("long", 30_000)),
        (899, generate_text("long", 20_000)),
    ]


@pytest.mark.parametrize(
    ("width", "options", "strings_per_sort"),
    [
        (50, {}, 2048),
        (50, LARGE_DATA_CONF, 2048),
        (50, {}, 8),
        (3, LARGE_DATA_CONF, 512),
    ],
    ids=["whole_buckets", "spread_buckets", "oversized_buckets", "short_windows"],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, width, options, strings_per_sort
):
    monkeypatch.setattr(substrings, "_STRINGS_PER_SORT", strings_per_sort)
    rows = generate_edge_case_rows()
    with settings(spark, options):
        deduplicated = substrings.deduplicate_passages(
            create_documents_df(spark, rows), width
        ).collect()
    actual = [
        (
            row.doc_id,
            split_words(row.text),
            [pos for span in row.removed for pos in range(*span)],
        )
        for row in deduplicated
    ]
    assert collect_sorted(actual) == collect_sorted(
        deduplicate_by_brute_force(rows, width)
    )
    assert [row.n_removed for row in deduplicated] == [
        len(removed) for _, _, removed in actual
    ]


def test_filter_preserves_whitespace_and_columns_and_drops_only_fully_duplicated_docs(
    spark,
):
    rows = [
        (1, "a b c"),
        (2, " x\n\na b\tc  y  z\n"),
        (3, "a  b c "),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    result_df = substrings.drop_repeated_passages(docs_df, window_words=3)
    assert collect_sorted(result_df["doc_id", "text"]) == [
        rows[0],
        (2, " x\n\ny  z\n"),
        *rows[3:],
    ]
    assert preserves_extra_columns(result_df, docs_df)


def test_hot_passage_is_distributed_across_tasks(spark):
    rows = [
        (n, generate_text(n, 30) + " " + generate_text(n if n % 3 else "hot", 90))
        for n in range(90)
    ]
    sample_df = create_documents_df(spark, rows).select(
        col("doc_id").alias("doc"), "text"
    )
    texts = sample_df.toArrow()["text"].combine_chunks()
    doc_indices, _, split_counts, _, _ = substrings._Partitioning.fit(
        sample_df, 50
    ).super_kmers(texts)
    assert set(split_counts) == {1, 30}
    assert set(doc_indices[split_counts > 1]) == set(range(0, 90, 3))


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(load_sql_definition("repeated_passage_report"), sample_dir)
    assert_same_rows(
        queries.repeated_passage_report(spark, sample_dir).toArrow(), expected
    )
