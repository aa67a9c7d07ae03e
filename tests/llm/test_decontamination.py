"""Tests for benchmark decontamination. The questions defined here are synthetic."""

from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted, collect_tuples
from tillhouse.llm import decontamination, queries
from tillhouse.operators.frames import create_small_dataframe

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market with {} and then {} walks {} {} back home alone."
    " How far did {} walk in all that afternoon?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", 3, "miles", "Ann", "Tom", 5, "miles", "Tom")
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, "what colour is a ripe lemon"),
    (3, "yes or no"),
    (4, None),
]

LEAK_CASES = {
    "verbatim": (ITEM, 1, 0),
    "shouted": (ITEM.upper().replace(" ", "!!\n"), 1, 0),
    "lower case": (ITEM.lower(), 1, 0),
    "new numbers": (
        ITEM.replace("3", "12.5").replace("5 miles back", "nine miles back"),
        1,
        2,
    ),
    "all new": (
        QUESTION_TEMPLATE.format(
            "Maria", 40, "km", "Émile", "Maria", "1,200", "km", "Maria"
        ),
        1,
        8,
    ),
    "word added": (ITEM.replace("and then", "and only then"), 1, 0),
    "short item": ("What colour is a ripe lemon?", 2, 0),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Bob", 4, "kg", "Bob", "Carl", 4, "hours", "Dan"),
    "to the market with Ann and then Tom walks",
    "what colour is a ripe banana, yes or no",
    " ".join(map(str, range(200))),
    generate_text("long", 400_000),
    "",
    None,
]


def create_benchmark_df(spark, items=ITEMS):
    return create_small_dataframe(spark, items, "item_id long, text string")


def test_flags_reparameterised_items_but_not_inconsistent_substitutions(
    spark, as_if_large
):
    texts = [
        f"{generate_text(name, 40)} {text} {generate_text(text, 9)}"
        for name, (text, _, _) in LEAK_CASES.items()
    ]
    rows = [
        *enumerate(texts + CLEAN_TEXTS),
        (0, texts[0]),
        (0, "clean under a leaking id"),
        (None, ITEM),
    ]
    actual = decontamination.find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    ).collect()

    expected = {text: [leak[1:]] for text, leak in zip(texts, LEAK_CASES.values())} | {
        ITEM: [(1, 0)]
    }
    assert collect_sorted(
        (r.doc_id, r.contaminated, [leak[::2] for leak in r.leaks]) for r in actual
    ) == collect_sorted(
        (doc_id, text in expected, expected.get(text, [])) for doc_id, text in rows
    )


def test_filter_is_exact_when_bloom_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
    clean_rows = [(1, generate_text(1, 500)), (1, generate_text(1, 500)), (None, None)]
    docs = create_documents_df(spark, [*clean_rows, (2, LEAK_CASES["all new"][0])])
    filtered_df = decontamination.drop_contaminated(docs, create_benchmark_df(spark))
    assert collect_sorted(filtered_df["doc_id", "text"]) == collect_sorted(clean_rows)
    assert preserves_extra_columns(filtered_df, docs)


def test_empty_benchmark_flags_no_documents(spark):
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, [(1, ITEM)]), create_benchmark_df(spark, [])
    )
    assert collect_tuples(leaks_df) == [(1, False, [])]


def test_sample_contamination_flags_match_substring_search(spark, sample_dir):
    items = [
        item["text"].casefold() for item in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (doc["doc_id"], any(item in doc["text"].casefold() for item in items))
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted(
        queries.benchmark_leaks(spark, sample_dir).drop("leaks")
    ) == collect_sorted(expected)
    assert any(is_contaminated for _, is_contaminated in expected)
