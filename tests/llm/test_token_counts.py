import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import create_documents_df, generate_text, read_sample_rows
from tests.support import collect_sorted, get_executed_plan
from tillhouse.llm import queries
from tillhouse.llm.token_counts import PieceVocabulary, count_tokens

EDGE_CASE_PIECES = [
    " ",
    "  ",
    "▁",
    "\n",
    "a",
    "aa",
    "in",
    "the",
    "-",
    "=",
    ".",
    "1",
    "é",
    "語",
    "<s>",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(model_path) -> PieceVocabulary:
    return PieceVocabulary.load(model_path)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_PIECES)).map("".join), min_size=1
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(vocabulary, library, texts):
    assert list(vocabulary.count(pa.array(texts))) == [*map(len, library.encode(texts))]


@pytest.mark.parametrize("unit", [" ", "a", "-", "in", "theme", "0", "語"])
def test_counts_match_sentencepiece_for_runs_below_and_above_heap_limit(
    vocabulary, library, unit
):
    texts = [(unit * length)[:length] + "end" for length in (17, 1_019, 1_025, 20_003)]
    assert list(vocabulary.count(pa.array(texts))) == [*map(len, library.encode(texts))]


def test_edge_case_rows_are_counted_without_shuffle(spark, model_path, library):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "<s>a</s>")] * 2,
        (None, "\0🧮"),
        (4, generate_text(1, 500_000)),
    ]
    counts_df = count_tokens(create_documents_df(spark, rows), model_path)
    expected = [
        (i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows
    ]
    assert collect_sorted(counts_df) == collect_sorted(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_counts_match_sentencepiece_for_sample_corpus(spark, sample_dir, library):
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n := len(library.encode(doc["text"])),
            n > 4096,
        )
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted(
        queries.document_token_counts(spark, sample_dir)
    ) == collect_sorted(expected)
