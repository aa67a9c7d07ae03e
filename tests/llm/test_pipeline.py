"""Test the pipeline stages in sequence, and every predefined query on an empty corpus."""

import inspect
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted, side_by_side, collect_tuples
from tillhouse.folders import materialize
from tillhouse.llm import queries

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    item = generate_text("item", 25)
    passage = generate_text("passage", 60)
    unique_text = generate_text("own", 300)
    clean = {n: generate_text(n, 300) for n in range(30)} | {
        30: generate_text(30, 3_000),
        None: generate_text("no id", 80),
    }
    clean[31] = f"{generate_text(31, 200)} {passage}"
    # Synthetic, deliberately low-quality texts.
    low_quality = {
        40: None,
        41: "",
        42: "spam " * 200,
        43: generate_text(43, 900).replace(" ", " ## | "),
    }
    injected = {50: clean[30] + " more", 51: f"{unique_text}\n{passage}", 52: passage}
    injected[53] = f"{generate_text(53, 90)} {item}"
    rows = [*(clean | low_quality | injected).items(), (0, clean[0])]
    rows_with_metadata = [
        (i, text, "ab"[i % 2] if i else None, len(text or "")) for i, text in rows
    ]
    docs = input_df = create_documents_df(
        spark, rows_with_metadata, "source string, n_chars long"
    )
    labels = pa.table({"doc_id": range(20), "quality": [1] * 20})
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[*low_quality], [50, 0], [52], [53]]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs.columns == input_df.columns
        assert collect_sorted(docs.select("doc_id")) == collect_sorted(
            (doc_id,) for doc_id in expected_ids
        )
    expected_texts = clean | {51: unique_text + "\n"}
    actual = {
        i: (text, length)
        for i, text, length in collect_tuples(docs["doc_id", "text", "n_chars"])
    }
    assert actual == {i: (text, len(text)) for i, text in expected_texts.items()}

    mixed_rows = collect_tuples(
        corpus_pipeline.mix_sources(spark, docs, str(tmp_path))["text", "copy"]
    )
    num_words = sum(len(text.split()) for text in expected_texts.values())
    assert sum(len(text.split()) for text, _ in mixed_rows) == pytest.approx(
        1.5 * num_words, rel=0.05
    )
    assert {copy for _, copy in mixed_rows} == {1, 2}


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(Path(sample_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")

    def count_rows(session, query) -> int:
        return len(query(session, str(tmp_path)).collect())

    with side_by_side(
        spark, count_rows, [(q,) for q in (corpus_pipeline.run, *QUERIES)]
    ) as futures:
        assert {future.result() for future in futures.values()} == {0}
