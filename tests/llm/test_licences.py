"""Tests for licence detection. The notices are paraphrased and do not belong to any real work."""

import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, generate_text, read_sample_rows
from tests.support import collect_sorted, collect_tuples
from tillhouse.llm import licences, queries

UNSEEN_WORDINGS = {
    "This code is released under the MIT licence.": ["mit"],
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": ["apache"],
    "Licensed under the GNU General Public License, version 2.": ["gpl"],
    "It is licensed under the GNU Lesser General Public License.": ["lgpl"],
    "Photos are licensed under CC BY-NC 2.0.": ["cc-by-nc"],
    "Our maps are licensed under CC BY-SA 4.0 unless noted.": ["cc-by-sa"],
    "The data set is licensed under CC BY 4.0.": ["cc-by"],
    "Copyright 2019 Example Press. All rights reserved.": ["proprietary"],
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions\n * are met:": [
        "bsd"
    ],
    "All rights reserved.\n\nSamples are released under the MIT License.": [
        "mit",
        "proprietary",
    ],
    "She lost her driving license under the bridge.": [],
    "Released under the Acme License.": [],
    "The general public has rights under this version of the law.": [],
}


@pytest.fixture(scope="module")
def classifier(spark):
    docs = create_documents_df(
        spark,
        [(n, f"{generate_text(n, 20)}.\n{generate_text(-n, 60)}") for n in range(200)],
    )
    return licences.train_classifier(docs)


def test_detects_licence_families_in_unseen_wordings(spark, classifier):
    texts = [
        f"{generate_text(text, 30)}.\n{text}\n\n{generate_text(1, 30)}"
        for text in UNSEEN_WORDINGS
    ]
    scanned_df = licences.scan_licences(
        create_documents_df(spark, enumerate(texts)), classifier
    )
    actual = [
        families
        for (families,) in collect_tuples(
            scanned_df.orderBy("doc_id").select("licences")
        )
    ]
    assert dict(zip(UNSEEN_WORDINGS, actual)) == UNSEEN_WORDINGS


def test_classifies_known_notices_and_hard_negatives(classifier):
    families, texts = zip(
        *licences.load_known_notices(),
        ("unknown", generate_text(0, 50)),
        ("unknown", ""),
    )
    probabilities = classifier.probabilities(pa.array(texts))
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert [classifier.templates.families[n] for n in probabilities.argmax(axis=1)] == [
        *families
    ]


def test_prediction_requires_template_match(spark, classifier):
    docs = create_documents_df(
        spark, [(1, "Licensed under the GNU General Public License, version 2.")]
    )
    (row,) = licences.scan_licences(docs, classifier, min_similarity=0.99).collect()
    assert (row.has_licence, [finding.family for finding in row.findings]) == (
        False,
        ["gpl"],
    )


def test_scans_null_empty_duplicate_and_long_documents(spark, classifier):
    long_text = (
        f"{generate_text(2, 400)}.\n" * 2_000 + "Released under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, "All rights reserved."),
    ]
    scanned_df = licences.scan_licences(create_documents_df(spark, rows), classifier)
    expected = [(1, [], []), (2, [], []), (None, ["proprietary"], [0])]
    expected += [(3, ["mit"], [2_000])] * 2
    assert collect_sorted(
        scanned_df["doc_id", "licences", "findings.paragraph"]
    ) == collect_sorted(expected)


def test_sample_licences_match_phrase_search(spark, sample_dir):
    phrases = {
        "apache": "apache license, version 2.0",
        "cc-by-nc": "cc by-nc",
        "gpl": "gnu general public license",
        "mit": "mit license",
        "proprietary": "all rights reserved",
    }
    expected = [
        (
            doc["doc_id"],
            [family for family in phrases if phrases[family] in doc["text"].lower()],
        )
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted(
        queries.licence_findings(spark, sample_dir)["doc_id", "licences"]
    ) == collect_sorted(expected)
