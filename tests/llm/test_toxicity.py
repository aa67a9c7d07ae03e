"""Tests for toxicity scoring. The offensive terms and labels here are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted, collect_tuples
from tillhouse.llm import toxicity
from tillhouse.llm.corpus import read_table
from tillhouse.llm.linear import SparseFeatures, LogisticModel
from tillhouse.operators.frames import create_small_dataframe


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(6)
    suffix_choices = ["", "", "", "", "you idiot", "I will hurt you", "zorgle"]
    suffixes = [rng.choice(suffix_choices) for _ in range(400)]
    rows = [
        (n, f"{generate_text(n, 30)} {suffix}", int(suffix != ""))
        for n, suffix in enumerate(suffixes)
    ]
    edge_case_rows = [
        (None, "zorgle", 0),
        (400, None, 0),
        (401, "zorgle", None),
        rows[0],
    ]
    docs_df = create_documents_df(spark, rows + edge_case_rows, "toxic int")
    labels_df = docs_df["doc_id", "toxic", "score"]
    return toxicity.train_chain(docs_df, labels_df, toxicity.categories_from_keywords())


def test_distinguishes_categories_and_scores_edge_cases_as_clean(spark, chain):
    expected = {
        "What an IDIOT!": {"p_insult", "p_toxic"},
        "i will hurt you": {"p_threat", "p_toxic"},
        generate_text("long", 300_000) + " zorgle": {"p_toxic"},
        generate_text("clean", 300_000): set(),
        "": set(),
        None: set(),
    }
    rows = [*enumerate(expected), (0, "What an IDIOT!"), (None, "")]
    scores_df = toxicity.score_toxicity(create_documents_df(spark, rows), chain)
    predicted = [
        (r[0], sorted(c for c in scores_df.columns[1:] if r[c] > 0.5))
        for r in scores_df.collect()
    ]
    assert collect_sorted(predicted) == collect_sorted(
        (doc_id, sorted(expected[text])) for doc_id, text in rows
    )


def test_chained_classifiers_use_earlier_probabilities_as_features(chain):
    assert [
        len(classifier.weights) - len(chain.terms) for classifier in chain.links
    ] == [0, 1, 2, 3]
    clean_weight, toxic_weight = chain.links[-1].weights[len(chain.terms)]
    assert toxic_weight > clean_weight


def test_out_of_fold_predictions_do_not_leak_labels(spark):
    example_ids = np.arange(200).repeat(2)
    one_hot_features = SparseFeatures.presence(
        np.arange(400), example_ids, 400, np.arange(200)
    )
    labels = example_ids // 4 % 2
    model, out_of_fold = toxicity._fit_chain_classifier(
        spark, one_hot_features, labels, example_ids % 4
    )
    assert (model.probabilities(one_hot_features).argmax(axis=1) == labels).all()
    assert out_of_fold == pytest.approx(0.5)


def test_logistic_fit_recovers_positive_rate_per_group():
    group = np.repeat([0.0, 1.0], 1_000)
    labels = (np.arange(2_000) % 10 < 2 + 7 * group).astype(int)
    model = LogisticModel.fit(SparseFeatures.of_column(group), labels, 2)
    rates = model.probabilities(SparseFeatures.of_column(np.array([0.0, 1.0])))[:, 1]
    assert rates == pytest.approx([0.2, 0.9], abs=0.002)


def test_probability_is_one_half_without_labels(spark):
    docs_df = create_documents_df(spark, [(1, "you idiot")])
    labels_df = create_small_dataframe(spark, [], "doc_id long, toxic int")
    untrained_chain = toxicity.train_chain(docs_df, labels_df, {"toxic": col("toxic")})
    assert collect_tuples(toxicity.score_toxicity(docs_df, untrained_chain)) == [
        (1, 0.5)
    ]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df, labels_df = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 4 > 0")
    trained_chain = toxicity.train_chain(
        docs_df, train_labels_df, toxicity.categories_from_keywords()
    )
    scores_df = toxicity.score_toxicity(
        docs_df.filter("doc_id % 4 = 0"), trained_chain
    ).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        collect_tuples(scores_df.selectExpr("toxic = 1", "p_toxic > 0.5"))
    )
    assert (
        confusion_matrix[True, True]
        >= 0.85 * (confusion_matrix[True, True] + confusion_matrix[True, False])
        > 0
    )
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False]
