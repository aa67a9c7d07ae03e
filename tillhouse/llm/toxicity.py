"""Multi-label toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Each classifier predicts one category from the words of a text and the probabilities from earlier
classifiers. It is trained on their out-of-fold predictions, so it learns how reliable they are on
unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    nullif,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.folders import materialize
from tillhouse.llm.batches import map_texts, offsets
from tillhouse.llm.corpus import constant_array, null_to_empty, sample_training_rows
from tillhouse.llm.linear import SparseFeatures, LogisticModel, hash_word_ngrams

# English keywords that identify the category of a text already labelled as toxic.
CATEGORY_KEYWORDS = {
    "insult": "idiot stupid moron dumb fool loser clown jerk".split(),
    "degradation": "worthless trash garbage scum filth vermin disgusting pathetic".split(),
    "threat": "kill murder hurt beat shoot stab strangle".split(),
}

# Minimum G statistic against any category for a term to be selected as a feature. About one term
# in ten thousand reaches it by chance.
_MIN_EVIDENCE = 15.0
# Also require a minimum odds ratio, or a large sample would select every common word.
_MIN_ODDS_RATIO = 3.0
_L1_PENALTY = 0.5
_SKETCH_WORDS = 16


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: ordered categories, selected term hashes and one classifier per category."""

    categories: Sequence[str]
    terms: np.ndarray
    links: Sequence[LogisticModel]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        features = SparseFeatures.presence(
            *hash_word_ngrams(texts, 1), len(texts), self.terms
        )
        results = []
        for classifier in self.links:
            results.append(classifier.probabilities(features)[:, 1])
            features = features.beside(SparseFeatures.of_column(results[-1]))
        return results


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Return each row's `doc_id` and a `p_<category>` probability for each category.

    Null and empty texts score the same as any text with no selected terms. Long texts are not
    truncated, and rows are scored independently, regardless of id. No shuffle is required.
    """
    output_schema = ", ".join(f"`p_{name}` double" for name in chain.categories)
    return map_texts(docs.select("doc_id", "text"), chain.probabilities, output_schema)


def categories_from_keywords(
    label: str = "toxic", keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> dict[str, Column]:
    """Derive category labels for `train_chain` from a binary toxicity label.

    A toxic text belongs to every category for which it contains a keyword. The binary label comes
    last, so the overall prediction uses all categories as well as non-keyword terms.
    """
    is_toxic = col(label).cast("boolean")
    patterns = {
        name: rf"(?i)\b(?:{'|'.join(words)})s?\b" for name, words in keywords.items()
    }
    return {
        name: is_toxic & null_to_empty().rlike(pattern)
        for name, pattern in patterns.items()
    } | {label: is_toxic}


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    max_rows: int = 20_000,
    max_terms: int = 1024,
    num_folds: int = 4,
) -> ToxicityChain:
    """Fit a classifier chain on at most `max_rows` labelled documents and `max_terms` terms.

    `categories` maps each category name, in chain order, to a label expression over `text` and
    the columns of `labels`, which is joined on `doc_id`. Rows with a null id are dropped, and a
    null label is ignored for that category only. Duplicate rows and texts count once. With no
    labels, every probability is 0.5.
    """
    sampled_labels = sample_training_rows(labels.drop("text"), max_rows)
    label_array = array(
        *[coalesce(label.cast("int"), lit(-1)) for label in categories.values()]
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", label_array.alias("truths"), "text")
    )
    # Duplicates and most near-duplicates share their lowest term hashes. Deduplicate on those, or
    # they would leak across folds and make every term they contain look predictive.
    fingerprint = xxhash64(F.slice(sort_array("terms"), 1, _SKETCH_WORDS)).alias("lot")
    examples = materialize(
        map_texts(labelled, _extract_term_hashes, "terms array<long>")
        .select("doc_id", "truths", array_distinct("terms").alias("terms"))
        .groupBy("doc_id")
        .agg(F.max(struct(fingerprint, "truths", "terms")).alias("example"))
        .groupBy("example.lot", "example.truths")
        .agg(F.max("example.terms").alias("terms"))
    )
    terms = _select_predictive_terms(examples, len(categories), max_terms)
    matched_terms = array_intersect("terms", constant_array(terms, "long"))
    sample = (
        examples.withColumn("terms", matched_terms)
        .toArrow()
        .sort_by("lot")
        .combine_chunks()
    )

    # Randomly split each text's terms into two rows, so no weight relies on co-occurring terms.
    term_hashes = pc.list_flatten(sample["terms"]).to_numpy()
    split_ids = np.random.default_rng(0).integers(2, size=len(term_hashes))
    row_indices = 2 * pc.list_parent_indices(sample["terms"]).to_numpy() + split_ids
    features = SparseFeatures.presence(row_indices, term_hashes, 2 * len(sample), terms)
    fold_ids = np.repeat(sample["lot"].to_numpy() % num_folds, 2)
    targets_by_category = (
        pc.list_flatten(sample["truths"]).to_numpy().reshape(-1, len(categories)).T
    )
    classifiers = []
    for targets in targets_by_category.repeat(2, axis=1):
        classifier, out_of_fold = _fit_chain_classifier(
            docs.sparkSession, features, targets, fold_ids
        )
        classifiers.append(classifier)
        features = features.beside(SparseFeatures.of_column(out_of_fold))
    return ToxicityChain(tuple(categories), terms, classifiers)


def _fit_chain_classifier(
    spark: SparkSession,
    features: SparseFeatures,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> tuple[LogisticModel, np.ndarray]:
    """Return a model fitted on all examples, and each example's out-of-fold probability.

    Each model is fitted in a separate Spark task.
    """

    def fit_excluding_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train_targets = np.where(fold_ids == batch["id"][0].as_py(), -1, targets)
            model = LogisticModel.fit(features, train_targets, 2, _L1_PENALTY)
            yield batch.append_column(
                "parameters", [np.append(model.weights, model.bias)]
            )

    num_models = int(fold_ids.max(initial=-1)) + 2
    tasks = spark.range(num_models, numPartitions=num_models)
    fitted = sorted(
        tasks.mapInArrow(
            fit_excluding_fold, "id long, parameters array<double>"
        ).collect()
    )
    parameters = np.reshape([row.parameters for row in fitted], (num_models, -1, 2))
    *fold_models, full_model = [
        LogisticModel(params[:-1], params[-1]) for params in parameters
    ]
    out_of_fold = np.zeros(len(targets))
    for fold, model in enumerate(fold_models):
        out_of_fold[fold_ids == fold] = model.probabilities(features)[
            fold_ids == fold, 1
        ]
    return full_model, out_of_fold


def _extract_term_hashes(texts: pa.Array) -> list[pa.Array]:
    row_indices, hashes = hash_word_ngrams(texts, 1)
    return [
        pa.ListArray.from_arrays(
            offsets(np.bincount(row_indices, minlength=len(texts))), hashes
        )
    ]


def _select_predictive_terms(
    examples: DataFrame, num_categories: int, max_terms: int
) -> np.ndarray:
    """Select the terms most overrepresented in any category, by G-test and odds ratio."""
    labels = [nullif(col("truths")[i], lit(-1)) for i in range(num_categories)]
    # Long texts are more likely to contain any given term, so weight base rates by term count.
    term_count = size("terms")
    base_rates = examples.agg(
        *[
            try_divide(F.sum(label * term_count), F.sum(when(label >= 0, term_count)))
            for label in labels
        ]
    ).first()

    def g_statistic(label: Column, base_rate: float) -> Column:
        def cell_contribution(observed: Column, expected_rate: float) -> Column:
            expected = expected_rate * count(label)
            return when(
                observed > 0, 2 * observed * log(observed / expected)
            ).otherwise(0)

        g = cell_contribution(F.sum(label), base_rate) + cell_contribution(
            count(label) - F.sum(label), 1 - base_rate
        )
        min_odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
        return when(avg(label) > min_odds / (1 + min_odds), g)

    scores = [
        g_statistic(*pair)
        for pair in zip(labels, base_rates)
        if pair[1] and pair[1] < 1
    ]
    top_terms = (
        examples.select("truths", explode("terms").alias("term"))
        .groupBy("term")
        .agg(array_max(array(lit(0.0), *scores)).alias("evidence"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_numpy()
