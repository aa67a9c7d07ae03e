"""Detect licence notices with a trained paragraph classifier.

A logistic regression on word n-grams assigns each paragraph to a licence family or to `unknown`. It
is trained on augmented copies of known notices, both standalone and combined with other text, and
on negative examples sampled from the corpus. The probability that a paragraph is not `unknown` is
calibrated on a holdout set. A prediction is accepted only if the paragraph is also sufficiently
similar to one of the predicted family's notices.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    explode,
    size,
    sort_array,
    split,
)

from tillhouse.folders import materialize
from tillhouse.llm.batches import map_texts, offsets, concat_ranges
from tillhouse.llm.corpus import sample_training_rows
from tillhouse.llm.linear import (
    SparseFeatures,
    LogisticModel,
    softmax,
    hash_word_ngrams,
)

UNKNOWN = "unknown"

# Paragraphs end at a blank line or a line break after a sentence. Other line breaks are line wraps.
_PARAGRAPH_END_PATTERN = r"[.!?\n][ \t\r]*\n\s*"
_MAX_NGRAM_SIZE = 2
_COPIES_PER_NOTICE = 24
_HOLDOUT_FRACTION = 0.25
_FINDING_TYPE = (
    "struct<paragraph: long, family: string, probability: double, similarity: double>"
)


def load_known_notices() -> list[tuple[str, str]]:
    """Load (family, text) pairs of standard licence notices, with hard negatives as `unknown`."""
    lines = (
        Path(__file__).with_name("licence_notices.tsv").read_text("utf-8").splitlines()
    )
    return [tuple(line.split("\t")) for line in lines[1:]]


@dataclass(frozen=True)
class LicenceTemplates:
    """Weighted n-grams for the notices of all families. Each notice's weights sum to 1."""

    families: Sequence[str]
    ngrams: np.ndarray
    weights: np.ndarray
    family_of: np.ndarray

    @classmethod
    def of(cls, notices: Sequence[tuple[str, str]]) -> LicenceTemplates:
        """Build templates weighted by inverse family frequency, so licence names count the most."""
        families = [*sorted({family for family, _ in notices} - {UNKNOWN}), UNKNOWN]
        family_indices = np.array([families.index(family) for family, _ in notices])
        notice_indices, ngram_hashes = hash_word_ngrams(
            pa.array([text for _, text in notices]), _MAX_NGRAM_SIZE
        )
        vocabulary, ngram_indices = np.unique(ngram_hashes, return_inverse=True)
        family_presence = np.zeros((len(vocabulary), len(families)))
        family_presence[ngram_indices, family_indices[notice_indices]] = 1
        weights = np.zeros((len(vocabulary), len(notices)))
        weights[ngram_indices, notice_indices] = (
            1 / family_presence.sum(axis=1)[ngram_indices]
        )
        return cls(families, vocabulary, weights / weights.sum(axis=0), family_indices)

    def features(self, paragraphs: pa.Array) -> SparseFeatures:
        paragraph_indices, ngram_hashes = hash_word_ngrams(paragraphs, _MAX_NGRAM_SIZE)
        return SparseFeatures.presence(
            paragraph_indices, ngram_hashes, len(paragraphs), self.ngrams
        )

    def similarities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's highest weighted n-gram coverage of a notice, per licence family."""
        coverage = self.features(paragraphs) @ self.weights
        known_families = range(len(self.families) - 1)
        return np.column_stack(
            [
                coverage[:, self.family_of == family].max(axis=1)
                for family in known_families
            ]
        )


@dataclass(frozen=True)
class LicenceClassifier:
    templates: LicenceTemplates
    model: LogisticModel
    calibration: LogisticModel

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return calibrated family probabilities for each paragraph, with `unknown` last."""
        logits = self.model.logits(self.templates.features(paragraphs))
        p_unknown, p_known = self.calibration.probabilities(
            _compute_known_log_odds(logits)
        ).T
        return np.column_stack([p_known[:, None] * softmax(logits[:, :-1]), p_unknown])

    def findings(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's findings: paragraphs whose top family is more likely than `unknown`."""
        paragraphs = pc.split_pattern_regex(texts, _PARAGRAPH_END_PATTERN)
        text_offsets = paragraphs.offsets.to_numpy()
        probabilities = self.probabilities(paragraphs.values)
        is_notice = probabilities[:, :-1].max(axis=1) > probabilities[:, -1]
        family_indices = probabilities[is_notice].argmax(axis=1)
        similarities = self.templates.similarities(paragraphs.values.filter(is_notice))
        fields = {
            "paragraph": concat_ranges(
                np.zeros(len(texts), int), np.diff(text_offsets)
            )[is_notice],
            "family": pa.array(self.templates.families).take(family_indices),
            "probability": probabilities[is_notice].max(axis=1),
            "similarity": similarities[np.arange(len(family_indices)), family_indices],
        }
        findings = pa.StructArray.from_arrays([*fields.values()], [*fields])
        return pa.ListArray.from_arrays(offsets(is_notice)[text_offsets], findings)


def scan_licences(
    docs: DataFrame, classifier: LicenceClassifier, min_similarity: float = 0.6
) -> DataFrame:
    """Return `doc_id`, `has_licence`, `licences` and the supporting `findings` for each row.

    Each finding holds the zero-based `paragraph` index, the predicted `family`, its `probability`
    and the `similarity` to that family's closest notice. `licences` is the sorted list of families
    whose findings reach `min_similarity`. The remaining findings are candidates for manual review.

    Null and empty texts have no findings, and ties with `unknown` resolve to `unknown`. Each row is
    scanned in full and independently, regardless of its id. No shuffle is required.
    """
    scanned_docs = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [classifier.findings(texts)],
        f"findings array<{_FINDING_TYPE}>",
    )
    confirmed_findings = F.filter(
        "findings", lambda finding: finding.similarity >= min_similarity
    )
    licences = sort_array(array_distinct(confirmed_findings["family"]))
    return scanned_docs.select(
        "doc_id",
        (size(licences) > 0).alias("has_licence"),
        licences.alias("licences"),
        "findings",
    )


def train_classifier(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    max_paragraphs: int = 2000,
) -> LicenceClassifier:
    """Fit a classifier on (family, text) notices and up to `max_paragraphs` corpus paragraphs.

    Sampled paragraphs are used as negative (`unknown`) examples unless they resemble a notice. If
    the corpus is empty, `unknown` is learned only from the hard negatives in `notices`.
    """
    notices = notices or load_known_notices()
    templates = LicenceTemplates.of(notices)
    paragraphs = _sample_paragraphs(docs, max_paragraphs)
    negatives = paragraphs.filter(
        templates.similarities(paragraphs).max(axis=1) < 0.4
    ).to_pylist()

    rng = random.Random(0)
    examples = [
        *_augment_notices(notices, negatives, rng),
        *((UNKNOWN, text) for text in negatives),
    ]
    features = templates.features(pa.array([text for _, text in examples]))
    labels = np.array([templates.families.index(family) for family, _ in examples])
    is_holdout = np.array([rng.random() < _HOLDOUT_FRACTION for _ in examples])

    n_classes = len(templates.families)
    model = LogisticModel.fit(features, np.where(is_holdout, -1, labels), n_classes)
    calibration_labels = np.where(is_holdout, labels < n_classes - 1, -1)
    calibration = LogisticModel.fit(
        _compute_known_log_odds(model.logits(features)), calibration_labels, 2
    )
    return LicenceClassifier(templates, model, calibration)


def _compute_known_log_odds(logits: np.ndarray) -> SparseFeatures:
    return SparseFeatures.of_column(
        np.logaddexp.reduce(logits[:, :-1], axis=1) - logits[:, -1]
    )


def _sample_paragraphs(docs: DataFrame, max_paragraphs: int) -> pa.Array:
    sampled_ids = sample_training_rows(docs.select("doc_id"), max_paragraphs)
    paragraphs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .select(explode(split("text", _PARAGRAPH_END_PATTERN)).alias("paragraph"))
    )
    sample = sample_training_rows(materialize(paragraphs), max_paragraphs)
    return sample.toArrow()["paragraph"].combine_chunks()


def _augment_notices(
    notices: Sequence[tuple[str, str]], negatives: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield copies of each notice with common words randomly dropped, half with other text appended.

    A word is common if it occurs in a hard negative and is not part of a family name. Single words
    from the notice are also yielded as `unknown`, since "mit" or "Apache" alone is not evidence of
    a licence.
    """
    hard_negatives = [text for family, text in notices if family == UNKNOWN]
    family_name_parts = {part for family, _ in notices for part in family.split("-")}
    common_words = {
        word for text in hard_negatives for word in text.lower().split()
    } - family_name_parts
    context_texts = [*negatives, *hard_negatives, ""]
    for family, text in notices:
        words = text.lower().split()
        for copy_index in range(_COPIES_PER_NOTICE):
            retained_words = [
                word for word in words if word not in common_words or rng.random() > 0.2
            ]
            yield family, " ".join(
                [*retained_words, rng.choice(context_texts) if copy_index % 2 else ""]
            )
            if copy_index % 2:
                yield UNKNOWN, rng.choice(words)
