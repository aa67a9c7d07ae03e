import random
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpora import create_documents_df
from tests.support import collect_sorted
from tillhouse.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix_sources,
    assign_weights_round_robin,
)
from tillhouse.operators.frames import create_small_dataframe

MIX_CONFIG = MixConfig(total=1.5, max_copies=2)


def compute_expected_targets(sizes: Counter) -> dict:
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    counts = {
        "hot": 1_500,
        "B": 40,
        "a": 700,
        "": 3,
        "é": 600,
        "￿": 400,
        "🧮": 300,
        None: 500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), source)
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-1, None, "hot"),
        (-2, "", "wordless"),
        (None, "no id", "a"),
        rows[0],
    ]
    return create_documents_df(spark, rows + edge_case_rows, "source string")


@pytest.fixture(scope="module")
def allocation(docs):
    return allocate_copies(
        docs, assign_weights_round_robin(docs, [5, 2, 1]), MIX_CONFIG
    ).collect()


def test_each_source_is_within_half_a_document_of_capped_target(docs, allocation):
    sizes, allocated_sizes = Counter(), Counter()
    for row in allocation:
        sizes[row.source] += row.size
        allocated_sizes[row.source] += row.size * row.copies
    targets = compute_expected_targets(sizes)
    assert len(allocation) == docs.count()
    assert {row.source: row.source_size for row in allocation} == dict(sizes)
    assert {row.source: row.target for row in allocation} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert (
            abs(allocated_sizes[source] - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, 2
        )


def test_sampling_frequency_matches_inclusion_probabilities(allocation):
    def count_extra_copies(row) -> int:
        return row.copies - int(row.target // row.source_size)

    rows = [row for row in allocation if row.source_size]
    assert all(
        count_extra_copies(row) == row.inclusion
        for row in rows
        if row.inclusion in (0, 1)
    )
    for low, high in ((0, 0.2), (0.2, 0.5), (0.5, 1)):
        bin_rows = [row for row in rows if low < row.inclusion <= high]
        expected = sum(row.inclusion for row in bin_rows)
        assert expected > 30
        assert (
            abs(sum(map(count_extra_copies, bin_rows)) - expected) < 4 * expected**0.5
        )


def test_mix_matches_allocation_regardless_of_partitioning(
    docs, allocation, as_if_large
):
    mixed_df = mix_sources(
        docs.repartition(3), assign_weights_round_robin(docs, [5, 2, 1]), MIX_CONFIG
    )
    expected = [
        (row.doc_id, copy + 1, "extra")
        for row in allocation
        for copy in range(row.copies)
    ]
    assert collect_sorted(mixed_df["doc_id", "copy", "size"]) == collect_sorted(
        expected
    )
    assert mixed_df.columns == docs.columns


def test_zero_or_missing_weight_gets_no_copies_even_when_budget_is_unmet(spark):
    docs = create_documents_df(
        spark, [(1, "a b", "x"), (2, "a " * 50, "y"), (3, "a", "z")], "source string"
    )
    weights = create_small_dataframe(
        spark, [("x", 1.0), ("y", 0.0)], "source string, weight double"
    )
    allocation_df = allocate_copies(docs, weights, MIX_CONFIG)
    assert collect_sorted(allocation_df["doc_id", "target", "copies"]) == [
        (1, 4, 2),
        (2, 0, 0),
        (3, 0, 0),
    ]
