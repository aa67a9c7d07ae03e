import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
    split_words,
)
from tests.support import collect_sorted, collect_tuples
from tillhouse.llm import simhash
from tillhouse.operators.frames import create_small_dataframe


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_brute_force_pairwise_comparison(spark, as_if_large):
    words = generate_text("drift", 900).split()
    texts = [" ".join(words[start : start + 500]) for start in range(0, 120, 2)]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "Élan vital",
        "élan\x0bvital",
        "a b c",
        "a b c",
    ]
    texts += [generate_text("copied", 80)] * 40 + [generate_text("long", 70_000)]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[70]),
        (None, "alone without an id"),
    ]

    fingerprints = {
        text: compute_expected_fingerprint(text) for text in {text for _, text in rows}
    }
    groups = {value: {value} for value in fingerprints.values()}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)

    def get_canonical_id(text: str | None) -> int | None:
        ids = [
            i
            for i, other in rows
            if i is not None and fingerprints[other] in groups[fingerprints[text]]
        ]
        return min(ids, default=None)

    actual = collect_tuples(
        simhash.group_near_duplicates(create_documents_df(spark, rows))
    )
    assert collect_sorted(
        (i, value % 2**64, canonical_id) for i, value, canonical_id in actual
    ) == collect_sorted(
        (i, fingerprints[text], get_canonical_id(text)) for i, text in rows
    )
    transitive_only = [
        (a ^ b).bit_count() > 2 for a, group in groups.items() for b in group
    ]
    assert any(transitive_only)


@pytest.mark.parametrize("max_distance", [2, 3])
def test_finds_all_near_duplicate_pairs_in_skewed_buckets(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "_TILE_FINGERPRINTS", 4)
    rng = random.Random(1)
    centres = [0, -1, -(2**63), rng.getrandbits(63)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(150)
    ]
    fingerprints = {
        ((centre ^ mask) + 2**63) % 2**64 - 2**63
        for centre in centres
        for mask in flip_masks
    }
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert set(collect_tuples(simhash.find_near_duplicate_pairs(df, max_distance))) == {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 2_000)
    expected = [
        (2, text.upper().replace("É", "é")),
        (7, "same id"),
        (7, "other text"),
        (8, None),
    ]
    expected.append((None, "no id"))
    docs = create_documents_df(
        spark, [(5, text + " more"), (None, text), (9, ""), *expected, *expected]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert collect_sorted(deduped_df["doc_id", "text"]) == collect_sorted(expected)
    assert preserves_extra_columns(deduped_df, docs)


def test_keeps_one_canonical_row_when_id_and_text_are_tied(spark, as_if_large):
    duplicate_text = "ships leave at dawn"
    unique_text = "bread needs more salt"
    null_id_text = "rain fell all week"
    rows = [
        *[(1, duplicate_text, payload) for payload in ("a", "a", "b")],
        *[(2, duplicate_text.upper(), payload) for payload in ("c", "c", "d")],
        (None, duplicate_text, "e"),
        (3, unique_text, "f"),
        *[(None, null_id_text, payload) for payload in ("g", "h")],
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_first string")
    actual = [tuple(row) for row in simhash.drop_near_duplicates(docs).collect()]
    assert len(actual) == 3 and set(actual) <= set(rows)
    assert {row[:2] for row in actual} == {
        (1, duplicate_text),
        (3, unique_text),
        (None, null_id_text),
    }
