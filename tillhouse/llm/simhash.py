"""SimHash near-duplicate detection using the bit counts of fingerprint segments.

Each fingerprint is split into 32 two-bit segments, whose bit counts form a 32-dimensional point.
The Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. A grid-based range join on the points therefore has no false negatives, and candidate
pairs are then verified by exact Hamming distance.

Segments are short because the bit counts of longer ones concentrate around the mean. With 8-bit
segments, one in 4,000 unrelated pairs would be a candidate; here it is about two in a billion.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.folders import materialize
from tillhouse.llm.batches import map_texts
from tillhouse.llm.corpus import doc_key, row_struct
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import top_per_group
from tillhouse.operators.skew import join_skewed_lookup

_SEED = 42
_LOW_BIT_OF_SEGMENTS = 0x5555_5555_5555_5555
_AXIS_GROUPS = 8
_SHINGLE_BATCH_SIZE = 2**16
_TILE_FINGERPRINTS = 256


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and duplicate group (`component_id`).

    Groups are connected components of fingerprints within Hamming distance `max_distance`. Each is
    identified by its smallest id, or by null if all its ids are null. Null and empty texts have
    fingerprint 0, which is matched like any other. Duplicate rows are all returned, in one group.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group from `group_near_duplicates`, preserving all columns.

    The row with the smallest id is kept. A content hash breaks ties between equal or null ids, and
    exact duplicates are reduced to one row.
    """
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc", (col("doc") == col("first")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    # Tie-breaking only shuffles text when multiple rows share a group's canonical id and text.
    rows = docs.select(row_struct(), doc_key())
    tied_rows = rows.join(
        materialize(duplicate_keys.filter("is_first").select("doc")), "doc", "semi"
    )
    selected_rows = top_per_group(
        tied_rows, "doc", [xxhash64(col("row").cast("string"))], 1
    )
    return (
        rows.join(duplicate_keys, "doc", "anti")
        .select("row.*")
        .union(selected_rows.select("row.*"))
    )


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs `a < b` of `fingerprint` values within Hamming distance `max_distance`.

    A pair may appear more than once. Skewed grid cells are salted into tiles of bounded size so
    that the search is spread across tasks.
    """
    if not 0 <= max_distance < _AXIS_GROUPS:
        raise ValueError(f"max_distance must lie between 0 and {_AXIS_GROUPS - 1}")
    point = _encode_segment_counts(col("fingerprint"))
    cell_assignments = fingerprints.select(
        "fingerprint",
        explode(lit(_build_grids(max_distance)).cast("array<long>")).alias("axes"),
    ).select(
        "fingerprint", xxhash64("axes", point.bitwiseAND(col("axes"))).alias("cell")
    )
    shared_cells = materialize(
        cell_assignments.groupBy("cell").count().filter(col("count") > 1)
    )
    candidates = materialize(
        join_skewed_lookup(cell_assignments, shared_cells, ["cell"], "fingerprint")
    )

    n_tiles = ceil(col("count") / _TILE_FINGERPRINTS)
    tile_id = pmod(xxhash64("fingerprint"), n_tiles)
    all_tile_ids = explode(sequence(lit(0), n_tiles - 1))
    salted = candidates.select(
        "cell", tile_id.alias("tile"), col("fingerprint").alias("a")
    )
    replicated = candidates.select(
        "cell", all_tile_ids.alias("tile"), col("fingerprint").alias("b")
    )
    a, b = col("a"), col("b")
    within_manhattan = (
        bit_count(_encode_segment_counts(a).bitwiseXOR(_encode_segment_counts(b)))
        <= max_distance
    )
    within_hamming = bit_count(a.bitwiseXOR(b)) <= max_distance
    return (
        salted.join(replicated, ["cell", "tile"])
        .filter((a < b) & within_manhattan & within_hamming)
        .select(a, b)
    )


def _encode_segment_counts(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its bit count in unary: 00, 01 or 11.

    The Hamming distance between two unary-encoded points equals their Manhattan distance.
    """
    low = fingerprint.bitwiseAND(_LOW_BIT_OF_SEGMENTS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BIT_OF_SEGMENTS)
    return shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseOR(low))


def _build_grids(max_distance: int) -> list[int]:
    """Build grid bit masks such that any two points within range share a cell in at least one grid.

    Such points differ in at most `max_distance` of the eight axis groups. Each grid masks out that
    many groups, and its cells are one unit wide on the remaining axes.
    """
    groups = range(_AXIS_GROUPS)
    return [
        int.from_bytes(
            [0 if group in masked_groups else 0xFF for group in groups], signed=True
        )
        for masked_groups in combinations(groups, max_distance)
    ]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc` key, `fingerprint` and its group's canonical document (`first`)."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_simhash(text.as_py(), shingle_words)
                for text in texts.cast(pa.binary())
            ]
        ]

    doc_fingerprints = materialize(
        map_texts(
            docs.select(doc_key(), "text"), compute_fingerprints, "fingerprint long"
        )
    )
    # Deduplicate fingerprints first so that exact copies add no cost to the pair search.
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            _min_doc_key("doc").alias("doc"), count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    )
    group_members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "doc",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_docs = group_members.groupBy("component").agg(
        _min_doc_key("doc").alias("first")
    )
    canonical_lookup = materialize(
        join_skewed_lookup(
            group_members, canonical_docs, ["component"], "fingerprint"
        ).select("fingerprint", "first")
    )
    joined = join_skewed_lookup(
        doc_fingerprints, canonical_lookup, ["fingerprint"], "doc", "left"
    )
    return joined.withColumn("first", coalesce("first", "doc"))


def _min_doc_key(key_col: str) -> Column:
    return F.min(struct(col(key_col)["doc_id"].isNull(), key_col))[key_col]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a SimHash by setting the bits present in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
