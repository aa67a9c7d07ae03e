"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tillhouse.folders import IterationCheckpoints, materialize
from tillhouse.operators.skew import join_skewed_lookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each `node` of undirected edges `(a, b)` with its `component`, a representative node.

    Nodes are 64-bit integers. Each iteration relabels every node with the lowest-hash node among
    its neighbors and any others reachable through edges in the same batch. This removes a constant
    fraction of the nodes even from a path graph, so there are O(log n) iterations, each cheaper
    than the last. Edges of high-degree nodes only go through aggregations and skew-safe joins.
    """
    checkpoints = IterationCheckpoints(keep=1)
    edges = checkpoints.add(_normalize_edges(raw_edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_local_roots(edges, seed=len(mappings)))
        mappings.append(mapping)
        a_relabeled = _relabel_nodes(edges, mapping, "a", spread_by="b")
        edges = checkpoints.add(
            _normalize_edges(_relabel_nodes(a_relabeled, mapping, "b", spread_by="a"))
        )

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = checkpoints.add(
            _relabel_nodes(mapping, labels, "component", spread_by="node")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single batch of edges."""

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
            hashes, first_idx, endpoint_idx = np.unique(
                np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_idx]
            root = np.arange(len(nodes))
            left, right = endpoint_idx.reshape(2, -1)
            while (root[left] != root[right]).any():
                low, high = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                [nodes, nodes[root], hashes[root]], ["node", "leader", "lot"]
            )

    # For a fixed seed, hashing a single 64-bit value is one-to-one, so a hash identifies its node.
    hash_cols = [
        xxhash64(lit(seed), endpoint).alias(f"lot_{endpoint}") for endpoint in "ab"
    ]
    return (
        edges.select("a", "b", *hash_cols)
        .mapInArrow(find_batch_roots, "node long, leader long, lot long")
        .groupBy("node")
        .agg(min_by("leader", "lot").alias("component"))
    )


def _relabel_nodes(
    rows: DataFrame, mapping: DataFrame, column: str, spread_by: str
) -> DataFrame:
    joined = join_skewed_lookup(
        rows, mapping.toDF(column, "_name"), [column], spread_by, "left"
    )
    return joined.withColumn(column, coalesce("_name", column)).select(*rows.columns)
