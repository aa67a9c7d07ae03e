"""Extract the main text of web pages by classifying text blocks with a decision tree.

Features include the word count and link density of a block and its two neighbours (Kohlschütter et
al., "Boilerplate Detection using Shallow Text Features", 2010). These cannot distinguish a long ad
or user comment from an article paragraph, so structural markup features are also used. Only parsing
runs in Python: the fitted tree is compiled to a column expression, and pages are never shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tillhouse.folders import materialize
from tillhouse.llm.batches import map_texts
from tillhouse.llm.corpus import let, null_to_empty
from tillhouse.llm.html_blocks import BLOCK_FIELDS, extract_text_blocks

_NEIGHBOUR_FIELDS = ("words", "link_density")


def extract_main_text(
    pages: DataFrame, tree: DecisionTreeClassificationModel
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` from `html`, and total block count `n_blocks`.

    The text has one line per block classified as content, with character references decoded and
    whitespace collapsed. It is empty if the page is null, empty or has no main text. Malformed HTML
    is parsed on a best-effort basis. Each row is processed independently, regardless of its id.
    """
    blocks = col("blocks")
    root = tree._java_obj.rootNode()
    content_blocks = F.filter(
        blocks,
        lambda _, index: let(
            _build_block_features(blocks, index), lambda x: _tree_to_expression(root, x)
        ),
    )
    return _parse_html_blocks(pages, "page_id", "url").select(
        "page_id",
        "url",
        concat_ws("\n", content_blocks["text"]).alias("text"),
        size(blocks).alias("n_blocks"),
    )


def train_tree(
    labelled_pages: DataFrame, max_depth: int = 11
) -> DecisionTreeClassificationModel:
    """Fit a decision tree on a small DataFrame of `html` and its `main_text` (one line per block).

    Longer blocks get higher sample weights because misclassifying them affects more text.
    """
    blocks = col("blocks")
    main_lines = F.split(null_to_empty("main_text"), "\n")

    def build_example(block: Column, index: Column) -> Column:
        label = array_contains(main_lines, block.text).cast("double")
        weight = sqrt(block.words)
        features = _build_block_features(blocks, index)
        return struct(
            label.alias("label"), weight.alias("weight"), features.alias("features")
        )

    # Use a single partition so the fitted tree is reproducible on any cluster.
    parsed_pages = _parse_html_blocks(labelled_pages.coalesce(1), "main_text")
    examples = materialize(
        parsed_pages.select(inline(transform(blocks, build_example)))
    )
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=6,
        weightCol="weight",
        seed=0,
    )
    return estimator.fit(examples.withColumn("features", array_to_vector("features")))


def _parse_html_blocks(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    def parse_batch(html_batch: pa.Array) -> list:
        return [[extract_text_blocks(html) for html in html_batch.to_pylist()]]

    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in BLOCK_FIELDS.items()
    )
    input_df = pages.select(*passthrough_cols, col("html").alias("text"))
    return map_texts(input_df, parse_batch, f"blocks array<struct<{fields_ddl}>>")


def _build_block_features(blocks: Column, index: Column) -> Column:
    """Build a feature array from a block and its previous and next blocks, using 0 where missing."""
    block_features = [blocks[index][name] for name in BLOCK_FIELDS if name != "text"]
    neighbour_features = [
        get(blocks, index + offset)[name]
        for offset in (-1, 1)
        for name in _NEIGHBOUR_FIELDS
    ]
    return array(
        *[
            coalesce(value.cast("double"), lit(0.0))
            for value in block_features + neighbour_features
        ]
    )


def _tree_to_expression(node, features: Column) -> Column:
    """Convert the fitted subtree rooted at `node` to a boolean prediction expression."""
    if node.numDescendants() == 0:
        return lit(node.prediction() == 1)
    split = node.split()
    goes_left = features[split.featureIndex()] <= split.threshold()
    left, right = (
        _tree_to_expression(child, features)
        for child in (node.leftChild(), node.rightChild())
    )
    return when(goes_left, left).otherwise(right)
