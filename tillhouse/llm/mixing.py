"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is first replicated in full as many times as fits within its target. The remainder is a
weighted sample with a fixed word budget: documents are ranked by random odds divided by their
inclusion odds, and selected in rank order until the budget is met. This reduces to one rank cutoff
per source, so document text is never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.folders import materialize
from tillhouse.llm.corpus import null_to_empty, row_struct, word_count
from tillhouse.operators.sequences import (
    count_before,
    sum_after,
    sum_before,
    with_running,
)
from tillhouse.operators.skew import join_skewed_lookup


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a source mix.

    The mix targets `total` times the corpus word count, with at most `max_copies` of any document.

    In the sampled portion, inclusion probability scales with document size raised to `size_power`:
    0 is uniform and 1 is proportional to size. Above 0 the longest documents are always included,
    which reduces the variance caused by a few large documents.
    """

    total: float = 1.0
    max_copies: int = 1
    size_power: float = 0.5
    seed: int = 0


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the number of copies of each row of `docs`, given a `weight` for each `source`.

    Returns `doc_id`, `source`, `size` in words, the source's `source_size` and `target`, the
    `inclusion` probability for the sampled portion, and `copies`. Each target is capped at
    `max_copies` times the source size, and the excess is redistributed to other sources by weight.
    The selected word count is within half a document of the target. Results are deterministic for
    a given seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight get no copies. Null and
    empty texts have size 0. Duplicate rows each count, but share a random draw and are therefore
    selected together.
    """
    return _compute_allocations(docs, weights, config, col("doc_id")).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows according to `allocate_copies`, keeping all columns and adding `copy`.

    `copy` is a 1-based copy number and overwrites any existing column with that name.
    """
    allocations = _compute_allocations(docs, weights, config, row_struct())
    copy_numbers = F.slice(sequence(lit(1), lit(config.max_copies)), 1, col("copies"))
    copies = allocations.select("row", explode(copy_numbers).alias("copy"))
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    sources = materialize(
        docs.select("source", isnull("source").alias("last")).distinct()
    )
    indexed = with_running(sources, [], ["last", "source"], place=count_before())
    return indexed.select(
        "source", lit([*weights])[col("place") % len(weights)].alias("weight")
    )


def _compute_allocations(
    docs: DataFrame, weights: DataFrame, config: MixConfig, passthrough_col: Column
) -> DataFrame:
    doc_hash = xxhash64(lit(config.seed), "doc_id", null_to_empty())
    uniform = (shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    entries = docs.select(
        passthrough_col,
        _source_join_key(),
        word_count().alias("size"),
        uniform.alias("uniform"),
    )
    sizes = materialize(entries.select("origin", "size", "uniform"))
    plan = materialize(_build_sampling_plan(sizes, weights, config))
    plan = materialize(
        plan.join(
            _compute_rank_cutoffs(_add_sampling_ranks(sizes, plan, config)),
            "origin",
            "left",
        )
    )
    sampled_copies = when(col("rank") <= col("cutoff"), 1).otherwise(0)
    return _add_sampling_ranks(entries, plan, config).withColumn(
        "copies", col("whole_copies") + sampled_copies
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target, full copies, sample size in words and probability scale."""
    words_by_size = materialize(
        sizes.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    source_size = col("source_size")
    words = col("words")
    whole_copies = zeroifnull(floor(try_divide("target", source_size))).cast("int")
    targets = materialize(
        _compute_source_targets(words_by_size, weights, config)
        .withColumn("whole_copies", whole_copies)
        .withColumn("sample_size", col("target") - col("whole_copies") * source_size)
    )
    size_groups = join_skewed_lookup(
        words_by_size, targets, ["origin"], "size"
    ).withColumns({"cap": words, "weight": words * F.pow("size", config.size_power)})
    scales = _solve_water_filling(
        materialize(size_groups), ["origin"], "size", col("sample_size")
    )
    return targets.join(scales.withColumnRenamed("level", "scale"), "origin")


def _compute_source_targets(
    words_by_size: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    positive_weights = weights.filter(col("weight") > 0).groupBy(_source_join_key())
    cap = when(col("weight") > 0, config.max_copies * col("source_size")).otherwise(0)
    sources = materialize(
        words_by_size.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .withColumns({"cap": cap, "weight": zeroifnull("weight")})
    )
    (corpus_size,) = sources.agg(zeroifnull(F.sum("source_size"))).first()
    (level,) = _solve_water_filling(
        sources, [], "origin", lit(config.total * corpus_size)
    ).first()
    target = least("cap", level * col("weight")).alias("target")
    return sources.select("origin", "source_size", target)


def _solve_water_filling(
    df: DataFrame, group_cols: list[str], tiebreak_col: str, budget: Column
) -> DataFrame:
    """Find the `level` at which `least(cap, level * weight)` sums to `budget` in each group.

    Rows saturate in order of cap / weight. Assuming the wrong number of saturated rows can only
    underestimate the level, so the solution is the maximum candidate level.
    """
    running_totals = with_running(
        df.withColumn("full_at", try_divide("cap", "weight")),
        group_cols,
        ["full_at", tiebreak_col],
        capped=sum_before(col("cap")),
        later=sum_after(col("weight")),
    )
    candidate_level = try_divide(budget - col("capped"), col("weight") + col("later"))
    return running_totals.groupBy(*group_cols).agg(
        zeroifnull(F.max(candidate_level)).alias("level")
    )


def _add_sampling_ranks(
    entries: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    """Add `inclusion` probability and Pareto `rank` (0 if always included, null if never)."""
    uniform = col("uniform")
    inclusion = col("inclusion")
    probability = least(col("scale") * F.pow("size", config.size_power), lit(1.0))
    rank = when(inclusion > 0, uniform / (1 - uniform) * (1 - inclusion) / inclusion)
    with_plan = join_skewed_lookup(entries, plan, ["origin"], "uniform")
    return with_plan.withColumn("inclusion", probability).withColumn("rank", rank)


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to its sample size."""
    words_by_rank = materialize(
        ranked.filter(col("rank").isNotNull())
        .groupBy("origin", "sample_size", "rank")
        .agg(F.sum("size").alias("words"))
    )
    running_totals = with_running(
        words_by_rank, ["origin"], ["rank"], earlier=sum_before(col("words"))
    )
    within_budget = running_totals.filter(
        col("earlier") + col("words") / 2 <= col("sample_size")
    )
    return within_budget.groupBy("origin").agg(F.max("rank").alias("cutoff"))
