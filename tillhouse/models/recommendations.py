"""Item-to-item product recommendations based on co-purchases.

The affinity of a purchased product for a candidate is the share of its buyers who also bought the
candidate, smoothed towards the candidate's overall popularity when the purchased product has few
buyers. A candidate's score is the maximum affinity across the user's purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sequence,
)

from tillhouse.folders import materialize
from tillhouse.models.registry import TRAINING_CUTOFF, before, report_metrics
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.frames import top_per_group
from tillhouse.operators.sequences import count_before, with_running
from tillhouse.operators.skew import join_skewed_lookup
from tillhouse.reports.facts import filter_not_null
from tillhouse.warehouse import Warehouse

TABLE_NAME = "product_recommendations"

# Weight of the popularity prior, as a pseudo-count of buyers of the purchased product.
_PRIOR_BUYERS = 50
_PURCHASE = ["user_id", "product_id"]


def product_recommendations(
    orders: DataFrame,
    items: DataFrame,
    warehouse: Warehouse,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Write recommendations based on orders before the cutoff, and record hits on later orders."""
    offers = recommend(materialize(purchases(orders.filter(before(cutoff)), items)))
    offers = warehouse.replace(TABLE_NAME, offers, warehouse.layout_by("user_id"))

    held_out = purchases(orders.filter(~before(cutoff)), items).withColumn(
        "buyer", col("user_id")
    )
    num_users, hits = (
        offers.join(held_out, _PURCHASE, "left")
        .agg(count_if(col("place") == 1), count_distinct("buyer"))
        .first()
    )
    report_metrics(
        warehouse, TABLE_NAME, {"users_with_offers": num_users, "hits": hits}
    )
    return offers


def purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `product_id`) pairs across all orders."""
    buyers = (
        filter_not_null(orders, "user_id")
        .select("order_id", "user_id")
        .dropDuplicates(["order_id"])
    )
    order_products = (
        filter_not_null(items, "product_id").select("order_id", "product_id").distinct()
    )
    return (
        join_skewed_lookup(order_products, buyers, ["order_id"], "product_id")
        .select(_PURCHASE)
        .distinct()
    )


def recommend(user_products: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each user's `top_k` unpurchased products, given the output of `purchases`.

    Gives the same result as cross joining users with the catalogue, without doing so. For a user
    with n purchased products, any candidate beyond position n + `top_k` in a ranking has at least
    `top_k` unpurchased products ahead of it, so it can be pruned from that ranking.
    """
    cooccurrences = materialize(
        count_cooccurrences(user_products, group="user_id", member="product_id")
    )
    total_buyers = user_products.agg(count_distinct("user_id")).scalar()
    products = materialize(
        cooccurrences.filter(col("member") == col("other")).select(
            col("member").alias("product_id"),
            (col("groups") + _PRIOR_BUYERS).alias("weight"),
            (col("groups") * _PRIOR_BUYERS / total_buyers).alias("prior"),
        )
    )
    weights = products.select("product_id", "weight")
    priors = products.select(col("product_id").alias("offer"), "prior")
    users = materialize(
        join_skewed_lookup(user_products, weights, ["product_id"], "user_id")
        .groupBy("user_id")
        .agg((count("*") + top_k).alias("depth"), F.min("weight").alias("weight"))
    )

    pairs = cooccurrences.filter(col("member") != col("other")).toDF(
        "product_id", "offer", "shared"
    )
    pairs = join_skewed_lookup(
        join_skewed_lookup(pairs, weights, ["product_id"], "offer"),
        priors,
        ["offer"],
        "product_id",
    )
    affinity_ranking = _rank_offers(
        pairs, ["product_id"], (col("shared") + col("prior")) / col("weight")
    )
    lookup_keys = _explode_to_depth(
        join_skewed_lookup(
            user_products, users.drop("weight"), ["user_id"], "product_id"
        )
    )
    affinity_candidates = join_skewed_lookup(
        lookup_keys, affinity_ranking, ["product_id", "ahead"], "user_id"
    )

    # Candidates that never co-occur with the user's purchases are scored by their prior alone.
    popularity_ranking = _rank_offers(priors, [], col("prior"))
    popularity_candidates = join_skewed_lookup(
        _explode_to_depth(users), popularity_ranking, ["ahead"], "user_id"
    )

    scored = (
        affinity_candidates.select("user_id", "offer", "score")
        .union(
            popularity_candidates.select(
                "user_id", "offer", col("score") / col("weight")
            )
        )
        .groupBy("user_id", col("offer").alias("product_id"))
        .agg(F.max("score").alias("score"))
        .join(user_products, _PURCHASE, "left_anti")
    )
    top_offers = top_per_group(scored, "user_id", [desc("score"), "product_id"], top_k)
    return top_offers.select("user_id", "place", "product_id", "score")


def _rank_offers(offers: DataFrame, group_cols: list[str], score: Column) -> DataFrame:
    """Rank offers by descending `score` within each group, with the zero-based rank in `ahead`."""
    scored = offers.select(
        *group_cols, "offer", score.alias("score"), (-score).alias("worse")
    )
    ranked = with_running(scored, group_cols, ["worse", "offer"], ahead=count_before())
    return materialize(ranked.drop("worse"))


def _explode_to_depth(df: DataFrame) -> DataFrame:
    return df.withColumn("ahead", explode(sequence(lit(0), col("depth") - 1)))
