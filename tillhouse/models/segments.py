"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from tillhouse.folders import materialize
from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import date_of
from tillhouse.models.registry import save_model
from tillhouse.reports.facts import filter_not_null
from tillhouse.warehouse import Warehouse

MODEL_NAME = "customer_segments"

_FEATURE_COLUMNS = ("recency_days", "orders", "revenue")


def build_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute RFM features per customer, with recency in days before the shop's latest order."""
    dated_orders = filter_not_null(orders, "user_id", "created_at").select(
        "order_id", "user_id", date_of("created_at").alias("date"), "price_usd"
    )
    latest_date = dated_orders.agg(F.max("date")).scalar()
    return (
        dated_orders.distinct()
        .groupBy("user_id")
        .agg(
            F.max("date").alias("date"),
            count("*").alias("orders"),
            sum_money("price_usd").alias("revenue"),
        )
        .select(
            "user_id",
            datediff(latest_date, "date").alias("recency_days"),
            "orders",
            "revenue",
        )
    )


def customer_segments(
    orders: DataFrame, warehouse: Warehouse, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Fit and save a k-means pipeline, and return each customer's RFM features and `segment`.

    The features are long-tailed, so they are log-transformed and standardized before clustering.
    """
    features = materialize(build_rfm_features(orders))
    if features.isEmpty():
        return features.withColumn("segment", lit(None).cast("int"))

    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in _FEATURE_COLUMNS
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _FEATURE_COLUMNS],
            outputCol="logarithms",
        ),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, maxIter=100, tol=2e-3, predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(features)
    save_model(warehouse, MODEL_NAME, model)
    return assign_segments(model, features)


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the `segment` predicted by a fitted model to the output of `build_rfm_features`."""
    return model.transform(features).select(*features.columns, "segment")
