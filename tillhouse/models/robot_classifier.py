"""Supervised robot detection, trained on labelled sessions.

Price scrapers, click fraud bots and card testers view no more pages than humans do, so fixed rules
miss them. They can be detected from their request timing and the pages they visit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lit,
    log1p,
    pmod,
    stddev,
    struct,
    try_divide,
    xxhash64,
)

from tillhouse.folders import materialize
from tillhouse.functions.times import seconds_between
from tillhouse.models.registry import report_metrics, save_model
from tillhouse.operators.sequences import last_before, with_running
from tillhouse.operators.skew import join_copartitioned
from tillhouse.reports.facts import (
    PAGE_ORDER,
    SESSION,
    complete_pageviews,
    deduplicate_sessions,
)
from tillhouse.warehouse import Warehouse

MODEL_NAME = "robot_classifier"

_SECTIONS = (
    "promo",
    "catalog",
    "search",
    "guide",
    "product",
    "basket",
    "delivery",
    "payment",
)
_HOLDOUT_MODULUS = 5


def build_session_features(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Build one row of numeric features per session, using -1 where there are too few pageviews."""
    page = struct("created_at", "pageview_url")
    views = with_running(
        complete_pageviews(pageviews), [SESSION], PAGE_ORDER, previous=last_before(page)
    )
    log_gap = log1p(seconds_between(col("previous.created_at"), col("created_at")))
    url = col("pageview_url")
    conditions = {name: url.startswith(f"/{name}") for name in _SECTIONS}
    conditions["reload"] = url == col("previous.pageview_url")
    pageview_features = views.groupBy(SESSION).agg(
        count("*").alias("pageviews"),
        avg(log_gap).alias("mean_pause"),
        stddev(log_gap).alias("pause_spread"),
        F.max(log_gap).alias("longest_pause"),
        *[
            avg(condition.cast("int")).alias(f"{name}_share")
            for name, condition in conditions.items()
        ],
    )
    session_features = deduplicate_sessions(
        sessions, "created_at", "utm_source", "http_referer"
    ).select(
        SESSION,
        hour("created_at").alias("hour"),
        isnotnull("utm_source").cast("int").alias("is_tagged"),
        isnotnull("http_referer").cast("int").alias("is_referred"),
    )
    return join_copartitioned(
        session_features, pageview_features, SESSION, "left"
    ).fillna(-1)


def score_sessions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `robot_probability` to the output of `build_session_features`."""
    probability = vector_to_array(col("probability"))[1].alias("robot_probability")
    return model.transform(features).select(*features.columns, probability)


def train_and_score_sessions(
    sessions: DataFrame, pageviews: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train, evaluate and save a model, and return every session's `robot_probability`.

    A fifth of the labelled sessions is marked `held_out` for evaluation. Unless the training set
    contains both classes, no model is trained and all probabilities are null.
    """
    features = build_session_features(sessions, pageviews)
    is_held_out = isnotnull("label") & (
        pmod(xxhash64(SESSION), lit(_HOLDOUT_MODULUS)) == 0
    )
    valid_labels = labels.select(SESSION, col("is_robot").alias("label")).filter(
        "label IN (0, 1)"
    )
    dataset = materialize(
        features.join(valid_labels, SESSION, "left").withColumn("held_out", is_held_out)
    )
    train_df = dataset.filter("label IS NOT NULL AND NOT held_out")

    scored = dataset.withColumn("robot_probability", lit(None).cast("double"))
    if train_df.select("label").distinct().count() == 2:
        assembler = VectorAssembler(
            inputCols=features.columns[1:], outputCol="features"
        )
        forest = RandomForestClassifier(
            numTrees=20, maxDepth=9, minInstancesPerNode=3, seed=0
        )
        model = Pipeline(stages=[assembler, forest]).fit(train_df)
        save_model(warehouse, MODEL_NAME, model)
        scored = materialize(score_sessions(model, dataset))
        _report_test_metrics(warehouse, scored.filter("held_out"))
    return scored.select(SESSION, "robot_probability", "label", "held_out")


def _report_test_metrics(warehouse: Warehouse, predictions: DataFrame) -> None:
    is_flagged = col("robot_probability") > 0.5
    is_robot = col("label") == 1
    true_positives = count_if(is_flagged & is_robot)
    metrics = predictions.agg(
        count("*").alias("sessions"),
        try_divide(true_positives, count_if(is_flagged)).alias("precision"),
        try_divide(true_positives, count_if(is_robot)).alias("recall"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="robot_probability")
    auc = evaluator.evaluate(predictions) if metrics.sessions else None
    report_metrics(warehouse, MODEL_NAME, metrics.asDict() | {"area_under_roc": auc})
