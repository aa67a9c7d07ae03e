"""Propensity models for session conversion and item refunds.

Both are logistic regressions on hashed categorical features, which handles null and unseen values.
They are trained on rows before a cutoff date and evaluated on rows on or after it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillhouse.folders import materialize
from tillhouse.models.registry import (
    TRAINING_CUTOFF,
    before,
    report_metrics,
    save_model,
)
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.reports.facts import (
    ITEM_KEY,
    SESSION,
    with_order_counts,
    with_refund_totals,
)
from tillhouse.warehouse import Warehouse

_HASHED_FEATURES = 2**14
# The total penalty is fixed, so it shrinks rare categories' weights and matters less as data grows.
_PRIOR_STRENGTH = 10.0


@dataclass(frozen=True)
class PropensitySpec:
    """A model's target, and its categorical features as SQL expressions over the input rows."""

    model_name: str
    row_id: str
    label: str
    score: str
    categories: Mapping[str, str]


CONVERSION_SPEC = PropensitySpec(
    "conversion_propensity",
    row_id=SESSION,
    label="ordered",
    score="probability",
    categories={
        "device": "device_type",
        "source": "utm_source",
        "campaign": "utm_campaign",
        "device_and_campaign": "struct(device_type, utm_campaign)",
        "returning": "is_repeat_session = 1",
    },
)
REFUND_SPEC = PropensitySpec(
    "refund_risk",
    row_id="order_item_id",
    label="refunded",
    score="risk",
    categories={
        "product": "product_id",
        "main_item": "is_primary_item = 1",
        "price_band": "floor(log2(price_usd))",
    },
)


def conversion_propensity(
    sessions: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Score sessions on or after the cutoff, using features known at session start."""
    sessions_with_counts = with_order_counts(sessions.dropDuplicates([SESSION]), orders)
    labelled = sessions_with_counts.withColumn(
        CONVERSION_SPEC.label, (col("orders") > 0).cast("int")
    )
    return train_and_test(CONVERSION_SPEC, labelled, warehouse, cutoff)


def refund_risk(
    items: DataFrame,
    refunds: DataFrame,
    warehouse: Warehouse,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Score items sold on or after the cutoff, using features known at the time of sale."""
    items_with_totals = with_refund_totals(items.dropDuplicates(ITEM_KEY), refunds)
    labelled = items_with_totals.withColumn(
        REFUND_SPEC.label, (col("refund_count") > 0).cast("int")
    )
    return train_and_test(REFUND_SPEC, labelled, warehouse, cutoff)


def train_and_test(
    spec: PropensitySpec, df: DataFrame, warehouse: Warehouse, cutoff: str
) -> DataFrame:
    """Fit and save a model, then write the held-out scores and their evaluation metrics."""
    model = fit(spec, df.filter(before(cutoff)))
    save_model(warehouse, spec.model_name, model)
    held_out = score(spec, model, df.filter(~before(cutoff)))
    scores = warehouse.replace(
        spec.model_name, held_out.select(spec.row_id, spec.label, spec.score)
    )
    report_metrics(warehouse, spec.model_name, _quality(spec, scores))
    return scores


def fit(spec: PropensitySpec, df: DataFrame) -> PipelineModel:
    """Fit on pre-aggregated counts per feature combination to keep iterations cheap."""
    input_cols = [f"{name}_category" for name in spec.categories]
    feature_exprs = [
        f"to_json(array({expr})) AS {name}"
        for name, expr in zip(input_cols, spec.categories.values())
    ]
    featurizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )
    counts = featurizer.transform(df).groupBy(*input_cols, spec.label).count()
    # One pseudo-observation per class keeps the fit defined on single-class or empty data.
    prior = create_small_dataframe(
        df.sparkSession, [(0, 1), (1, 1)], f"{spec.label} int, count bigint"
    )
    train_df = materialize(
        counts.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    )
    (total_weight,) = train_df.agg(F.sum("count")).first()

    regression = LogisticRegression(
        labelCol=spec.label,
        weightCol="count",
        probabilityCol="chances",
        regParam=_PRIOR_STRENGTH / total_weight,
        standardization=False,
        maxIter=50,
    )
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return PipelineModel(
        [featurizer, *Pipeline(stages=[hasher, regression]).fit(train_df).stages]
    )


def score(spec: PropensitySpec, model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted probability to rows with the same input columns as the training data."""
    probability = vector_to_array(col("chances"))[1]
    return model.transform(df).select(*df.columns, probability.alias(spec.score))


def _quality(spec: PropensitySpec, scores: DataFrame) -> dict[str, float | None]:
    error = col(spec.score) - col(spec.label)
    num_rows, num_positives, brier = scores.agg(
        count("*"), F.sum(spec.label), avg(error**2)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=spec.score, labelCol=spec.label
    )
    return {
        "held_out_rows": num_rows,
        "positive_rows": num_positives,
        "brier_score": brier,
        "area_under_roc": (
            evaluator.evaluate(scores)
            if num_rows and 0 < num_positives < num_rows
            else None
        ),
    }
