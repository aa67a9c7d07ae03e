"""Entry points for training and evaluating the models on a Parquet export of the shop.

Each function takes a SparkSession and the export directory. Models, scores and metrics are written
to a new warehouse in the cluster's shared working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    forecast,
    paths,
    propensity,
    recommendations,
    robot_classifier,
    robots,
    segments,
)
from tillhouse.schema import ITEMS, ORDERS, OUTLET_TABLES, SESSIONS
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import scratch


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching the order confirmation from each page."""
    return paths.page_purchase_probability(Shop.from_export(spark, data_dir).pageviews)


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of purchases that would be lost without each traffic source."""
    shop = Shop.from_export(spark, data_dir)
    return paths.source_removal_effect(shop.sessions, shop.orders)


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion probability of each held-out session."""
    shop = Shop.from_export(spark, data_dir)
    warehouse = scratch.create_empty(spark, data_dir, SESSIONS)
    return propensity.conversion_propensity(shop.sessions, shop.orders, warehouse)


def refund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of each held-out item."""
    shop = Shop.from_export(spark, data_dir)
    warehouse = scratch.create_empty(spark, data_dir, ITEMS)
    return propensity.refund_risk(shop.items, shop.refunds, warehouse)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    shop = Shop.from_export(spark, data_dir)
    warehouse = scratch.create_empty(spark, data_dir, ORDERS)
    return segments.customer_segments(shop.orders, warehouse)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three additional products to each buyer."""
    shop = Shop.from_export(spark, data_dir)
    warehouse = scratch.create_empty(spark, data_dir, ORDERS)
    return recommendations.product_recommendations(shop.orders, shop.items, warehouse)


def daily_sessions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sessions per source for the latest four weeks."""
    shop = Shop.from_export(spark, data_dir)
    warehouse = scratch.create_empty(spark, data_dir, SESSIONS)
    return forecast.backtest(shop.sessions, warehouse)


def robot_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's rule-based robot score and the signals behind it."""
    shop = Shop.from_export(spark, data_dir)
    return robots.session_scores(shop.sessions, shop.pageviews)


def outlet_robot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each outlet session's robot probability with a model trained on labelled sessions."""
    shop = Shop.from_export(spark, data_dir)
    warehouse = scratch.create_empty(spark, data_dir, SESSIONS)
    return robot_classifier.train_and_score_sessions(
        *[shop[t] for t in OUTLET_TABLES], warehouse
    )
