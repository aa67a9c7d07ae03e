"""Report entry points for a Parquet export of the shop.

Each function takes a SparkSession and the export directory. Reports that persist a table write it
to a new warehouse in the cluster's shared working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import journeys, visitors
from tillhouse.schema import ITEMS, ORDERS, PAGEVIEWS, SESSIONS
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import scratch


def user_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered timeline of sessions, pageviews, orders and refunds for each user."""
    return journeys.user_activity_timeline(Shop.from_export(spark, data_dir))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-touch and last-touch attribution for each order, with a 30-day lookback."""
    shop = Shop.from_export(spark, data_dir)
    return journeys.order_attribution(shop.orders, shop.sessions)


def basket_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned baskets, with the user's next order if placed within a week."""
    return journeys.basket_abandonment(Shop.from_export(spark, data_dir))


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion counts and time to first order by first-touch source."""
    shop = Shop.from_export(spark, data_dir)
    return journeys.time_to_first_order(shop.sessions, shop.orders)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 28-day active user counts for each date."""
    return visitors.rolling_active_users(Shop.from_export(spark, data_dir).sessions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by month for each monthly cohort of new users."""
    return visitors.cohort_retention(Shop.from_export(spark, data_dir).sessions)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's net lifetime value, rank and decile."""
    shop = Shop.from_export(spark, data_dir)
    return visitors.customer_lifetime_value(shop.orders, shop.refunds)


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids that are linked by one placing an order in another's session."""
    shop = Shop.from_export(spark, data_dir)
    return visitors.user_identity_groups(shop.sessions, shop.orders)
