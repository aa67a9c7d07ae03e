"""Daily session forecasts per traffic source.

Most sources have too little traffic to model individually, so a source's expected sessions are the
product of the site's recent level, the site's weekly seasonality and the source's recent share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.folders import materialize
from tillhouse.functions.numbers import sum_counts
from tillhouse.functions.times import date_of
from tillhouse.models.registry import report_metrics
from tillhouse.reports.facts import SESSION, filter_not_null
from tillhouse.warehouse import Warehouse

TABLE_NAME = "daily_sessions_forecast"

_LEVEL_DAYS = 28
_SHARE_DAYS = 56
_SEASONALITY_DAYS = 364


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count distinct sessions per source and date, omitting dates with no sessions."""
    return (
        filter_not_null(sessions, "created_at", "utm_source")
        .groupBy("utm_source", date_of("created_at").alias("date"))
        .agg(count_distinct(SESSION).alias("sessions"))
    )


def forecast(daily: DataFrame, first_date: date, horizon: int = 28) -> DataFrame:
    """Return `forecast_sessions` per source from `first_date`, using earlier `daily_sessions`."""
    age_days = datediff(lit(first_date), "date")
    history = daily.filter(age_days > 0)
    recent_sessions = sum_counts(when(age_days <= _SHARE_DAYS, col("sessions")))

    # At most one row per day for a year. Days with no traffic are treated as outages and excluded,
    # and the median keeps a promotional week from skewing the level.
    site_daily = (
        history.filter(age_days <= _SEASONALITY_DAYS)
        .groupBy("date", weekday("date").alias("weekday"))
        .agg(F.sum("sessions").alias("sessions"))
        .withColumn("usual", avg("sessions").over(Window.partitionBy("weekday")))
    )
    level = median(when(age_days <= _LEVEL_DAYS, col("sessions") / col("usual")))
    weekday_means = [
        coalesce(F.max(when(col("weekday") == day, col("usual"))), avg("usual"))
        for day in range(7)
    ]
    factors_df = site_daily.agg(
        *[
            zeroifnull(try_divide(level * mean, recent_sessions))
            for mean in weekday_means
        ]
    )
    factors = lit(list(factors_df.first()))

    dates = sequence(lit(first_date), date_add(lit(first_date), horizon - 1))
    expected = col("recent") * factors[weekday("forecast_date")]
    return (
        history.groupBy("utm_source")
        .agg(recent_sessions.alias("recent"))
        .withColumn("forecast_date", explode(dates))
        .select(
            "utm_source",
            "forecast_date",
            _poisson_median(expected).alias("forecast_sessions"),
        )
    )


def backtest(sessions: DataFrame, warehouse: Warehouse, horizon: int = 28) -> DataFrame:
    """Backtest on the last `horizon` days, saving forecasts, actuals and error metrics."""
    daily = materialize(daily_sessions(sessions))
    (last_date,) = daily.agg(F.max("date")).first()
    first_date = (last_date or date.today()) - timedelta(days=horizon - 1)

    actual = daily.toDF("utm_source", "forecast_date", "actual_sessions")
    results = warehouse.replace(
        TABLE_NAME,
        forecast(daily, first_date, horizon)
        .join(actual, ["utm_source", "forecast_date"], "left")
        .select(*actual.columns, "forecast_sessions")
        .fillna({"actual_sessions": 0}),
    )
    absolute_error = F.sum(F.abs(col("forecast_sessions") - col("actual_sessions")))
    metrics = results.agg(
        F.sum("actual_sessions").alias("actual_sessions"),
        absolute_error.alias("absolute_error"),
        try_divide(absolute_error, F.sum("actual_sessions")).alias("relative_error"),
    )
    report_metrics(warehouse, TABLE_NAME, metrics.first().asDict())
    return results


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median.

    It has lower absolute error than the mean, especially for low-traffic sources.
    """
    return (
        when(mean > 0.5, floor(mean + 1 / 3 - 0.02 / mean)).otherwise(0).cast("double")
    )
