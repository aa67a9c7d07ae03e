"""Rule-based crawler detection from session behaviour.

Unlike `robot_classifier`, this needs no labels and uses interpretable signals. Each signal ranges
from 0, at a value plausible for humans, to its full weight, at a value that is not. Signals are
combined as independent evidence (noisy-OR): one strong signal is enough, and weak ones accumulate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hour,
    least,
    lit,
    log,
    struct,
    when,
)

from tillhouse.functions.times import date_of, seconds_between
from tillhouse.operators.sequences import last_before, with_running
from tillhouse.operators.skew import join_copartitioned
from tillhouse.reports.facts import (
    PAGE_ORDER,
    SESSION,
    filter_not_null,
    deduplicate_sessions,
)

_RAPID_SECONDS = 2
_NIGHT_HOURS = (0, 5)


@dataclass(frozen=True)
class RobotSignal:
    """A per-session count, scored on a log scale between the `human` and `robot` thresholds."""

    measure: str
    human: int
    robot: int
    weight: float

    def strength(self) -> Column:
        log_ratio = log(greatest(self.measure, lit(self.human)) / self.human)
        return self.weight * least(
            log_ratio / math.log(self.robot / self.human), lit(1.0)
        )


ROBOT_SIGNALS = (
    RobotSignal("pageviews", human=30, robot=300, weight=0.9),
    RobotSignal("active_days", human=2, robot=10, weight=0.9),
    RobotSignal("rapid_pageviews", human=5, robot=50, weight=0.8),
    RobotSignal("night_pageviews", human=20, robot=200, weight=0.5),
)


def session_scores(
    sessions: DataFrame,
    pageviews: DataFrame,
    signals: Sequence[RobotSignal] = ROBOT_SIGNALS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each session's metrics, `robot_score` (0 to 1), `is_robot` and strongest signal."""
    views = with_running(
        filter_not_null(pageviews, SESSION).select(SESSION, *PAGE_ORDER).distinct(),
        [SESSION],
        PAGE_ORDER,
        previous_at=last_before(col("created_at")),
    )
    gap_seconds = seconds_between(col("previous_at"), col("created_at"))
    session_metrics = views.groupBy(SESSION).agg(
        count("*").alias("pageviews"),
        count_if(~date_of("created_at").eqNullSafe(date_of("previous_at"))).alias(
            "active_days"
        ),
        count_if(gap_seconds <= _RAPID_SECONDS).alias("rapid_pageviews"),
        count_if(hour("created_at").between(*_NIGHT_HOURS)).alias("night_pageviews"),
    )
    strongest_signal = greatest(
        *[
            struct(s.strength().alias("strength"), lit(s.measure).alias("sign"))
            for s in signals
        ]
    )
    unique_sessions = deduplicate_sessions(sessions, "user_id", "device_type")
    return (
        join_copartitioned(unique_sessions, session_metrics, SESSION, "left")
        .fillna(0, session_metrics.columns)
        .withColumn(
            "robot_score", 1 - math.prod(1 - signal.strength() for signal in signals)
        )
        .withColumn("is_robot", col("robot_score") >= threshold)
        .withColumn("main_sign", when(col("robot_score") > 0, strongest_signal["sign"]))
    )


def filter_human_sessions(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Filter out robot sessions. The result can replace `sessions` in any report."""
    robots = session_scores(sessions, pageviews).filter("is_robot").select(SESSION)
    return sessions.join(robots, SESSION, "left_anti")
