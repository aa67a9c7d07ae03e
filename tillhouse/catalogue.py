"""Registry of predefined queries by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import queries as audits
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.reports import everyday
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, reports, everyday, audits, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
