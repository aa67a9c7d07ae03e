"""Warehouse storage for fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tillhouse.folders import ManagedFolder
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_CUTOFF = "2024-07-01"


def before(cutoff: str) -> Column:
    """Return true for training rows, false for held-out rows, and null if `created_at` is null."""
    return col("created_at") < lit(cutoff).cast("timestamp_ntz")


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model to its own directory, then record the path in the `<name>_model` table."""
    folder = ManagedFolder(warehouse.spark, name, f"{warehouse.root}/models")
    model.save(folder.path)
    path_df = create_small_dataframe(warehouse.spark, [(folder.path,)], "path string")
    warehouse.replace(f"{name}_model", path_df)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    return PipelineModel.load(warehouse.table(f"{name}_model").first().path)


def report_metrics(
    warehouse: Warehouse, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's evaluation metrics and write them to the `<name>_quality` table."""
    log.info("%s: %s", name, dict(metrics))
    rows = [
        (metric, None if value is None else float(value))
        for metric, value in metrics.items()
    ]
    metrics_df = create_small_dataframe(
        warehouse.spark, rows, "metric string, value double"
    )
    warehouse.replace(f"{name}_quality", metrics_df)
