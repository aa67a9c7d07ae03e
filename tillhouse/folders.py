"""Manage working folders and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local

_SHARED_FOLDER = "spark.checkpoint.dir"


def generate_unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors can access and which outlives them."""
    folder = (
        spark.conf.get(_SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(f"set {_SHARED_FOLDER} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required for catalog locations."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


class ManagedFolder:
    """A uniquely named folder. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self.path = f"{(parent or get_shared_folder(spark)).rstrip('/')}/{generate_unique_name(label)}"

    def create(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(path)

    def remove(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.deleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back. The files are deleted on exit.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer
    accurate size statistics.
    """
    return IterationCheckpoints(keep=1).add(rows)


class IterationCheckpoints:
    """Checkpoints for an iterative job, retaining only the latest `keep` in the shared folder."""

    def __init__(self, keep: int):
        self._keep = keep
        self._folders: deque[ManagedFolder] = deque()

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame, then delete the oldest checkpoint if over the limit."""
        folder = ManagedFolder(rows.sparkSession, "rows")
        rows.write.parquet(folder.path)
        folder.remove_at_exit()
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()
        return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but read back in the given session and clean up when the block exits."""
    folder = ManagedFolder(spark, "rows")
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
