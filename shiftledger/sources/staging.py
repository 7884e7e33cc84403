"""Materialize intermediate results to shared storage so that they survive executor loss.

Staging computes a result once, truncates its lineage, and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shiftledger.sources.extents import build_extent_filter
from shiftledger.sources.filesystem import UniqueFolder

_staged_in_scope: ContextVar[list[UniqueFolder]] = ContextVar("staged_in_scope")


@dataclass(frozen=True)
class WriteResult:
    """The written rows, their row count, and the metrics observed during the write."""

    rows: DataFrame
    count: int = 0
    measures: Mapping[str, Any] = field(default_factory=dict)
    folder: UniqueFolder | None = None

    def span(self, *column_names: str) -> Column:
        """Build a range filter on columns whose `build_extent_aggregates` metrics are in `measures`."""
        return build_extent_filter(
            self.rows, {name: self.measures[name] for name in column_names}
        )


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root is None:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark_context.setCheckpointDir(
            "file://" + tempfile.mkdtemp(prefix="shiftledger-")
        )
        root = spark_context.getCheckpointDir()
    return UniqueFolder(spark, root, f"{prefix}-")


def write_folder(
    rows: DataFrame,
    folder: UniqueFolder,
    partition_by: str | None = None,
    **metrics: Column,
) -> WriteResult:
    """Write rows as Parquet, collecting the row count and any additional metrics in the same pass."""
    observation = Observation()
    aggregates = [expr.alias(name) for name, expr in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_rows"), *aggregates)
    observed_df.write.parquet(folder.path, partitionBy=partition_by)
    metric_values = observation.get
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return WriteResult(
        written_df.selectExpr(*rows.columns),
        metric_values.pop("_rows"),
        metric_values,
        folder,
    )


def stage(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Materialize rows until the enclosing `staging_scope` exits. Outside a scope, they persist like a checkpoint."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    _staged_in_scope.get([]).append(folder)
    return write_folder(rows, folder, **metrics)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete all data staged in this scope on exit. Works as a context manager or a decorator."""
    folders: list[UniqueFolder] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            folder.discard()
