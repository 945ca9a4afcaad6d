"""Jobs over logged training histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvium.operators import training_log as ops
from pluvium.runtime import fresh_dir
from pluvium.sources import export, tables


def select_best_epoch(spark: SparkSession, root: str, patience: int = 10) -> DataFrame:
    """Each run's early-stopping epoch and its best epoch by validation loss."""
    return ops.early_stopping(ops.latest_lines(tables.epochs(spark, root)), patience)


def export_training_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each run's history as a tab-separated log, one file per run; returns the lines."""
    lines = ops.log_lines(ops.latest_lines(tables.epochs(spark, root)))
    export.write_text_per_key(lines, out or fresh_dir(spark, "training-logs"), "run_id", "line_no")
    return lines
