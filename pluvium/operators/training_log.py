"""Training histories: early-stopping analysis and tab-separated log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["loss", "val_loss", "mae", "val_mae"]
LOG_HEADER = "\t".join(["Epoch", "Loss", "Val_Loss", "MAE", "Val_MAE"])


def latest_lines(epochs: DataFrame, run: str = "run_id", epoch: str = "epoch", logged: str = "logged_at") -> DataFrame:
    """Per run and epoch, the line logged last; a resumed run supersedes earlier lines.

    Ties on the logging time are broken by the metric values, so the choice
    is deterministic.
    """
    order = F.struct(F.col(logged), *[F.col(m) for m in METRICS])
    return epochs.groupBy(run, epoch).agg(
        F.max_by(F.struct(*[F.col(m) for m in METRICS]), order).alias("_m")
    ).select(run, epoch, *[F.col(f"_m.{m}").alias(m) for m in METRICS])


def early_stopping(lines: DataFrame, patience: int = 10, run: str = "run_id", epoch: str = "epoch",
                   loss: str = "val_loss") -> DataFrame:
    """Per run: epochs logged, the stopping epoch and the best epoch by validation loss.

    An epoch improves when its loss is a number strictly lower than every
    earlier one. The run stops at the first epoch at least ``patience`` epochs
    after the last improving one (epoch 0 before any), or at its last epoch.
    Windows are per run, whose lines are bounded by its epochs.
    """
    w = Window.partitionBy(run).orderBy(epoch)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.when(~F.isnan(loss), F.col(loss))
    best_before = F.min(value).over(before)
    improved = value.isNotNull() & (best_before.isNull() | (value < best_before))
    marked = lines.withColumn("_value", value).withColumn("improved", improved)
    last_imp = F.coalesce(F.max(F.when(F.col("improved"), F.col(epoch))).over(upto), F.lit(0))
    marked = marked.withColumn("_last_imp", last_imp)
    stop_hit = F.col(epoch) - F.col("_last_imp") >= F.lit(patience)
    per_run = marked.groupBy(run).agg(
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.min(F.when(stop_hit, F.col(epoch))).alias("_stop"),
        F.max(epoch).alias("_last"),
    )
    per_run = per_run.withColumn("stop_epoch", F.coalesce("_stop", "_last").cast("int"))
    joined = marked.join(per_run.select(run, "epochs", "stop_epoch"), run)
    kept = joined.where(F.col(epoch) <= F.col("stop_epoch"))
    best = kept.groupBy(run).agg(
        F.max_by(
            F.struct(F.col(epoch).alias("best_epoch"), F.col("val_loss").alias("best_val_loss"),
                     F.col("val_mae").alias("best_val_mae")),
            F.when(F.col("improved"), F.col(epoch)),
        ).alias("_b")
    )
    return per_run.join(best, run, "left").select(
        run, "epochs", "stop_epoch",
        F.col("_b.best_epoch").cast("int").alias("best_epoch"),
        F.col("_b.best_val_loss").alias("best_val_loss"),
        F.col("_b.best_val_mae").alias("best_val_mae"),
    )


def four_decimals(c: str) -> Column:
    """The value with exactly four decimals, 'nan' for NaN and empty for NULL."""
    x = F.col(c)
    return (
        F.when(x.isNull(), F.lit(""))
        .when(F.isnan(x), F.lit("nan"))
        .otherwise(F.format_string("%.4f", x))
    )


def log_lines(lines: DataFrame, run: str = "run_id", epoch: str = "epoch") -> DataFrame:
    """Tab-separated log lines per run: the header as line 0, then one line per epoch.

    Lines are numbered 1, 2, ... in epoch order; the four metrics are written
    with four decimals.
    """
    w = Window.partitionBy(run).orderBy(epoch)
    body = lines.select(
        run,
        F.row_number().over(w).cast("int").alias("line_no"),
        F.concat_ws("\t", F.col(epoch).cast("string"), *[four_decimals(m) for m in METRICS]).alias("line"),
    )
    header = lines.select(run).distinct().select(
        run, F.lit(0).cast("int").alias("line_no"), F.lit(LOG_HEADER).alias("line")
    )
    return header.unionByName(body)
