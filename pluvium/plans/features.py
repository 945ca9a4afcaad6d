"""Jobs that build hourly features, splits, scaled tables, windows and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvium.operators import features as ops
from pluvium.operators import sequences
from pluvium.operators.drift import input_drift
from pluvium.operators.buckets import hourly_rain
from pluvium.plans import settings
from pluvium.plans.readings import clean_series
from pluvium.plans.weather import enriched_series
from pluvium.runtime import fresh_dir, materialize
from pluvium.schema import HOURLY_FEATURE_COLUMNS, MODEL_INPUTS, SCALED_FEATURES, TARGET
from pluvium.sources import export
from pluvium.functions.calendar import ntz_literal

TRAINING_COLUMNS = ["city_id", "hour", "split"] + HOURLY_FEATURE_COLUMNS[2:]
HOLDOUT_COLUMNS = ["city_id", "hour", "period"] + HOURLY_FEATURE_COLUMNS[2:]


def hourly_features(spark: SparkSession, root: str) -> DataFrame:
    """Hourly aggregates of the enriched series with calendar and cyclic encodings."""
    return ops.hourly_features(enriched_series(spark, root))


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly feature table, materialised once in the checkpoint folder.

    It feeds the scaler fit, the scaled table, the exports and the windows;
    checkpointing it keeps those from recomputing the enrichment and cuts the
    lineage, so a lost executor never replays the whole pipeline.
    """
    return materialize(hourly_features(spark, root))


def training_stats(hourly: DataFrame, cutoff=settings.TRAIN_CUTOFF) -> DataFrame:
    """Scaler statistics of the eighteen scaled columns over training rows only."""
    return ops.fit_scaler(hourly.where(F.col("hour") < ntz_literal(cutoff)), SCALED_FEATURES)


def save_scaler(stats: DataFrame, path: str, feature_list: list[str] = MODEL_INPUTS) -> None:
    """Save scaler statistics together with the ordered model input list."""
    stats.coalesce(1).write.mode("overwrite").parquet(f"{path}/stats")
    spark = stats.sparkSession
    spark.createDataFrame(
        [(i, name) for i, name in enumerate(feature_list)], "position int, feature string"
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/features")


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    """Saved scaler statistics; fails when they are absent."""
    return spark.read.parquet(f"{path}/stats")


def scaled_training_table(hourly: DataFrame, stats: DataFrame, cutoff=settings.TRAIN_CUTOFF) -> DataFrame:
    """Hourly features with ``split`` and the eighteen columns standardised."""
    split = ops.with_split(hourly, cutoff)
    return ops.apply_scaler(split, stats, SCALED_FEATURES).select(*TRAINING_COLUMNS)


def training_features(spark: SparkSession, root: str, out: str | None = None,
                      cutoff=settings.TRAIN_CUTOFF) -> DataFrame:
    """Hourly features split at the cutoff and standardised with training statistics.

    The statistics and the model input list are saved under ``out``; the
    statistics come from training rows only, so validation rows never change
    them.
    """
    hourly = hourly_table(spark, root)
    stats = training_stats(hourly, cutoff)
    save_scaler(stats, out or fresh_dir(spark, "scaler"))
    return scaled_training_table(hourly, stats, cutoff)


def input_drift_report(spark: SparkSession, root: str, cutoff=settings.TRAIN_CUTOFF) -> DataFrame:
    """How far each month's model inputs have moved from the training rows, to tell when to retrain."""
    return input_drift(hourly_table(spark, root), MODEL_INPUTS, cutoff)


def holdout_table(hourly: DataFrame, stats: DataFrame, start=settings.HOLDOUT_START) -> DataFrame:
    """Complete hold-out rows from ``start`` on, scaled with the given statistics, with period."""
    rows = ops.complete_rows(hourly.where(F.col("hour") >= ntz_literal(start)))
    scaled = ops.apply_scaler(rows, stats, SCALED_FEATURES)
    return ops.with_period(scaled).select(*HOLDOUT_COLUMNS)


def holdout_features(spark: SparkSession, root: str, scaler_path: str | None = None,
                     start=settings.HOLDOUT_START) -> DataFrame:
    """Complete hold-out feature rows scaled with saved training statistics.

    When no saved scaler is given, the training statistics are fitted and
    saved first; either way they are read back from storage and never
    refitted on hold-out rows. A per-month report of rows and columns is
    written beside the scaler.
    """
    hourly = hourly_table(spark, root)
    if scaler_path is None:
        scaler_path = fresh_dir(spark, "scaler")
        save_scaler(training_stats(hourly), scaler_path)
    out = holdout_table(hourly, load_scaler(spark, scaler_path), start)
    export.period_shapes(out, "period").write.mode("overwrite").parquet(f"{scaler_path}/holdout_report")
    return out


def row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """0-based ordinal of the hourly feature rows in city then hour order."""
    hourly = hourly_features(spark, root).select("city_id", "hour")
    return ops.row_ordinals(hourly).select("city_id", "hour", "ordinal")


def training_sequences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """30-step windows of the scaled features per city and split, labelled with the hour's rain.

    Both splits' sequence sets are written, partitioned by split, and read back.
    """
    table = training_features(spark, root)
    seq = sequences.feature_windows(table, ["city_id", "split"], "hour")
    path = out or fresh_dir(spark, "sequences")
    seq.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("city_id", "split", "hour", "x", "y")


def training_sequence_plan(spark: SparkSession, root: str) -> DataFrame:
    """The training windows as a lazy plan, without writing them."""
    table = training_features(spark, root)
    return sequences.feature_windows(table, ["city_id", "split"], "hour")


def hourly_rain_lag_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each hour of gauge rain with the 30 preceding hourly rows of its city."""
    hourly = hourly_rain(clean_series(spark, root))
    out = sequences.lag_windows(hourly, ["city_id"], "hour", "precipitacion_h")
    return out.select("city_id", "hour", "first_hour", "x", "y")


def inference_sequences(spark: SparkSession, root: str) -> DataFrame:
    """30-step windows of the hold-out features per city within each month."""
    table = holdout_features(spark, root)
    seq = sequences.feature_windows(table, ["city_id", "period"], "hour")
    return seq.select("city_id", "period", "hour", "x", "y")


def persistence_baseline_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the naive forecast 'this hour's rain again' per city and split."""
    table = training_features(spark, root).select("city_id", "hour", "split", TARGET)
    return persistence_errors(table, ["city_id", "split"])


def persistence_errors(df: DataFrame, keys: list[str], ts: str = "hour", value: str = TARGET) -> DataFrame:
    """MAE and MSE of forecasting each row with the previous row of its series."""
    w = Window.partitionBy(*keys).orderBy(ts)
    e = F.col(value) - F.lag(value).over(w)
    errs = df.select(*keys, e.alias("e")).where(F.col("e").isNotNull())
    return errs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
    )


def write_training_splits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Six headed CSV folders (full, inputs, target per split) with the row ordinal.

    Every folder is read back with its declared schema and compared with its
    source rows; the job fails when any differs. Returns name, rows, columns.
    """
    base = out or fresh_dir(spark, "splits")
    hourly = hourly_table(spark, root)
    stats = training_stats(hourly)
    return export.write_splits(ops.row_ordinals(scaled_training_table(hourly, stats)), base)


def write_monthly_holdout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scaled hold-out features as one headed CSV folder per month, with each month's shape."""
    base = out or fresh_dir(spark, "holdout-monthly")
    table = holdout_features(spark, root)
    return export.write_monthly(table, base)
