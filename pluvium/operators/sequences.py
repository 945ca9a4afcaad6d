"""Fixed-length input windows for forecasting.

Each window holds the previous ``size`` rows of a series, oldest first, and
is labelled with the current row. Rows are counted, not clock hours, so time
gaps are skipped over. A bounded sliding frame per series keeps the cost at
``size`` values per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvium.schema import MODEL_INPUTS, TARGET, WINDOW_SIZE


def require_columns(df: DataFrame, cols: list[str]) -> None:
    """Raise ValueError when any of ``cols`` is missing from ``df``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def lag_windows(df: DataFrame, keys: list[str], ts: str, value: str, size: int = WINDOW_SIZE) -> DataFrame:
    """Per series, the ``size`` previous values of ``value`` with the current one as label.

    Output: keys, ts, first_<ts> (time of the oldest row in the window),
    x array of the previous values, y the current value. A series of n rows
    gives max(n - size, 0) windows; no window contains its label row.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    frame = w.rowsBetween(-size, -1)
    out = df.select(
        *keys,
        ts,
        F.lag(ts, size).over(w).alias(f"first_{ts}"),
        F.collect_list(F.col(value)).over(frame).alias("x"),
        F.col(value).alias("y"),
        F.row_number().over(w).alias("_i"),
    )
    return out.where(F.col("_i") > size).drop("_i")


def feature_windows(df: DataFrame, keys: list[str], ts: str = "hour", inputs: list[str] = MODEL_INPUTS,
                    target: str = TARGET, size: int = WINDOW_SIZE) -> DataFrame:
    """Per series, windows of ``size`` steps of the input columns as 32-bit floats.

    x is array<array<float>>: the previous ``size`` rows, oldest first, each
    as its inputs in order; y is the current row's target as a float. Stray
    columns never enter x. Fails with ValueError when the target or an input
    is missing.
    """
    require_columns(df, [target, *inputs])
    step = F.array(*[F.col(c).cast("float") for c in inputs])
    w = Window.partitionBy(*keys).orderBy(ts)
    out = df.select(
        *keys,
        ts,
        F.collect_list(step).over(w.rowsBetween(-size, -1)).alias("x"),
        F.col(target).cast("float").alias("y"),
        F.row_number().over(w).alias("_i"),
    )
    return out.where(F.col("_i") > size).drop("_i")
