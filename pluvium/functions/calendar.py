"""Time bucketing and calendar encodings, all on timestamp_ntz columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the cyclic encodings: day of year (kept at 365 in leap years, so
# day 366 encodes like day 1), weekday and hour of day.
DAY_OF_YEAR_PERIOD = 365
DAY_OF_WEEK_PERIOD = 7
HOUR_OF_DAY_PERIOD = 24


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_start(ts: str | Column, every: str = "10 minutes") -> Column:
    """Start of the tumbling interval [start, start + every) holding ``ts``.

    Intervals are aligned to the epoch, so 10-minute slots are aligned to whole
    hours. The time zone of the session plays no part for timestamp_ntz input.
    Rows without a time are dropped.
    """
    return F.window(_col(ts), every).start


def hour_start(ts: str | Column) -> Column:
    """``ts`` truncated to the whole hour, staying timestamp_ntz.

    Plain arithmetic: a time window would add a filter on ``ts``, which the
    optimizer moves down to the scan and computes there once more.
    """
    ts = _col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))


def period_label(ts: str | Column) -> Column:
    """Year and zero-padded month joined by an underscore, like 2025_01."""
    return F.date_format(_col(ts), "yyyy_MM")


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """day_of_year 1-366, day_of_week Monday 0 to Sunday 6, month, hour_of_day."""
    ts = _col(ts)
    return {
        "day_of_year": F.dayofyear(ts),
        "day_of_week": F.weekday(ts),
        "month": F.month(ts),
        "hour_of_day": F.hour(ts),
    }


def cyclic_columns(
    day_of_year: str | Column = "day_of_year",
    day_of_week: str | Column = "day_of_week",
    hour_of_day: str | Column = "hour_of_day",
) -> dict[str, Column]:
    """Sine and cosine of 2 pi x / period for the three calendar parts."""
    out = {}
    for prefix, c, period in (
        ("doy", day_of_year, DAY_OF_YEAR_PERIOD),
        ("dow", day_of_week, DAY_OF_WEEK_PERIOD),
        ("hod", hour_of_day, HOUR_OF_DAY_PERIOD),
    ):
        angle = F.lit(2 * math.pi) * _col(c) / F.lit(float(period))
        out[f"{prefix}_sin"] = F.sin(angle)
        out[f"{prefix}_cos"] = F.cos(angle)
    return out


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal for a naive datetime, independent of any time zone.

    A plain ``F.lit(datetime)`` is a zoned timestamp, and comparing it with a
    timestamp_ntz column would shift it by the session time zone.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` for timestamp_ntz columns.

    Computed from the zone-free difference interval of the two values, so a
    daylight-saving change of the session time zone never alters it.
    """
    iv = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), iv).cast("bigint") * F.lit(86_400_000_000)
        + F.extract(F.lit("HOUR"), iv).cast("bigint") * F.lit(3_600_000_000)
        + F.extract(F.lit("MINUTE"), iv).cast("bigint") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("bigint")
    )
