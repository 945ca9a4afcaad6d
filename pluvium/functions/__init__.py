"""Column-level helpers: text parsing, name normalisation and calendar encodings."""

from pluvium.functions.calendar import calendar_columns, cyclic_columns, hour_start, period_label, slot_start
from pluvium.functions.parsing import (
    decimal_text,
    normalize_name,
    normalize_name_literal,
    parse_decimal,
    parse_iso_time,
)

__all__ = [
    "calendar_columns",
    "cyclic_columns",
    "decimal_text",
    "hour_start",
    "normalize_name",
    "normalize_name_literal",
    "parse_decimal",
    "parse_iso_time",
    "period_label",
    "slot_start",
]
