"""Parsing of the raw reading text.

The public API delivers every field as text. These helpers turn it into
typed columns with JVM-side expressions only; bad text becomes NULL instead
of failing the job, whatever the ANSI setting of the session.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number (optional sign, digits, optional point with fraction
# digits, optional exponent) or NaN in any letter case, with white space
# around it allowed. One pattern, so each value is matched once.
# White space is Unicode's, here, for blank values and for names alike.
NUMBER_PATTERN = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|[nN][aA][nN])\s*$"

# The same without NaN.
DECIMAL_PATTERN = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"

# Date, 'T' or a space, hours, and the rest of the time up to its last digit.
# One pattern costs half of what checks of single characters do.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9:.]*[0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_plain(c: Column) -> Column:
    """Whether text that casts to a double is a plain decimal number.

    It must begin (after a minus) and end with a digit and hold no exponent,
    decimal or hexadecimal; the cast itself rules out the rest. Nearly every
    value is plain, and comparing text costs a fraction of matching a pattern.
    """
    begins = c.between("0", "9~") | c.between("-0", "-9~")
    letters = c.contains("e") | c.contains("E") | c.contains("p") | c.contains("P")
    return begins & F.substring(c, -1, 1).between("0", "9") & ~letters


def _is_full_time(c: Column) -> Column:
    """Whether text that casts to a time is one of whole seconds as the API writes it, like 2024-03-05T14:20:00.000.

    With a year of four digits and this length and end, every field has two digits, and there is no room for a zone.
    """
    return (F.octet_length(c) == 23) & (F.substring(c, 5, 1) == "-") & c.endswith(".000")


def _number_text(c: Column) -> Column:
    """The trimmed text when ``c`` is a decimal number or NaN, else the empty string."""
    return F.regexp_extract(c, NUMBER_PATTERN, 1)


def is_blank(c: str | Column) -> Column:
    """Whether text is NULL, empty or white space only."""
    return _col(c).isNull() | _col(c).rlike(r"(?U)^\s*$")


def decimal_text(c: str | Column) -> Column:
    """The trimmed number text when ``c`` is a decimal number, else NULL (NaN is not a number)."""
    txt = _number_text(_col(c))
    return F.when((txt != "") & (F.lower(txt) != "nan"), txt)


def parse_decimal(c: str | Column, nan_as_null: bool = False) -> Column:
    """Read text as a double.

    Valid decimal text (sign, digits, optional fraction and exponent, white
    space around ignored) gives its value; 'NaN' in any letter case gives NaN,
    or NULL when ``nan_as_null``; anything else, including comma decimals,
    several points and empty text, gives NULL. Only text that is not a plain
    number is matched by the full pattern.
    """
    c = _col(c)
    text = F.regexp_extract(c, DECIMAL_PATTERN, 1) if nan_as_null else _number_text(c)
    return F.when(_is_plain(c), c).otherwise(text).try_cast("double")


def parse_iso_time(c: str | Column) -> Column:
    """Read ISO date-time text such as 2024-03-05T14:20:00.000 as timestamp_ntz.

    The text must have the date-time shape and hold nothing but digits, colons
    and points after the date, which rules out zones; the cast then validates
    every field. Text that is not such a value gives NULL.
    """
    c = _col(c)
    return F.when(_is_full_time(c) | c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def normalize_name_literal(text: str | None) -> str | None:
    """Trim white space, apply Unicode NFC and upper-case one name."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).upper()


def _name_normalizer():
    """The pandas UDF behind ``normalize_name``.

    The function is built inside this factory so it is shipped to executors
    by value and needs only the standard library and pandas there.
    """

    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda v: ud.normalize("NFC", v.strip()).upper(), na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


_normalize_names = _name_normalizer()


def normalize_name(c: str | Column) -> Column:
    """Trimmed, NFC-normalised, upper-cased name.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF. Apply it to distinct spellings (see
    ``pluvium.operators.cities``), never to every fact row.
    """
    return _normalize_names(_col(c))
