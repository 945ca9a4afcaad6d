from pyspark.sql import functions as F

from pluvium.functions import parsing
from pluvium.functions.parsing import normalize_name, normalize_name_literal, parse_decimal, parse_iso_time


def test_parse_decimal_cases(spark):
    texts = ["1.5", "x", "1,5", None, "NaN", " 0.4 ", "1e-1", "nan", "", "2.3.1", "-0.2", "-999", "9999", "0.20"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    expected = [1.5, None, None, None, "nan", 0.4, 0.1, "nan", None, None, -0.2, -999.0, 9999.0, 0.2]
    for g, e in zip(got, expected):
        if e == "nan":
            assert g != g
        else:
            assert g == e
    dropped = [r[0] for r in df.select(parse_decimal("t", nan_as_null=True)).collect()]
    assert dropped[4] is None and dropped[7] is None


def test_parse_iso_time(spark):
    df = spark.createDataFrame(
        [("2024-03-05T14:20:00.000",), ("2024-03-05T14:29:59.000",), ("bad",), (None,), ("2024-03-05",)], "t string"
    )
    got = [r[0] for r in df.select(parse_iso_time("t")).collect()]
    assert str(got[0]) == "2024-03-05 14:20:00"
    assert str(got[1]) == "2024-03-05 14:29:59"
    assert got[2] is None and got[3] is None and got[4] is None


def test_quick_checks_agree_with_the_patterns(spark):
    # Made-up texts that a cast accepts, or that look like plain values at both ends.
    numbers = ["0x1p3", "0X1P3", "1d", "1f", "5.e3", ".5", "5.", "1e5", "-75.1", "+5.0", "-.5", "1-2", "12"]
    df = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [None] * 7 + [1e5, -75.1, 5.0, None, None, 12.0]
    times = ["12024-3-05T14:20:00.000", "2024-03-05T14:20:0Z.000", "2024-03-05T14:20+01.000", "2024-3-005T14:20:00.000", "2024-03-05 14:20:00.000"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [str(r[0]) for r in df.select(parse_iso_time("t")).collect()] == ["None"] * 4 + ["2024-03-05 14:20:00"]


def test_usual_values_are_read_without_a_pattern(spark):
    df = spark.createDataFrame([("2024-03-05T14:20:00.000", "0.4", "-75.1")], "t string, v string, x string")
    quick = df.select(parsing._is_full_time(F.col("t")), parsing._is_plain(F.col("v")), parsing._is_plain(F.col("x")))
    assert tuple(quick.first()) == (True, True, True)


def test_times_with_a_zone_are_no_local_times(spark):
    zoned = ["2024-03-05T14:20:00 GMT0", "2024-03-05T14:20:00Z", "2024-03-05T14:20:00-05", "2024-03-05T14:20:00 UTC+1", "2024-03-05T14:20 "]
    df = spark.createDataFrame([(t,) for t in zoned], "t string")
    assert [r[0] for r in df.select(parse_iso_time("t")).collect()] == [None] * 5


def test_normalize_name_case_space_and_accent_form(spark):
    # Made-up spellings of one city: precomposed, decomposed, lower case with a trailing space.
    names = ["cúcuta", "CÚCUTA", "CÚCUTA ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got == ["CÚCUTA", "CÚCUTA", "CÚCUTA", None]
    assert normalize_name_literal(" cúcuta") == "CÚCUTA"


def test_times_with_a_zone_are_no_times(spark):
    from pluvium.functions.parsing import parse_iso_time

    good = "2024-03-05T14:20:00.000"
    rows = [(good,), (good + "Z",), (good + "+05:00",), (good + "-05:00",), (good + " UTC",)]
    got = spark.createDataFrame(rows, "t string").select(parse_iso_time("t").alias("t")).collect()
    assert [r["t"] is not None for r in got] == [True, False, False, False, False]


def test_any_white_space_is_blank(spark):
    from pluvium.functions.parsing import is_blank, parse_decimal

    rows = [(None,), ("",), (" \t",), ("\u00a0",), ("\u00a00.4\t",)]
    got = spark.createDataFrame(rows, "v string").select(is_blank("v").alias("b"), parse_decimal("v").alias("v")).collect()
    assert [(r["b"], r["v"]) for r in got] == [(True, None)] * 4 + [(False, 0.4)]
