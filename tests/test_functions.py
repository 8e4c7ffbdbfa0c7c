"""Column functions on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from quarry.functions import clean_text, parse_decimal, parse_wall_clock, post_instant, written_date
from quarry.functions import calendar_year, month_period, weekday_name
from quarry.operators.clean import map_label, threshold_label


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_examples(spark):
    out = one_col(
        spark,
        ["@bob Don't panic! #vax https://t.co/x", "Well-known café 19", None, "\tA  b\n", "x@y_z#w http"],
        clean_text,
    )
    assert out[0] == "dont panic"
    assert out[1] == "wellknown caf"
    assert out[2] is None
    assert out[3] == "a  b"
    assert out[4] == "x http"


def test_parse_decimal_examples(spark):
    out = one_col(spark, [" 1.5 ", "1e3", " ", "1d", "NaN", "inf", "0x1p3", "-.5", "+2.", "?", None, " 3"], parse_decimal)
    assert out == [1.5, 1000.0, None, None, None, None, None, -0.5, 2.0, None, None, 3.0]


def test_parse_wall_clock_examples(spark):
    vals = [
        "2024-01-01 08:00:00", "2024-02-30", "2024-01-01T08:00:00.5", "2024-01-01 25:00:00",
        "31/12/2024 10:00", "", None, " 2025-03-04 ", "2024-01-01T08:00:00.1234567", "2024-01-01 08:00:60",
    ]
    out = one_col(spark, vals, parse_wall_clock)
    assert out[0] == datetime.datetime(2024, 1, 1, 8, 0, 0)
    assert out[1] is None
    assert out[2] == datetime.datetime(2024, 1, 1, 8, 0, 0, 500000)
    assert out[3] is None and out[4] is None and out[5] is None and out[6] is None
    assert out[7] == datetime.datetime(2025, 3, 4)
    assert out[8] is None and out[9] is None
    ts = parse_wall_clock(F.lit("2024-01-01 08:00:00"))
    row = spark.range(1).select(calendar_year(ts), month_period(ts), weekday_name(ts)).first()
    assert tuple(row) == (2024, "2024-01", "Monday")


def test_written_date_keeps_own_offset(spark):
    out = one_col(spark, ["2025-03-01T23:30:00-05:00", "2025-03-01T00:30:00+09:00", "2025-03-01T10:00:00Z"], written_date)
    assert out == [datetime.date(2025, 3, 1)] * 3
    inst = one_col(spark, ["2025-03-01T23:30:00-05:00"], post_instant)
    assert inst[0].replace(tzinfo=None) == datetime.datetime(2025, 3, 2, 4, 30)


def test_written_date_fails_on_bad_text(spark):
    import pytest

    df = spark.createDataFrame([("not a date",)], "v string")
    with pytest.raises(Exception):
        df.select(written_date(F.col("v"))).collect()


def test_labels(spark):
    assert one_col(spark, ["Yes", "No", "yes", " Yes", None], map_label) == [1, 0, None, None, None]
    assert one_col(spark, [0.0, -0.0, 1.0, 4.0, None], threshold_label, "double") == [0, 0, 1, 1, None]


def test_instants_with_short_offsets_and_long_fractions(spark):
    texts = ["2025-03-01T10:00:00+0500", "2025-03-01T10:00:00.1234567-03:30", "2025-03-01T10:00Z", "2025-03-01T10:00:00.123456789+0000", "2025-03-01T10:00:00+05"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(post_instant(F.col("t"))).alias("m")).collect()
    start = 1740823200000000
    assert [r["m"] for r in rows] == [start - 5 * 3600 * 10**6, start + 12600 * 10**6 + 123456, start, start + 123456, None]


def test_numbers_padded_with_any_white_space(spark):
    pads = [c for c in map(chr, range(0x3001)) if c.isspace()]
    df = spark.createDataFrame([(f"1.5{c}",) for c in pads] + [(f"{c}1.5{c}",) for c in pads], "t string")
    assert {r["v"] for r in df.select(parse_decimal(F.col("t")).alias("v")).collect()} == {1.5}
