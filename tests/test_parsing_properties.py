"""Strict parsers against plain Python rules on generated text."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import parse_decimal, parse_wall_clock

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(text):
    if text is None:
        return None
    core = text.strip()
    return float(core) if NUMBER.fullmatch(core) else None


LAYOUT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?")


def python_wall_clock(text):
    if text is None:
        return None
    m = LAYOUT.fullmatch(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime.datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0"))
        )
    except ValueError:
        return None


number_text = st.text(alphabet="0123456789+-.eE dxNa\t ", max_size=8)
stamp_text = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}" + ("" if sep is None else f"{sep}{h:02d}:{mi:02d}:{s:02d}{frac}") + pad,
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from([None, "T", " ", "/"]),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
    st.sampled_from(["", " ", "\t", "　"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(number_text, min_size=300, max_size=300), st.lists(stamp_text, min_size=300, max_size=300))
def test_parsers_match_python(spark, numbers, stamps):
    df = spark.createDataFrame([(a, b) for a, b in zip(numbers, stamps)], "n string, t string")
    rows = df.select("n", "t", parse_decimal(F.col("n")).alias("pn"), parse_wall_clock(F.col("t")).alias("pt")).collect()
    for r in rows:
        assert r["pn"] == python_decimal(r["n"]), r["n"]
        assert r["pt"] == python_wall_clock(r["t"]), r["t"]
