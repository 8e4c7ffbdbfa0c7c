"""Forecast laws, and keys for records without one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators.clean import with_record_key
from quarry.operators.forecast import monthly_forecast
from quarry.plans import requests
from tests.conftest import data_root


def test_forecast_beats_the_mean_month(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = requests.request_forecast(spark, folder).collect()
    assert len({(r["category"], r["month"]) for r in rows}) == len(rows) == 24 * len({r["category"] for r in rows})
    assert all(r["forecast"] >= 0 and (r["actual"] is None) == (r["month"] >= "2026") for r in rows)
    test = [r for r in rows if r["actual"] is not None]
    # Months of the year before, as the forecast's level: its forecasts add up to that year's total.
    level = {c: sum(r["forecast"] for r in test if r["category"] == c) / 12 for c in {r["category"] for r in test}}
    missed = sum(abs(r["forecast"] - r["actual"]) for r in test)
    assert missed < sum(abs(level[r["category"]] - r["actual"]) for r in test)


def test_forecast_uses_only_earlier_years(spark):
    schema = "category string, year int, month int, count long"
    counts = spark.createDataFrame([("a", 2024, 1, 30), ("a", 2024, 2, 10), ("a", 2025, 5, 900), ("b", 2025, 1, 7)], schema)
    got = {(r["category"], r["month"]): r["forecast"] for r in monthly_forecast(counts, 2025, prior=0.5).collect()}
    assert len(got) == 24 and abs(got["a", 1] - 30) < 1e-9 and abs(got["a", 2] - 10) < 1e-9
    assert all(v == 0 for (c, m), v in got.items() if c == "b" or m > 2)


def test_record_keys_do_not_depend_on_order(spark):
    rows = [(1.0, None), (1.0, None), (2.0, 3.0), (None, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    keys = sorted(r["id"] for r in with_record_key(df, "id").collect())
    again = with_record_key(df.repartition(3).orderBy(F.desc("a")), "id")
    assert len(set(keys)) == 4 and sorted(r["id"] for r in again.collect()) == keys
