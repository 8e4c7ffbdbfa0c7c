"""Quantiles and correlations against numpy, with columns cut into many ranges."""

from __future__ import annotations

import numpy as np

from quarry.operators import ordering, stats


def test_quantiles_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BUCKET_ROWS", 7)
    values = [float(i * 37 % 101) for i in range(150)] + [5.0] * 200
    df = spark.createDataFrame([(v, None if i % 3 else -v) for i, v in enumerate(values)], "a double, b double")
    got = {r["column"]: (r["low"], r["mid"]) for r in stats.exact_quantiles(df, ["a", "b"], {"low": 0.1, "mid": 0.5}).collect()}
    assert np.allclose(got["a"], np.quantile(values, [0.1, 0.5]))
    assert np.allclose(got["b"], np.quantile([-v for v in values[::3]], [0.1, 0.5]))


def test_correlations_use_rows_with_both_values(spark):
    rows = [(1.0, 2.0, None, 7.1), (2.0, None, None, 7.1), (3.0, 1.0, None, 7.1), (4.0, 7.0, None, 7.1), (float("nan"), 9.0, None, 7.1)]
    df = spark.createDataFrame(rows, "a double, b double, empty double, flat double")
    got = {(r["a"], r["b"]): r["r"] for r in stats.correlation_matrix(df, df.columns).collect()}
    assert len(got) == 16 and got["a", "a"] == 1.0
    assert abs(got["a", "b"] - np.corrcoef([1, 3, 4], [2, 1, 7])[0, 1]) < 1e-12 and got["a", "b"] == got["b", "a"]
    assert all(r is None for (a, b), r in got.items() if {a, b} & {"empty", "flat"})
