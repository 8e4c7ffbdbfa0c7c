"""Components against a dense decomposition of the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening
from quarry.llm.whitening import bidiagonalise, whiten


def check(got: list, rows: dict, components: int):
    """Every column of the result, worked out from all rows at once."""
    x = np.array(list(rows.values()), dtype=np.int64)
    off = len(x) * x - x.sum(axis=0)
    centred = off / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    keep = np.flatnonzero(values > 1e-12 * values[-1])[::-1][:components]
    white = centred @ vectors[:, keep] / np.sqrt(values[keep])
    found = np.full(white.shape, np.nan)
    at = {number: i for i, number in enumerate(rows)}
    for r in got:
        i, c = at[r["vec_id"]], r["component"] - 1
        found[i, c] = r["whitened"]
        assert r["n"] == len(x) and r["deviation"] == sum(int(v) ** 2 for v in off[i])
        assert r["explained"] == pytest.approx(values[keep[c]] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9
    assert len(got) == found.size and not np.isnan(found).any()
    assert np.abs(found * np.sign((found * white).sum(axis=0)) - white).max() < 1e-8


def test_matches_dense_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(12, 12)) * np.linspace(1, 40, 12)
    x = (rng.normal(size=(500, 12)) @ spread).astype(np.int64) + 1_000_000
    x[:, 5] = 1_000_003
    x[100:300] = x[100]
    rows = {i: v.tolist() for i, v in enumerate(x)}
    df = spark.createDataFrame([*rows.items(), (900, None), (901, [1, None])], "vec_id long, vector array<bigint>").repartition(5)
    check(whiten(df, 12).collect(), rows, 12)
    check(whiten(df, 3).collect(), rows, 3)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (None, [5])], "vec_id long, vector array<bigint>")
    assert [(r["vec_id"], r["component"]) for r in whiten(df).orderBy("vec_id").collect()] == [(None, 1), (1, 1), (2, 1)]
    assert whiten(df.filter("vec_id > 0")).count() == 0 and whiten(df.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[5.0] * 6, [9.0, 9.0, 4.0, 4.0, 0.0, 0.0], [0.0] * 4, np.geomspace(1, 1e-5, 150)])
def test_repeated_and_zero_singular_values(values):
    values = np.array(values)
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    x = values[:, None] * turn.T
    found, vectors = bidiagonalise(lambda c: np.append(x.T @ (x @ c), (x @ c) @ (x @ c)), len(values), 4)
    assert found == pytest.approx(np.sort(values)[::-1][:4], abs=1e-10)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-12
    assert np.linalg.norm(x @ vectors, axis=0) == pytest.approx(found, abs=1e-9)
