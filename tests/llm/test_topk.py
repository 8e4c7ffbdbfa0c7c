"""Top products against multiplying everything out."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import topk


def plain(rows, k, every):
    ints = {i: [math.floor(64 * float(x)) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in ints if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], ints[c])), c) for c in ints if c != q)
        out += [(q, n + 1, c, -s) for n, (s, c) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("bucket", [4096, 50])
def test_matches_full_products(spark, monkeypatch, bucket):
    monkeypatch.setattr(topk, "BUCKET_ROWS", bucket)
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 5])).tolist()) for i in range(300)]
    rows += [(i, [3.0, 3.0, 3.0, 0.0, 0.0, 0.0]) for i in range(300, 340)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")]), (None, [9.0] * 6), (410, []), (420, [2.0]), (430, [0.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    vectors = df.select("vec_id", topk.scaled(F.col("embedding")).alias("vector"))
    got = topk.top_products(vectors.filter("vec_id % 10 = 0"), vectors, 7).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 7, 10)


def test_few_rows_and_huge_components(spark):
    df = spark.createDataFrame([(0, [1 << 40, -1]), (1, [1 << 20, 5])], "vec_id long, vector array<bigint>")
    assert [tuple(r) for r in topk.top_products(df.filter("vec_id = 0"), df, 5).collect()] == [(0, 1, 1, (1 << 60) - 5)]
    assert topk.top_products(df.limit(0), df.limit(0), 5).count() == 0


def test_coordinate_pruning_loses_nothing():
    rng = np.random.default_rng(3)
    rows = rng.integers(-60, 60, (2000, 5))
    queries = rng.integers(-60, 60, (40, 5))
    ids, asked = np.arange(2000), np.arange(5000, 5040)
    scores = queries @ rows.T
    floors = np.sort(scores, axis=1)[:, -10]
    found = topk.search_bucket(asked, queries, floors, ids, rows, 10)
    assert sorted(tuple(x[2]) for x in found) == sorted(tuple(np.sort(s)[::-1][:10]) for s in scores)
