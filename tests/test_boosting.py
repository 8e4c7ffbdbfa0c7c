"""Boosted trees: steps worked out by hand, planted signal, and the number of jobs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import metrics, models


def noisy(spark, n=3000):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        values = [rng.gauss(0, 1) for _ in range(4)]
        rows.append((i, values, int(values[0] * values[1] + 0.2 * rng.gauss(0, 1) > 0)))
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def test_a_leaf_moves_the_margin_by_its_gradient_over_its_weight(spark):
    rows = spark.createDataFrame([([float(i >= 10)], int(i >= 10)) for i in range(40)], "features array<double>, label int")
    model = models.boosted_trees(rows, rounds=1, max_depth=2, row_share=1.0, column_share=1.0)
    scored = {r["label"]: r["probability"] for r in models.score_rows(model, rows, ["label"]).distinct().collect()}
    # Every row starts at one half, so ten rows have a gradient of 5 and a weight of 2.5; one is added to the weight.
    steps = {0: -0.1 * 5 / 3.5, 1: 0.1 * 15 / 8.5}
    assert scored == pytest.approx({label: 1 / (1 + math.exp(-step)) for label, step in steps.items()})


def test_boosted_trees_find_a_product_in_any_row_order(spark):
    df = noisy(spark)
    train, test = df.filter("id % 4 != 0"), df.filter("id % 4 = 0")
    parts = []
    for rows in (train, train.repartition(7).orderBy(F.desc("id"))):
        model = models.boosted_trees(rows, rounds=25, max_depth=4)
        parts.append(sorted(map(tuple, models.score_rows(model, test, ["id", "label"]).collect())))
        weights = dict(models.importances(model, "abcd"))
    assert parts[0] == parts[1]
    scored = spark.createDataFrame(parts[0], "id long, label int, score double, prediction int")
    assert metrics.roc_auc(scored).first()["auc"] > 0.9
    assert sum(weights.values()) == pytest.approx(1.0) and min(weights["a"], weights["b"]) > 4 * max(weights["c"], weights["d"])


def test_a_level_takes_one_job(spark):
    df, context = noisy(spark, 600).cache(), spark.sparkContext
    df.count()
    jobs = []
    for rounds in (5, 15):
        context.setJobGroup(f"boosting-{rounds}", "")
        models.boosted_trees(df, rounds=rounds, max_depth=3)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"boosting-{rounds}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] <= 10 * 3
