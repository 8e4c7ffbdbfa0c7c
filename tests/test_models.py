"""Models on planted signal, fitted state isolation, and plan shape checks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import features, forest, metrics, models, text
from quarry.plans import clinical, fraud, posts, requests


def planted(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        signal = rng.gauss(0, 1)
        noise = [rng.gauss(0, 1) for _ in range(3)]
        label = int(signal + 0.3 * rng.gauss(0, 1) > 0)
        rows.append((i, [signal] + noise, label))
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def test_models_find_planted_signal(spark):
    df = planted(spark).cache()
    train, test = df.filter(F.col("id") % 4 != 0), df.filter(F.col("id") % 4 == 0)
    lr = models.logistic_regression(train, max_iter=100)
    rf = models.random_forest(train, num_trees=20, max_depth=5)
    for model in (lr, rf):
        scored = models.score_rows(model, test, ["label"]).withColumnRenamed("probability", "score")
        assert metrics.roc_auc(scored).first()["auc"] > 0.9
    ranks = sorted(models.importances(rf, ["signal", "a", "b", "c"]), key=lambda t: -t[1])
    assert ranks[0][0] == "signal" and sum(w for _, w in ranks) == pytest.approx(1.0)
    assert abs(models.coefficients(lr, ["signal", "a", "b", "c"])[0][1]) > 1.0
    tree = models.decision_tree(train, max_depth=3)
    assert models.count_leaves(tree) <= 8


def test_smote_does_not_depend_on_partitioning(spark):
    rows = [(i, [float(i % 7), float(i % 5)], int(i % 9 == 0)) for i in range(90)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label int")
    a = sorted(tuple(r["features"]) for r in features.smote(df, "id", "label").filter("synthetic").collect())
    b = sorted(tuple(r["features"]) for r in features.smote(df.repartition(5), "id", "label").filter("synthetic").collect())
    assert a == b and len(a) == 80 - 10


def test_test_rows_do_not_change_fitted_features(spark):
    base = [(i, "PAYMENT" if i % 2 else "TRANSFER", float(i), i % 3, 0) for i in range(40)]
    cols = "txn_id long, type string, amount double, step int, is_fraud int"
    train = spark.createDataFrame(base, cols)
    extra = spark.createDataFrame([(100, "CASH_IN", 1e9, 700, 1)], cols)
    df = train.withColumn("oldbalance_org", F.lit(1.0)).withColumn("newbalance_orig", F.lit(0.0)).withColumn(
        "oldbalance_dest", F.lit(0.0)).withColumn("newbalance_dest", F.lit(2.0))
    ex = extra.withColumn("oldbalance_org", F.lit(5.0)).withColumn("newbalance_orig", F.lit(5.0)).withColumn(
        "oldbalance_dest", F.lit(5.0)).withColumn("newbalance_dest", F.lit(5.0))
    _, names_a, scaler_a, _ = fraud.build_features(df, df.unionByName(ex))
    _, names_b, scaler_b, _ = fraud.build_features(df, df)
    assert names_a == names_b and scaler_a.means == scaler_b.means and scaler_a.sds == scaler_b.sds
    assert "type=CASH_IN" not in names_a


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_row_python_udf_or_cross_join(spark, sf01):
    for q in (requests.monthly_volume, requests.type_monthly_trend, posts.sentiment_score, posts.word_frequencies, posts.dedupe_posts):
        plan = _plan(q(spark, sf01))
        assert "BatchEvalPython" not in plan, q.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, q.__name__


def test_scan_prunes_columns(spark, sf01):
    plan = _plan(requests.geo_centroid(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ward" not in scan and "division" not in scan and "latitude" in scan


def test_forest_does_not_depend_on_layout(spark):
    df = planted(spark)
    test = df.filter("id % 5 = 0")
    found = []
    for laid_out in (df.repartition(3, "id"), df.orderBy(F.rand(1)).repartition(8)):
        forest = models.random_forest(laid_out, num_trees=10, max_depth=5)
        found.append(sorted((r["id"], r["probability"]) for r in models.score_rows(forest, test, ["id"]).collect()))
    assert found[0] == found[1]


def test_request_report_of_no_rows(spark, sf001):
    none = spark.read.parquet(f"{sf001}/service_requests.parquet").limit(0)
    assert requests.combine_report(requests.service_request_report_tables(none)).count() == 0


def test_planted_collocation_is_promoted(spark):
    # Made-up posts for the test: one pair always stands together.
    rows = [(f"vaccine passport word{i % 7} talk{i % 5}",) for i in range(60)] + [(f"other words{i % 9} here",) for i in range(60)]
    found = {r["term"]: r["count"] for r in text.collocations(
        spark.createDataFrame(rows, "clean_text string"), spark.createDataFrame([("the",)], "word string")).collect()}
    assert found["vaccine passport"] == 60 and "vaccine" not in found and "passport" not in found


def test_training_rows_stay_in_few_partitions(spark, monkeypatch):
    # Each partition sends counts of all nodes, so their number must not follow the rows.
    monkeypatch.setattr(models, "WORK_PER_PARTITION", 100)
    assert models._vectors(planted(spark), "features", "label", trees=20, depth=10).rdd.getNumPartitions() == models.FEW_PARTITIONS


def test_deep_forest_is_the_same_held_whole_or_distributed(spark, monkeypatch):
    df = planted(spark, 600).cache()
    train, test = df.filter("id % 4 != 0"), df.filter("id % 4 = 0")
    monkeypatch.setattr(forest, "BRANCH_ROWS", 60)
    scores = []
    for most in (10**6, 0):
        monkeypatch.setattr(forest, "DRIVER_NODES", most)
        model = models.random_forest(train, num_trees=20, max_depth=None)
        assert (model.branches is None) == (most > 0)
        assert model.importances.argmax() == 0 and sum(model.importances) == pytest.approx(1.0)
        scored = models.score_rows(model, test, ["id", "label"]).withColumnRenamed("probability", "score").cache()
        assert metrics.roc_auc(scored).first()["auc"] > 0.9
        scores.append({r["id"]: round(r["score"], 9) for r in scored.collect()})
    assert len(scores[0]) == 150 and scores[0] == scores[1]


def test_depth_limit_holds_by_level_and_in_branches(spark, monkeypatch):
    df = planted(spark, 600).cache()
    for rows_per_branch in (10**6, 100, 0):
        monkeypatch.setattr(forest, "BRANCH_ROWS", rows_per_branch)
        model = models.random_forest(df, num_trees=5, max_depth=5)
        below = list(range(5))
        for _ in range(5):
            inner = [n for n in below if model.nodes.cut[n] != forest.LEAF_CUT]
            below = [int(model.nodes.child[n]) + side for n in inner for side in (0, 1)]
        assert below and all(model.nodes.cut[n] == forest.LEAF_CUT for n in below)
        scored = models.score_rows(model, df, ["label"]).withColumnRenamed("probability", "score")
        assert metrics.roc_auc(scored).first()["auc"] > 0.9


def test_forest_without_depth_limit_learns_its_own_rows(spark):
    # Equal values with different labels cannot be told apart; all others can.
    rows = spark.createDataFrame([(i, [float(i % 40), float(i % 3)], int(i % 40 % 2)) for i in range(400)], "id long, features array<double>, label int")
    model = models.random_forest(rows, num_trees=30, max_depth=None, max_bins=64)
    assert models.score_rows(model, rows, ["label"]).filter("prediction != label").count() == 0


def test_clinical_importances(spark, sf01):
    rows = clinical.feature_importance(spark, sf01).collect()
    assert sorted(r["feature"] for r in rows) == sorted(clinical.FEATURES) and sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r["importance"], r["feature"]))] == list(range(1, 14))
