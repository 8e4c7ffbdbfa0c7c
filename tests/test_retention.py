"""Churn risk, its reasons, expected months, and patients' triage: laws and plain recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import sampling
from quarry.operators.crossfit import out_of_fold_scores
from quarry.operators.survival import expected_months
from quarry.plans import churn, clinical, retention, triage


def test_retention_plan_keeps_its_laws(spark, sf01):
    customers = churn.subscribers(spark, sf01)
    got = {r["customer_id"]: r for r in retention.retention_plan(spark, sf01).collect()}
    rows = {r["customer_id"]: r for r in customers.filter("churn = 'No'").collect()}
    assert got.keys() == rows.keys()
    for key, r in got.items():
        assert 0 <= r["probability"] <= 1
        assert r["segment"] == ("low" if r["probability"] < 0.3 else "medium" if r["probability"] < 0.7 else "high")
        assert r["contract_offer"] == (rows[key]["contract"] == "Month-to-month" and rows[key]["tenure"] > 24)
    mean = lambda kind: np.mean([r["probability"] for key, r in got.items() if rows[key]["contract"] == kind])
    assert mean("Month-to-month") - mean("Two year") > 0.1


def test_own_answer_leaves_own_score_alone(spark, sf01):
    customers = churn.labelled(churn.subscribers(spark, sf01)).cache()
    someone = customers.orderBy("customer_id").first()
    turned = customers.withColumn("label", F.when(F.col("customer_id") == someone["customer_id"], 1 - F.col("label")).otherwise(F.col("label")))
    before, after = ({r[0]: r[1] for r in retention.churn_risk(rows).collect()} for rows in (customers, turned.repartition(3)))
    assert after[someone["customer_id"]] == pytest.approx(before[someone["customer_id"]], abs=1e-9)
    assert any(abs(after[k] - before[k]) > 1e-7 for k in before)


def test_scores_without_two_classes(spark):
    rows = spark.createDataFrame([(i, 1 if i < 9 else None, [1.0]) for i in range(12)], "k long, label int, features array<double>")
    prepare = lambda train: lambda df, keep: df.select(*keep, "features")
    assert {r[1] for r in out_of_fold_scores(rows, "k", "label", prepare).collect()} == {1.0}
    assert {r[1] for r in out_of_fold_scores(rows.withColumn("label", F.lit(None).cast("int")), "k", "label", prepare).collect()} == {0.0}


def exact_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimum of the summed log loss plus half the squared weights, by Newton's method; the intercept is free."""
    x = np.column_stack([x, np.ones(len(x))])
    free = np.append(np.ones(x.shape[1] - 1), 0)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(free) + 1e-12 * np.eye(len(w)), x.T @ (p - y) + free * w)
    return w


def test_cross_validation_matches_the_exact_model(spark, sf01):
    """The areas of the logistic model, each fold fitted and ranked again in numpy."""
    got = {r["fold"]: r for r in churn.cross_validate(spark, sf01, folds=2).filter("model = 'logistic_regression'").collect()}
    rows = sampling.stratified_folds(churn.labelled(churn.subscribers(spark, sf01)), churn.KEY, "label", 2, churn.SEED).cache()
    for fold in (1, 2):
        train = rows.filter(F.col("fold") != fold)
        arrays = lambda part: tuple(np.array(x, dtype=float) for x in zip(*churn.Preprocessor(train).transform(part, keep=("label",)).collect()))
        (y, x), (truth, held_out) = arrays(train), arrays(rows.filter(F.col("fold") == fold))
        score = held_out @ exact_weights(x, y)[:-1]
        gap = score[truth == 1][:, None] - score[truth == 0][None]
        assert got[fold]["n"] == len(truth) and got[fold]["roc_auc"] == pytest.approx((gap > 0).mean() + (gap == 0).mean() / 2, abs=0.002)


def test_reasons_match_the_exact_model(spark, sf01):
    prepared = churn.churn_features(spark, sf01).collect()
    x = np.array([r["features"] for r in prepared])
    parts = (x - x.mean(axis=0)) * exact_weights(x, np.array([r["label"] for r in prepared]))[:-1]
    columns = [name.split("=")[0] for name in prepared[0]["names"]]
    want = {}
    for r, part in zip(prepared, parts):
        for c, v in zip(columns, part):
            if r["label"] == 0:
                want[r["customer_id"], c] = want.get((r["customer_id"], c), 0.0) + v
    got = {(r["customer_id"], r["column"]): r["contribution"] for r in retention.churn_reasons(spark, sf01).collect()}
    assert got.keys() == want.keys() and len({c for _, c in got}) == 19
    assert max(abs(got[k] - want[k]) for k in want) < 0.01


def test_expected_months_of_a_small_group(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 0), ("a", 3, 0), ("a", 4, 1), ("b", 5, 0)], "contract string, tenure int, gone int")
    got = {(r[0], r[1]): r[2] for r in expected_months(rows, "contract", "tenure", "gone", 12).collect()}
    assert got == {("a", 2): 1.0, ("a", 3): 0.0, ("b", 5): 12.0}


def test_triage(spark, sf01):
    rows = triage.patient_triage(spark, sf01).collect()
    ill = {r[0]: r[1] for r in clinical.threshold_label(spark, sf01).collect()}
    assert sorted(r["patient_id"] for r in rows) == sorted(ill)
    assert all(0 <= r["probability"] <= 1 and r["further_tests"] == (r["probability"] >= 0.3) for r in rows)
    known = [(r["probability"], ill[r["patient_id"]], r["further_tests"]) for r in rows if ill[r["patient_id"]] is not None]
    sick, well = ([p for p, y, _ in known if y == v] for v in (1, 0))
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in sick for b in well])
    share = len(sick) / len(known)
    spared = [y for _, y, tests in known if not tests]
    assert auc > 0.75 and abs(np.mean([p for p, _, _ in known]) - share) < 0.05 and np.mean(spared) < share / 2
