"""Query results against plain pandas and numpy recomputation on the stored tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from quarry.operators import metrics
from quarry.plans import churn, clinical, fraud

NUMBERS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
BALANCES = ["step", "amount", "oldbalance_org", "newbalance_orig", "oldbalance_dest", "newbalance_dest"]


def scaled(values: pd.Series) -> np.ndarray:
    return ((values - values.mean()) / (values.std(ddof=0) or 1.0)).fillna(0).to_numpy(dtype=float)


def as_matrix(rows: pd.DataFrame, key: str) -> np.ndarray:
    return np.stack(rows.sort_values(key)["features"].to_numpy()).astype(float)


def test_column_roles(spark, sf001):
    rows = {r["column"]: (r["role"], r["position"]) for r in churn.column_roles(spark, sf001).collect()}
    table = [c for c in pd.read_parquet(os.path.join(sf001, "subscribers.parquet")).columns if c not in ("customer_id", "churn")]
    assert rows == {c: ("numeric" if c in NUMBERS else "categorical", i) for i, c in enumerate(table, 1)}


def test_churn_features(spark, sf001):
    table = pd.read_parquet(os.path.join(sf001, "subscribers.parquet")).drop_duplicates("customer_id")
    table["total_charges"] = pd.to_numeric(table["total_charges"].str.strip(), errors="coerce")
    table["total_charges"] = table["total_charges"].fillna(table["total_charges"].median())
    table = table[table["churn"].isin(["Yes", "No"])].sort_values("customer_id")
    columns, names = [scaled(table[c]) for c in NUMBERS], list(NUMBERS)
    for c in [c for c in table.columns if c not in (*NUMBERS, "customer_id", "churn")]:
        for value in [None] * bool(table[c].isna().any()) + sorted(table[c].dropna().unique()):
            columns.append((table[c].isna() if value is None else table[c] == value).to_numpy(dtype=float))
            names.append(f"{c}={'null' if value is None else value}")
    got = churn.churn_features(spark, sf001).toPandas()
    assert list(got["names"].iloc[0]) == names
    np.testing.assert_allclose(as_matrix(got, "customer_id"), np.stack(columns, axis=1), atol=1e-9)
    assert got.sort_values("customer_id")["label"].tolist() == (table["churn"] == "Yes").astype(int).tolist()


def test_fraud_features(spark, sf001):
    table = pd.read_parquet(os.path.join(sf001, "transactions.parquet")).drop_duplicates("txn_id").sort_values("txn_id")
    got = fraud.assemble_features(spark, sf001).toPandas()
    names = list(got["names"].iloc[0])
    types = [n.removeprefix("type=") for n in names if n.startswith("type=")]
    assert types == sorted(types) and names == [f"type={t}" for t in types] + BALANCES
    want = [(table["type"] == t).to_numpy(dtype=float) for t in types] + [scaled(table[c].astype(float)) for c in BALANCES]
    np.testing.assert_allclose(as_matrix(got, "txn_id"), np.stack(want, axis=1), atol=1e-9)


def test_chosen_neighbour_count(spark, sf001):
    rows = {r["k"]: r for r in clinical.knn_select_k(spark, sf001).collect()}
    assert sorted(rows) == list(range(1, 22, 2))
    best = max(r["accuracy"] for r in rows.values())
    assert [k for k, r in rows.items() if r["chosen"]] == [min(k for k, r in rows.items() if r["accuracy"] == best)]
    folds = clinical.sampling.stratified_folds(
        clinical.complete_patients(spark, sf001), clinical.KEY, clinical.LABEL, 5, clinical.SEED
    ).toPandas().sort_values(clinical.KEY)
    right = {k: [] for k in rows}
    for fold in range(1, 6):
        train, test = folds[folds["fold"] != fold], folds[folds["fold"] == fold]
        a, b = (part[clinical.FEATURES].to_numpy(dtype=float) for part in (train, test))
        mean, deviation = a.mean(axis=0), a.std(axis=0)
        deviation[deviation == 0] = 1
        a, b = (a - mean) / deviation, (b - mean) / deviation
        near = np.argsort(((b[:, None] - a[None]) ** 2).sum(axis=2), axis=1, kind="stable")
        votes = train[clinical.LABEL].to_numpy()[near]
        for k in rows:
            right[k].append(((votes[:, :k].mean(axis=1) > 0.5) == (test[clinical.LABEL] == 1)).mean())
    for k, r in rows.items():
        assert r["accuracy"] == pytest.approx(np.mean(right[k]))


def test_model_tables_on_worked_rows(spark):
    rows = [("m", 1, 0.9, 1), ("m", 0, 0.8, 1), ("m", 1, 0.4, 0), ("m", 0, 0.1, 0), ("m", 0, 0.1, 0), ("n", 0, 0.2, 0)]
    scored = spark.createDataFrame(rows, "model string, label int, score double, prediction int")
    found = {r["model"]: r for r in metrics.sensitivity_specificity(scored, ["model"]).collect()}
    assert (found["m"]["tp"], found["m"]["fp"], found["m"]["fn"], found["m"]["tn"]) == (1, 1, 1, 2)
    assert found["m"]["sensitivity"] == 0.5 and found["m"]["specificity"] == pytest.approx(2 / 3)
    assert found["n"]["sensitivity"] is None and found["n"]["specificity"] == 1
    line = metrics.model_summary(scored.filter("model = 'm'")).first()
    assert line["roc_auc"] == pytest.approx(5 / 6) and line["average_precision"] == pytest.approx(0.5 + 0.5 * 2 / 3)
    assert line["precision"] == 0.5 and line["recall"] == 0.5


def test_approximate_quantiles_are_close(spark, sf01):
    amounts = pd.read_parquet(os.path.join(sf01, "transactions.parquet")).drop_duplicates("txn_id")["amount"].astype(float)
    row = fraud.approx_summary_quantiles(spark, sf01).filter("column = 'amount'").first().asDict()
    assert row["count"] == amounts.count() and row["min"] == amounts.min() and row["max"] == amounts.max()
    for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert (amounts <= row[name]).mean() == pytest.approx(share, abs=0.02)
