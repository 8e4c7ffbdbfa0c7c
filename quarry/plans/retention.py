"""Jobs for keeping customers: who is likely to leave, why, and what staying is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators.crossfit import out_of_fold_scores
from quarry.operators.metrics import risk_level
from quarry.operators.sampling import class_counts
from quarry.operators.survival import expected_months
from quarry.plans import churn
from quarry.session import materialize

OFFERED_AFTER_MONTHS = 24


def churn_risk(customers: DataFrame) -> DataFrame:
    """customer_id and probability of leaving of every labelled customer, each by a model of others."""
    return out_of_fold_scores(customers, churn.KEY, "label", lambda train: churn.Preprocessor(train).transform)


def retention_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each current customer's risk of leaving, its level, and whether to offer a long-term contract.

    The offer is for customers who have stayed for more than two years without being
    bound, whatever their risk.
    """
    customers = churn.labelled(churn.subscribers(spark, folder))
    current = customers.filter("label = 0").join(churn_risk(customers), churn.KEY)
    offer = (F.col("contract") == "Month-to-month") & (F.col("tenure") > OFFERED_AFTER_MONTHS)
    return current.select(churn.KEY, "probability", risk_level(F.col("probability")).alias("segment"), F.coalesce(offer, F.lit(False)).alias("contract_offer"))


def column_parts(names: list[str], columns: list[str], weights: list[float]) -> dict[str, F.Column]:
    """What each input column adds to a linear model's score, given feature names 'column' or 'column=value'."""
    parts = {}
    for column in columns:
        at = [i for i, name in enumerate(names) if name == column or name.startswith(f"{column}=")]
        parts[column] = sum((F.get("features", F.lit(i)) * F.lit(weights[i]) for i in at), F.lit(0.0))
    return parts


def churn_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How much each column raises or lowers each current customer's log-odds of leaving, against the mean customer."""
    prepared = materialize(churn.churn_features(spark, folder))
    columns = [*churn.NUMERIC, *churn.CATEGORICAL]
    first = prepared.first()
    names = list(first["names"]) if first else []
    if len(class_counts(prepared, "label")) == 2:
        weights = [w for _, w in models.coefficients(models.logistic_regression(prepared), names)]
    else:
        weights = [0.0] * len(names)
    parts = column_parts(names, columns, weights)
    means = prepared.agg(*[F.avg(part).alias(c) for c, part in parts.items()]).first()
    entries = [F.struct(F.lit(c).alias("column"), (part - F.lit(means[c] or 0.0)).alias("contribution")) for c, part in parts.items()]
    return prepared.filter("label = 0").select(churn.KEY, F.explode(F.array(*entries)).alias("e")).select(churn.KEY, "e.*")


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Months each current customer will likely stay over the next year, and what they pay in that time."""
    customers = churn.labelled(churn.subscribers(spark, folder))
    months = expected_months(customers, "contract", "tenure", "label", 12)
    current = customers.filter("label = 0").join(months, ["contract", "tenure"])
    return current.select(churn.KEY, "expected_months", (F.col("expected_months") * F.col("monthly_charges")).alias("expected_revenue"))


# DuckDB SQL stating what customer_lifetime_value returns.
CUSTOMER_LIFETIME_VALUE_SQL = """
WITH s AS (SELECT DISTINCT ON (customer_id) * FROM subscribers WHERE churn IN ('Yes', 'No')),
leaving AS (
  SELECT contract, tenure, 1 - count(*) / (SELECT count(*) FROM s r WHERE r.contract = s.contract AND r.tenure >= s.tenure) AS stay
  FROM s WHERE churn = 'Yes' GROUP BY contract, tenure
),
stages AS (SELECT DISTINCT contract, tenure FROM s WHERE churn = 'No'),
ahead AS (SELECT * FROM stages, (SELECT unnest(generate_series(1, 12)) AS k)),
chance AS (
  SELECT a.contract, a.tenure, a.k, coalesce(product(l.stay), 1) AS p
  FROM ahead a LEFT JOIN leaving l ON l.contract = a.contract AND l.tenure > a.tenure AND l.tenure <= a.tenure + a.k
  GROUP BY ALL
),
months AS (SELECT contract, tenure, sum(p) AS expected_months FROM chance GROUP BY ALL)
SELECT s.customer_id, m.expected_months, m.expected_months * s.monthly_charges AS expected_revenue
FROM s JOIN months m USING (contract, tenure) WHERE s.churn = 'No'
"""
