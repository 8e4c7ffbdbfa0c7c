"""Heart-disease risk before the costly scans, to choose who needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clean
from quarry.operators.crossfit import out_of_fold_scores
from quarry.operators.features import fit_one_hot, fit_scaler
from quarry.plans import clinical

# What is known before fluoroscopy (ca) and the thallium scan (thal).
MEASURES = ["age", "trestbps", "chol", "thalach", "oldpeak"]
CODES = ["sex", "cp", "fbs", "restecg", "exang", "slope"]
TEST_FROM = 0.3


def prepare(train: DataFrame):
    """Standardised measures with a flag for each missing one, then an indicator per code, null included."""
    scaler = fit_scaler(train, MEASURES)
    text = lambda df: df.withColumns({c: F.col(c).cast("string") for c in CODES})
    encoder = fit_one_hot(text(train), CODES, keep_null=True)
    measures = [scaler.column(c, null_as_zero=True) for c in MEASURES] + [F.col(c).isNull().cast("double") for c in MEASURES]
    vector = F.concat(F.array(*measures), *[encoder.vector(c) for c in CODES])
    return lambda rows, keep: text(rows).select(*keep, vector.alias("features"))


def patient_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's risk of heart disease by a model of other patients, and whether to test further."""
    rows = clinical.parsed_patients(spark, folder).withColumn("ill", clean.threshold_label(F.col("num"))).select(clinical.KEY, *MEASURES, *CODES, "ill")
    risk = out_of_fold_scores(rows, clinical.KEY, "ill", prepare)
    return risk.select(clinical.KEY, "probability", (F.col("probability") >= TEST_FROM).alias("further_tests"))
