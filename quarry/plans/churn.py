"""Subscriber churn jobs: prepare features and compare three classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_decimal
from quarry.operators import clean, metrics, models, sampling
from quarry.operators.common import literal_array
from quarry.operators.features import assemble, fit_one_hot, fit_scaler
from quarry.operators.stats import exact_median
from quarry.session import materialize, run_folder
from quarry.sources import sinks
from quarry.sources.tables import distinct_by, read_table

KEY = "customer_id"
NUMERIC = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
CATEGORICAL = [
    "gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
    "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
    "streaming_movies", "contract", "paperless_billing", "payment_method",
]
SEED = 42
TEST_SHARE = 0.25
MODELS = ("logistic_regression", "decision_tree", "random_forest")
TENURE_BANDS = [(0, 12, "0-12"), (13, 24, "13-24"), (25, 48, "25-48"), (49, 72, "49-72")]


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_by(read_table(spark, folder, "subscribers"), KEY)


def parsed(rows: DataFrame) -> DataFrame:
    """total_charges parsed as a decimal (blanks and junk become null)."""
    return rows.withColumn("total_charges", parse_decimal(F.col("total_charges")))


def labelled(rows: DataFrame) -> DataFrame:
    """Rows whose churn answer is exactly Yes or No, with label 1 or 0."""
    return parsed(rows).withColumn("label", clean.map_label(F.col("churn"))).filter(F.col("label").isNotNull())


def map_label(spark: SparkSession, folder: str) -> DataFrame:
    """1 for Yes, 0 for No, null otherwise."""
    return subscribers(spark, folder).select(KEY, clean.map_label(F.col("churn")).alias("label"))


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric or categorical role of each churn feature column, from the schema."""
    schema = parsed(subscribers(spark, folder)).schema
    roles = clean.column_roles(schema, exclude=[KEY, "churn"])
    return spark.createDataFrame(roles, "column string, role string, position int")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """total_charges with nulls filled by the exact median of the parsed values."""
    rows = parsed(subscribers(spark, folder))
    out, _ = clean.impute_median(rows, "total_charges")
    return out.select(KEY, "total_charges", "imputed")


class Preprocessor:
    """Median fill, scaling and one-hot encoding, fitted on one set of rows."""

    def __init__(self, fit_rows: DataFrame):
        self.median = exact_median(fit_rows, "total_charges")
        filled = fit_rows.withColumn("total_charges", F.coalesce(F.col("total_charges"), F.lit(self.median)))
        self.scaler = fit_scaler(filled, NUMERIC)
        self.encoder = fit_one_hot(fit_rows, CATEGORICAL, keep_null=True)
        self.vector, self.names = assemble(self.encoder, self.scaler, encoded_first=False, null_as_zero=True)

    def transform(self, rows: DataFrame, keep=(KEY, "label")) -> DataFrame:
        filled = rows.withColumn("total_charges", F.coalesce(F.col("total_charges"), F.lit(self.median).cast("double")))
        return filled.select(*keep, self.vector.alias("features"))


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model input of every labelled customer, preprocessing fitted on all of them."""
    rows = labelled(subscribers(spark, folder)).cache()
    median = exact_median(parsed(subscribers(spark, folder)), "total_charges")
    filled = rows.withColumn("total_charges", F.coalesce(F.col("total_charges"), F.lit(median).cast("double")))
    scaler = fit_scaler(filled, NUMERIC)
    encoder = fit_one_hot(filled, CATEGORICAL, keep_null=True)
    vec, names = assemble(encoder, scaler, encoded_first=False, null_as_zero=True)
    return filled.select(KEY, vec.alias("features"), literal_array(names).alias("names"), F.col("label").cast("int"))


def split_customers(rows: DataFrame) -> DataFrame:
    return sampling.stratified_split(rows, KEY, "label", TEST_SHARE, SEED)


def _fit(name: str, train: DataFrame):
    if name == "logistic_regression":
        return models.logistic_regression(train, "features", "label", C=1.0, max_iter=1000)
    if name == "decision_tree":
        return models.decision_tree(train, "features", "label", max_depth=6, seed=SEED)
    if name == "random_forest":
        return models.random_forest(train, "features", "label", num_trees=200, max_depth=10, seed=SEED)
    raise ValueError(name)


def fit_models(
    rows: DataFrame, names=MODELS, train_part: str = "train", test_part: str = "test", part: str = "part", reference_order: bool = False
):
    """Fit preprocessing on the training part, then each model on the same prepared rows.

    The prepared features are cached once and shared by every model. With
    reference_order the median, scaling and categories are fitted on all
    rows before the split (a common shortcut, kept for comparison).
    Returns (scored test rows with a model column, fitted models, preprocessor).
    """
    train_rows = rows if reference_order else rows.filter(F.col(part) == train_part)
    prep = Preprocessor(train_rows)
    prepared = prep.transform(rows, keep=(KEY, "label", part)).cache()
    train = prepared.filter(F.col(part) == train_part)
    test = prepared.filter(F.col(part) == test_part)
    fitted, scored = {}, []
    for name in names:
        model = _fit(name, train)
        fitted[name] = model
        s = models.score_rows(model, test, [KEY, "label"])
        scored.append(s.select(F.lit(name).alias("model"), KEY, F.col("label").cast("int"), "probability", "prediction"))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return materialize(out), fitted, prep


def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split_customers(labelled(subscribers(spark, folder))).cache()


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic churn model, scored on the held-out customers."""
    scored, _, _ = fit_models(_split_rows(spark, folder), ["logistic_regression"])
    return scored.select(KEY, "probability", "prediction")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-6 Gini tree, scored on the held-out customers."""
    scored, _, _ = fit_models(_split_rows(spark, folder), ["decision_tree"])
    return scored.select(KEY, "probability", "prediction")


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled customer scored by the logistic model trained on the training part."""
    rows = _split_rows(spark, folder)
    _, fitted, prep = fit_models(rows, ["logistic_regression"])
    prepared = prep.transform(rows)
    return models.score_rows(fitted["logistic_regression"], prepared, [KEY])


def fit_churn_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test-customer scores of all three models trained on one split."""
    scored, _, _ = fit_models(_split_rows(spark, folder))
    return scored


def cross_validate(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Five-fold stratified cross-validation: rows scored and AUC per (model, fold)."""
    rows = sampling.stratified_folds(labelled(subscribers(spark, folder)), KEY, "label", folds, SEED).cache()
    results = []
    for f in range(1, folds + 1):
        part = rows.withColumn("part", F.when(F.col("fold") == f, "test").otherwise("train"))
        scored, _, _ = fit_models(part)
        auc = metrics.roc_auc(scored.withColumnRenamed("probability", "score"), ["model"])
        n = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
        results.append(n.join(auc, "model").select("model", F.lit(f).alias("fold"), "n", F.col("auc").alias("roc_auc")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per value of each demographic, contract, payment and tenure-band dimension.

    One grouping-sets aggregate computes every dimension in a single pass.
    """
    rows = labelled(subscribers(spark, folder))
    band = F.lit("73+")
    for lo, hi, name in reversed(TENURE_BANDS):
        band = F.when((F.col("tenure") >= lo) & (F.col("tenure") <= hi), F.lit(name)).otherwise(band)
    band = F.when(F.col("tenure").isNull(), F.lit(None).cast("string")).otherwise(band)
    dims = ["gender", "senior_citizen", "partner", "dependents", "contract", "payment_method", "tenure_band"]
    prepared = rows.select(*[F.col(d).cast("string").alias(d) for d in dims[:-1]], band.alias("tenure_band"), "label")
    grouped = prepared.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("churned"), *[F.grouping(d).alias(f"__without_{d}") for d in dims]
    )
    pick = lambda value: F.coalesce(*[F.when(F.col(f"__without_{d}") == 0, value(d)) for d in dims])
    return grouped.select(
        pick(F.lit).alias("dimension"), pick(F.col).alias("segment"), "n", "churned", (F.col("churned") / F.col("n")).alias("churn_rate")
    )


def churn_report_tables(raw: DataFrame, out_dir: str | None = None, reference_order: bool = False) -> dict[str, DataFrame]:
    """Compare the three models on one stratified split; every table is written when out_dir is given."""
    rows = split_customers(labelled(distinct_by(raw, KEY))).cache()
    scored, _, _ = fit_models(rows, reference_order=reference_order)
    scored = scored.withColumnRenamed("probability", "score")
    summary = metrics.model_summary(scored, ["model"])
    tables = {
        "summary": summary.select("model", "roc_auc", "precision", "recall"),
        "model_summary": summary,
        "predictions": scored,
        "confusion_matrices": metrics.confusion_matrix(scored, ["model"]),
        "roc_curves": metrics.roc_curve(scored, ["model"]),
    }
    if out_dir:
        for name, table in tables.items():
            sinks.write_results(table, out_dir, name)
    return tables


def churn_report(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and class-1 precision and recall of the three churn models."""
    return churn_report_tables(read_table(spark, folder, "subscribers"), run_folder(spark, "churn_report"))["summary"]


def model_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic coefficients and tree importances of the churn models, and boosted-tree importances for fraud."""
    from quarry.plans import fraud

    rows = _split_rows(spark, folder)
    _, fitted, prep = fit_models(rows, ["logistic_regression", "decision_tree"])
    entries = [("logistic_regression", n, w) for n, w in models.coefficients(fitted["logistic_regression"], prep.names)]
    entries += [("decision_tree", n, w) for n, w in models.importances(fitted["decision_tree"], prep.names)]
    gbt, names = fraud.boosted_model(spark, folder)
    entries += [("boosted_trees", n, w) for n, w in models.importances(gbt, names)]
    from pyspark.sql import Window

    df = spark.createDataFrame(entries, "model string, feature string, weight double")
    w = Window.partitionBy("model").orderBy(F.desc(F.abs("weight")), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))



# DuckDB SQL stating what the label mapping returns.
MAP_LABEL_SQL = """
SELECT customer_id, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label
FROM (SELECT DISTINCT ON (customer_id) * FROM subscribers)
"""


def _decimal_sql(expr: str) -> str:
    from quarry.plans.requests import _decimal_sql as dec

    return dec(expr)


IMPUTE_MEDIAN_SQL = f"""
WITH s AS (SELECT customer_id, {_decimal_sql('total_charges')} AS tc FROM (SELECT DISTINCT ON (customer_id) * FROM subscribers)),
m AS (SELECT median(tc) AS med FROM s)
SELECT customer_id, coalesce(tc, m.med) AS total_charges, tc IS NULL AS imputed FROM s, m
"""

RATE_BY_SEGMENT_SQL = """
WITH s AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS label,
         CASE WHEN tenure IS NULL THEN NULL WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24'
              WHEN tenure <= 48 THEN '25-48' WHEN tenure <= 72 THEN '49-72' ELSE '73+' END AS tenure_band
  FROM (SELECT DISTINCT ON (customer_id) * FROM subscribers) WHERE churn IN ('Yes', 'No')
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment, count(*) AS n, sum(label) AS churned, "
    f"sum(label) / count(*) AS churn_rate FROM s GROUP BY {d}"
    for d in ["gender", "senior_citizen", "partner", "dependents", "contract", "payment_method", "tenure_band"]
)
