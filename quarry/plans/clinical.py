"""Clinical risk jobs: parse patient records, correlate, and compare kNN with a forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clean, metrics, models, neighbors, sampling, stats
from quarry.operators.features import fit_scaler
from quarry.session import materialize, run_folder
from quarry.sources import sinks
from quarry.sources.files import PATIENT_FIELDS
from quarry.sources.tables import read_table

KEY = "patient_id"
FEATURES = PATIENT_FIELDS[:-1]
LABEL = "target"
TEST_SHARE = 0.3
SEED = 42
K_NEIGHBORS = 5
FOREST_TREES = 200


def parsed_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient row with its fourteen fields parsed as decimals."""
    return clean.coerce_numeric(read_table(spark, folder, "patients"), PATIENT_FIELDS, keep=[KEY])


def complete_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records with the binary target in place of the grade."""
    rows = clean.drop_incomplete(parsed_patients(spark, folder), PATIENT_FIELDS)
    return rows.select(KEY, *FEATURES, clean.threshold_label(F.col("num")).alias(LABEL))


def split_patients(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_split(complete_patients(spark, folder), KEY, LABEL, TEST_SHARE, SEED)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Patient fields parsed as numbers."""
    return parsed_patients(spark, folder)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with every field present."""
    return clean.drop_incomplete(parsed_patients(spark, folder), PATIENT_FIELDS)


def threshold_label(spark: SparkSession, folder: str) -> DataFrame:
    """Binary disease label from the diagnosis grade."""
    return parsed_patients(spark, folder).select(KEY, clean.threshold_label(F.col("num")).alias(LABEL))


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """slope, ca and thal with nulls filled by the column's mode."""
    return clean.impute_mode(parsed_patients(spark, folder), ["slope", "ca", "thal"], keep=[KEY])


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each patient field."""
    return stats.summary_statistics(parsed_patients(spark, folder), PATIENT_FIELDS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of the 13 features and the target."""
    return stats.correlation_matrix(complete_patients(spark, folder), FEATURES + [LABEL])


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 features standardised over the complete records."""
    rows = clean.drop_incomplete(parsed_patients(spark, folder), PATIENT_FIELDS)
    return fit_scaler(rows, FEATURES).transform(rows, keep=[KEY])


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / test part of each complete record, class shares kept."""
    return split_patients(spark, folder).select(KEY, LABEL, "part")


def _knn_scores(split: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    train = split.filter(F.col("part") == "train")
    scaler = fit_scaler(train, FEATURES)
    vec = F.array(*[scaler.column(c) for c in FEATURES]).alias("features")
    q = split.filter(F.col("part") == "test").select(KEY, vec)
    c = train.select(KEY, vec, LABEL)
    nb = neighbors.nearest_neighbors(q, c, k, KEY, KEY, "features", payload=[LABEL], vectors=False)
    return neighbors.knn_vote(nb, LABEL).withColumnRenamed("query_key", KEY)


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Test patients scored by the vote of their 5 nearest standardised training patients."""
    return _knn_scores(split_patients(spark, folder).cache()).select(KEY, "score", "prediction")


def knn_select_k(spark: SparkSession, folder: str, ks=tuple(range(1, 22, 2)), folds: int = 5) -> DataFrame:
    """Cross-validated accuracy of each neighbour count; the best (smallest on ties) is chosen.

    All folds run in one neighbour join: each row is a query in its own fold's
    context and a candidate in the other four, standardised with that
    context's training statistics, and the search keeps max(ks) neighbours.
    """
    rows = sampling.stratified_folds(complete_patients(spark, folder), KEY, LABEL, folds, SEED).cache()
    contexts = F.explode(F.filter(F.sequence(F.lit(1), F.lit(folds)), lambda f: f != F.col("fold"))).alias("context")
    as_train = rows.select("*", contexts)
    fit = as_train.groupBy("context").agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]
    )
    fit = F.broadcast(fit)

    def scaled(df: DataFrame) -> DataFrame:
        z = [
            (F.col(c) - F.col(f"m_{c}")) / F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}"))
            for c in FEATURES
        ]
        return df.join(fit, "context").select("context", KEY, F.array(*z).alias("features"), LABEL)

    cand = scaled(as_train)
    query = scaled(rows.withColumn("context", F.col("fold")))
    kmax = max(ks)
    nb = neighbors.nearest_neighbors(query.drop(LABEL), cand, kmax, KEY, KEY, "features", payload=[LABEL], groups=["context"], vectors=False)
    truth = rows.select(F.col(KEY).alias("query_key"), F.col(LABEL).alias("__truth"))
    ks_arr = F.array(*[F.lit(k) for k in ks])
    votes = nb.select("context", "query_key", "rank", LABEL, F.explode(F.filter(ks_arr, lambda k: k >= F.col("rank"))).alias("k"))
    per_query = votes.groupBy("context", "query_key", "k").agg(F.avg(F.col(LABEL).cast("double")).alias("score"))
    per_query = per_query.join(truth, "query_key")
    correct = ((F.col("score") > 0.5).cast("int") == F.col("__truth")).cast("double")
    per_fold = per_query.groupBy("context", "k").agg(F.avg(correct).alias("acc"))
    per_k = per_fold.groupBy("k").agg(F.avg("acc").alias("accuracy"))
    from quarry.operators.common import ranked

    best = ranked(per_k, [F.desc("accuracy"), F.asc("k")], "__r")
    return best.select(F.col("k").cast("int"), "accuracy", (F.col("__r") == 1).alias("chosen"))


def approx_knn_classify(spark: SparkSession, folder: str, k: int = K_NEIGHBORS) -> DataFrame:
    """Test patients scored by their approximate nearest neighbours from hashed buckets.

    Same split and scaling as knn_classify, but each test row is compared
    only with training rows sharing one of its random-projection buckets.
    n_neighbors tells how many were found (at most k).
    """
    split = split_patients(spark, folder).cache()
    train = split.filter(F.col("part") == "train")
    scaler = fit_scaler(train, FEATURES)
    vec = F.array(*[scaler.column(c) for c in FEATURES]).alias("features")
    q = split.filter(F.col("part") == "test").select(KEY, vec)
    c = train.select(KEY, vec, LABEL)
    nb = neighbors.lsh_candidates_neighbors(q, c, k, KEY, KEY, "features", payload=[LABEL], seed=SEED)
    votes = nb.groupBy("query_key").agg(F.avg(F.col(LABEL).cast("double")).alias("score"), F.count(F.lit(1)).alias("n_neighbors"))
    out = q.select(F.col(KEY).alias("query_key")).join(votes, "query_key", "left")
    return out.select(
        F.col("query_key").alias(KEY), "score", (F.col("score") > 0.5).cast("int").alias("prediction"),
        F.coalesce(F.col("n_neighbors"), F.lit(0)).cast("bigint").alias("n_neighbors"),
    )


def _forest(split: DataFrame):
    train = split.filter(F.col("part") == "train").select(F.array(*[F.col(c) for c in FEATURES]).alias("features"), LABEL)
    return models.random_forest(train, "features", LABEL, num_trees=FOREST_TREES, max_depth=None, seed=SEED)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical features ranked by the forest's impurity importance."""
    split = split_patients(spark, folder).cache()
    model = _forest(split)
    rows = models.importances(model, FEATURES)
    df = spark.createDataFrame(rows, "feature string, importance double")
    from quarry.operators.common import ranked

    return ranked(df, [F.desc("importance"), F.asc("feature")])


def clinical_risk_report_tables(patients: DataFrame, out_dir: str | None = None) -> dict[str, DataFrame]:
    """kNN on standardised features against a forest on raw ones, with every published table.

    `patients` holds the fourteen parsed fields (and a patient key). The
    split, the scaling statistics and both models come from training rows only.
    """
    spark = patients.sparkSession
    rows = clean.drop_incomplete(patients, PATIENT_FIELDS).select(KEY, *FEATURES, clean.threshold_label(F.col("num")).alias(LABEL))
    rows = rows.cache()
    split = sampling.stratified_split(rows, KEY, LABEL, TEST_SHARE, SEED).cache()
    knn = _knn_scores(split).join(split.select(KEY, LABEL), KEY)
    knn = knn.select(F.lit("knn").alias("model"), KEY, F.col(LABEL).alias("label"), "score", "prediction")
    forest = _forest(split)
    test = split.filter(F.col("part") == "test").select(KEY, LABEL, F.array(*[F.col(c) for c in FEATURES]).alias("features"))
    rf = models.score_rows(forest, test, [KEY, LABEL]).select(
        F.lit("random_forest").alias("model"), KEY, F.col(LABEL).alias("label"), F.col("probability").alias("score"), "prediction"
    )
    scored = materialize(knn.unionByName(rf))
    report = metrics.classification_report(scored, ["model"])
    acc = report.filter(F.col("row") == "accuracy").select("model", F.col("f1").alias("accuracy"))
    cls1 = report.filter(F.col("row") == "1").select("model", "precision", "recall", "f1")
    auc = metrics.roc_auc(scored, ["model"]).withColumnRenamed("auc", "roc_auc")
    wide = acc.join(cls1, "model").join(auc, "model")
    long = wide.unpivot(["model"], ["accuracy", "precision", "recall", "f1", "roc_auc"], "metric", "value")
    from quarry.operators.common import ranked

    imp = ranked(spark.createDataFrame(models.importances(forest, FEATURES), "feature string, importance double"),
                 [F.desc("importance"), F.asc("feature")])
    tables = {
        "metrics": long,
        "correlations": stats.correlation_matrix(rows, FEATURES + [LABEL]),
        "confusion_matrices": metrics.confusion_matrix(scored, ["model"]),
        "roc_curves": metrics.roc_curve(scored, ["model"]),
        "feature_importances": imp,
    }
    if out_dir:
        for name, table in tables.items():
            sinks.write_results(table, out_dir, name)
    return tables


def clinical_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC of kNN and the forest; tables written per run."""
    tables = clinical_risk_report_tables(parsed_patients(spark, folder), run_folder(spark, "clinical_risk_report"))
    return tables["metrics"]


def _decimal_sql(expr: str) -> str:
    from quarry.plans.requests import _decimal_sql as dec

    return dec(expr)


# DuckDB SQL stating what the parsing queries return, over the tables as views.
COERCE_NUMERIC_SQL = (
    "SELECT patient_id, "
    + ", ".join(f"{_decimal_sql(c)} AS {c}" for c in PATIENT_FIELDS)
    + " FROM patients"
)

THRESHOLD_LABEL_SQL = f"""
WITH p AS (SELECT patient_id, {_decimal_sql('num')} AS num FROM patients)
SELECT patient_id, CASE WHEN num IS NULL THEN NULL WHEN num > 0 THEN 1 ELSE 0 END AS target FROM p
"""

_PARSED_SQL = COERCE_NUMERIC_SQL

DROP_INCOMPLETE_SQL = f"""
WITH p AS ({_PARSED_SQL})
SELECT * FROM p WHERE {' AND '.join(f'{c} IS NOT NULL' for c in PATIENT_FIELDS)}
"""

IMPUTE_MODE_SQL = f"""
WITH p AS ({_PARSED_SQL}),
""" + ",\n".join(
    f"m_{c} AS (SELECT {c} AS v FROM p WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)"
    for c in ("slope", "ca", "thal")
) + """
SELECT patient_id, coalesce(slope, (SELECT v FROM m_slope)) AS slope, coalesce(ca, (SELECT v FROM m_ca)) AS ca,
       coalesce(thal, (SELECT v FROM m_thal)) AS thal,
       CAST((slope IS NULL)::INT + (ca IS NULL)::INT + (thal IS NULL)::INT AS INTEGER) AS filled
FROM p
"""

SUMMARY_STATISTICS_SQL = f"""
WITH p AS ({_PARSED_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM p"
    for c in PATIENT_FIELDS
)

_COMPLETE_SQL = f"""
SELECT {', '.join(FEATURES)}, CASE WHEN num > 0 THEN 1 ELSE 0 END AS target FROM ({DROP_INCOMPLETE_SQL})
"""

CORRELATION_MATRIX_SQL = f"""
WITH d AS ({_COMPLETE_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN "
    f"{'1.0' if a == b else f'greatest(-1.0, least(1.0, corr({a}, {b})))'} END AS r FROM d"
    for a in FEATURES + [LABEL]
    for b in FEATURES + [LABEL]
)
