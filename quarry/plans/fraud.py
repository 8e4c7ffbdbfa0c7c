"""Payment-fraud jobs: features, rebalancing, sampling and two tree ensembles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics, models, sampling, stats
from quarry.operators.activity import account_activity
from quarry.operators.common import literal_array
from quarry.operators.features import assemble, fit_one_hot, fit_scaler, smote
from quarry.operators.stats import log_bins
from quarry.operators.trails import earliest_arrivals
from quarry.session import materialize, run_folder
from quarry.sources import sinks
from quarry.sources.tables import distinct_by, read_table

KEY = "txn_id"
LABEL = "is_fraud"
NUMERIC = ["step", "amount", "oldbalance_org", "newbalance_orig", "oldbalance_dest", "newbalance_dest"]
CATEGORICAL = ["type"]
BALANCES = ["amount", "oldbalance_org", "newbalance_orig", "oldbalance_dest", "newbalance_dest"]
SEED = 42
SAMPLE_ROWS = 100_000
TEST_SHARE = 0.3
FOREST = {"num_trees": 100, "max_depth": 10}
BOOSTING = {"rounds": 150, "max_depth": 6, "learning_rate": 0.1, "row_share": 0.8, "column_share": 0.8}


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct transaction (delivered copies are identical)."""
    return distinct_by(read_table(spark, folder, "transactions"), KEY)


def account_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's payer and payee activity over the 24 hours before it."""
    return account_activity(transactions(spark, folder))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Key, model features and label; flags, accounts and times dropped."""
    return transactions(spark, folder).select(KEY, *NUMERIC[:1], "type", *NUMERIC[1:], F.col(LABEL).alias("label"))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 indicator vector of the transaction type over the fitted categories."""
    rows = transactions(spark, folder)
    enc = fit_one_hot(rows, ["type"])
    return rows.select(KEY, "type", literal_array(enc.categories["type"]).alias("categories"), enc.vector("type").alias("type_vector"))


def build_features(fit_rows: DataFrame, apply_rows: DataFrame, keep=(KEY,)):
    """Fit type categories and scaling on fit_rows and apply them to apply_rows.

    Returns (rows with features and label, feature names, scaler, encoder).
    """
    enc = fit_one_hot(fit_rows, CATEGORICAL)
    scaler = fit_scaler(fit_rows, NUMERIC)
    vec, names = assemble(enc, scaler, encoded_first=True, null_as_zero=True)
    out = apply_rows.select(*keep, vec.alias("features"), F.col(LABEL).cast("int").alias("label"))
    return out, names, scaler, enc


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Type indicators then standardised numeric columns, fitted on all transactions."""
    rows = transactions(spark, folder).cache()
    feats, names, _, _ = build_features(rows, rows)
    return feats.select(KEY, "features", literal_array(names).alias("names"), "label")


def balance_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Balance changes of payer and payee, and how far each is from the amount."""
    t = transactions(spark, folder)
    d_orig = F.col("oldbalance_org") - F.col("newbalance_orig")
    d_dest = F.col("newbalance_dest") - F.col("oldbalance_dest")
    return t.select(
        KEY, d_orig.alias("delta_orig"), d_dest.alias("delta_dest"),
        (d_orig - F.col("amount")).alias("error_orig"), (d_dest - F.col("amount")).alias("error_dest"),
    )


def class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share and amount summaries per (type, fraud label), with decade histograms.

    One aggregate pass; the share divides by the sum over the (small) grouped
    result, so no second scan counts the table.
    """

    t = transactions(spark, folder)
    amt = F.col("amount")
    b = log_bins(amt)
    groups = t.groupBy("type", F.col(LABEL).cast("int").alias("is_fraud")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(amt).alias("n_amount"),
        F.sum(amt).alias("total_amount"),
        F.avg(amt).alias("mean_amount"),
        F.min(amt).alias("min_amount"),
        F.max(amt).alias("max_amount"),
        F.array(*[F.count_if(amt.isNotNull() & (b == i)) for i in range(10)]).alias("amount_bins"),
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return groups.select("type", "is_fraud", "n", share.alias("share"),
                         "n_amount", "total_amount", "mean_amount", "min_amount", "max_amount", "amount_bins")


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 100,000 distinct transactions, reproducibly chosen."""
    return sampling.sample_exact(transactions(spark, folder), KEY, SAMPLE_ROWS, SEED).select(KEY, "type", "amount", LABEL)


def undersample(spark: SparkSession, folder: str) -> DataFrame:
    """All fraud rows and as many hash-chosen legitimate ones."""
    return sampling.undersample(transactions(spark, folder), KEY, LABEL, SEED).select(KEY, LABEL, "type", "amount")


def approx_summary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max and approximate percentiles of amounts and balances."""
    return stats.approx_summary_quantiles(transactions(spark, folder), BALANCES)


def smote_query(spark: SparkSession, folder: str) -> DataFrame:
    """All transactions' features plus synthetic fraud rows up to class balance."""
    rows = transactions(spark, folder).cache()
    feats, _, _, _ = build_features(rows, rows)
    return smote(feats.cache(), KEY, "label", "features", 5, SEED)


def training_set(rows: DataFrame, out_dir: str | None = None, reference_order: bool = False) -> tuple[DataFrame, list[str]]:
    """Split 70/30 by label, fit features on training rows, oversample training rows only.

    Output columns: txn_id, part, features, label, synthetic. With
    reference_order the features are fitted and rows rebalanced before the
    split, a common shortcut kept for comparison: test rows then include
    synthetic ones and see fitted statistics of themselves.
    """
    rows = rows.cache()
    if reference_order:
        feats, names, scaler, _ = build_features(rows, rows)
        balanced = smote(feats.cache(), KEY, "label", "features", 5, SEED)
        # Synthetic rows have no number; their values give them a stable one below zero.
        values = F.xxhash64(F.transform("features", lambda x: F.round(x, 6) + F.lit(0.0)))
        keyed = balanced.withColumn("__k", F.coalesce(F.col(KEY), -1 - F.abs(F.shiftright(values, 1))))
        split = sampling.stratified_split(keyed, "__k", "label", TEST_SHARE, SEED).drop("__k")
        out = split.select(KEY, "part", "features", "label", "synthetic")
    else:
        split = sampling.stratified_split(rows, KEY, LABEL, TEST_SHARE, SEED).cache()
        train = split.filter(F.col("part") == "train")
        feats, names, scaler, _ = build_features(train, split, keep=(KEY, "part"))
        feats = feats.cache()
        balanced = smote(feats.filter(F.col("part") == "train"), KEY, "label", "features", 5, SEED)
        test = feats.filter(F.col("part") == "test").select(KEY, "features", "label", F.lit(False).alias("synthetic"))
        out = balanced.withColumn("part", F.lit("train")).unionByName(test.withColumn("part", F.lit("test")))
        out = out.select(KEY, "part", "features", "label", "synthetic")
    if out_dir:
        spark = rows.sparkSession
        sinks.write_results(scaler.to_frame(spark), out_dir, "scaling_statistics")
        for part, name in (("train", "training_rows"), ("test", "test_rows")):
            sinks.write_results(out.filter(F.col("part") == part), out_dir, name)
        out = sinks.read_results(spark, out_dir, "training_rows").unionByName(sinks.read_results(spark, out_dir, "test_rows"))
    return out, names


def fraud_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalanced training rows and untouched test rows of all distinct transactions."""
    out, _ = training_set(transactions(spark, folder), run_folder(spark, "fraud_training_set"))
    return out


def _fit_and_score(training: DataFrame, model_name: str) -> DataFrame:
    training = training.cache()
    train = training.filter(F.col("part") == "train")
    test = training.filter(F.col("part") == "test")
    if model_name == "random_forest":
        model = models.random_forest(train, "features", "label", seed=SEED, **FOREST)
    else:
        model = models.boosted_trees(train, "features", "label", seed=SEED, **BOOSTING)
    return models.score_rows(model, test, [KEY, "label"]), model


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest of 100 depth-10 trees on the rebalanced training set, scored on test rows."""
    out, _ = training_set(transactions(spark, folder))
    scored, _ = _fit_and_score(out, "random_forest")
    return scored.select(KEY, "probability", "prediction")


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """150 rounds of depth-6 boosted trees on the rebalanced training set, scored on test rows."""
    out, _ = training_set(transactions(spark, folder))
    scored, _ = _fit_and_score(out, "boosted_trees")
    return scored.select(KEY, "probability", "prediction")


def fraud_report_tables(rows: DataFrame, out_dir: str | None = None, reference_order: bool = False) -> dict[str, DataFrame]:
    """Sample, split, rebalance, fit both ensembles and evaluate them on test rows.

    `rows` are raw transactions; the label column must exist and hold both
    classes.
    """
    if LABEL not in rows.columns:
        raise ValueError(f"label column {LABEL} is missing")
    rows = distinct_by(rows, KEY)
    counts = sampling.class_counts(rows, LABEL)
    if len([c for c in counts if c is not None]) < 2:
        raise ValueError("the label needs both classes")
    sample = sampling.sample_exact(rows, KEY, SAMPLE_ROWS, SEED)
    training, _ = training_set(sample, reference_order=reference_order)
    training = training.cache()
    parts = []
    for name in ("random_forest", "boosted_trees"):
        scored, _ = _fit_and_score(training, name)
        parts.append(scored.select(F.lit(name).alias("model"), KEY, "label", F.col("probability").alias("score"), "prediction"))
    scored = materialize(parts[0].unionByName(parts[1]))
    summary = metrics.roc_auc(scored, ["model"]).join(metrics.average_precision(scored, ["model"]), "model").select(
        "model", F.col("auc").alias("roc_auc"), F.col("ap").alias("average_precision")
    )
    tables = {
        "summary": summary,
        "confusion_matrices": metrics.confusion_matrix(scored, ["model"]),
        "roc_curves": metrics.roc_curve(scored, ["model"]),
        "pr_curves": metrics.pr_curve(scored, ["model"]),
    }
    if out_dir:
        for name, table in tables.items():
            sinks.write_results(table, out_dir, name)
    return tables


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and average precision of the forest and the boosted trees."""
    return fraud_report_tables(read_table(spark, folder, "transactions"), run_folder(spark, "fraud_report"))["summary"]


def boosted_model(spark: SparkSession, folder: str):
    """The boosted-trees model on the rebalanced training set, with its feature names."""
    out, names = training_set(transactions(spark, folder))
    out = out.cache()
    model = models.boosted_trees(out.filter(F.col("part") == "train"), "features", "label", seed=SEED, **BOOSTING)
    return model, names


# DuckDB SQL stating what the projection queries return.
SELECT_FEATURES_SQL = """
SELECT txn_id, step, type, amount, oldbalance_org, newbalance_orig, oldbalance_dest, newbalance_dest, is_fraud AS label
FROM (SELECT DISTINCT ON (txn_id) * FROM transactions)
"""

BALANCE_DELTAS_SQL = """
SELECT txn_id, oldbalance_org - newbalance_orig AS delta_orig, newbalance_dest - oldbalance_dest AS delta_dest,
       oldbalance_org - newbalance_orig - amount AS error_orig, newbalance_dest - oldbalance_dest - amount AS error_dest
FROM (SELECT DISTINCT ON (txn_id) * FROM transactions)
"""

CLASS_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
b AS (SELECT *, CASE WHEN amount < 10 THEN 0 ELSE least(CAST(floor(log10(amount)) AS INTEGER), 9) END AS bin FROM t),
total AS (SELECT count(*) AS n FROM t)
SELECT type, is_fraud, count(*) AS n, count(*) / (SELECT n FROM total) AS share, count(amount) AS n_amount,
       sum(amount) AS total_amount, avg(amount) AS mean_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       [""" + ", ".join(f"count(*) FILTER (WHERE amount IS NOT NULL AND bin = {i})" for i in range(10)) + """] AS amount_bins
FROM b GROUP BY type, is_fraud
"""


def fraud_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, frauds and fraud rate per type and month, with the change since the type's last month.

    Closed months and the current ledger are counted together; one row per type
    and month meets in the window.
    """
    parts = [distinct_by(read_table(spark, folder, t), KEY).select("type", "event_time", LABEL) for t in ("ledger_history", "transactions")]
    rows = parts[0].unionByName(parts[1])
    months = rows.groupBy("type", F.date_format(F.convert_timezone(None, F.lit("UTC"), "event_time"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("frauds")
    )
    rate = F.col("frauds") / F.col("n")
    return months.withColumn("fraud_rate", rate).withColumn(
        "rate_change", F.col("fraud_rate") - F.lag("fraud_rate").over(Window.partitionBy("type").orderBy("month"))
    )


FRAUD_TYPE_DRIFT_SQL = """
WITH r AS (
  SELECT type, event_time, is_fraud FROM (SELECT DISTINCT ON (txn_id) * FROM ledger_history)
  UNION ALL SELECT type, event_time, is_fraud FROM (SELECT DISTINCT ON (txn_id) * FROM transactions)
),
m AS (
  SELECT type, strftime(event_time, '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS frauds FROM r GROUP BY 1, 2
)
SELECT *, frauds / n AS fraud_rate, frauds / n - lag(frauds / n) OVER (PARTITION BY type ORDER BY month) AS rate_change FROM m
"""

_DAY_BEFORE_SQL = "ORDER BY event_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

ACCOUNT_VELOCITY_SQL = f"""
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions)
SELECT txn_id,
       CASE WHEN name_orig IS NULL OR event_time IS NULL THEN 0 ELSE count(*) OVER payer END AS payer_n,
       CASE WHEN name_orig IS NULL OR event_time IS NULL THEN 0.0 ELSE coalesce(sum(amount) OVER payer, 0.0) END AS payer_amount,
       CASE WHEN name_dest IS NULL OR event_time IS NULL THEN 0 ELSE count(*) OVER payee END AS payee_n,
       CASE WHEN name_dest IS NULL OR event_time IS NULL THEN 0.0 ELSE coalesce(sum(amount) OVER payee, 0.0) END AS payee_amount
FROM t
WINDOW payer AS (PARTITION BY name_orig {_DAY_BEFORE_SQL}), payee AS (PARTITION BY name_dest {_DAY_BEFORE_SQL})
"""


def stolen_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that stolen money can have reached, when and by which transfer, and when they first paid out after it."""
    rows = transactions(spark, folder).withColumn("type", F.upper(F.trim("type")))
    transfers = rows.filter("type = 'TRANSFER'").select(
        F.col(KEY).alias("via"), F.col("event_time").alias("at"), F.col("name_orig").alias("source"), F.col("name_dest").alias("target"), LABEL
    )
    reached = earliest_arrivals(transfers.filter(f"{LABEL} = 1"), transfers).select(F.col("node").alias("account"), F.col("at").alias("reached_at"), F.col("via").alias("via_txn_id"))
    paid_out = rows.filter("type = 'CASH_OUT'").select(F.col("name_orig").alias("account"), "event_time")
    first = paid_out.join(reached, "account").filter("event_time > reached_at").groupBy("account").agg(F.min("event_time").alias("cashed_out_at"))
    return reached.join(first, "account", "left").select("account", "reached_at", "via_txn_id", "cashed_out_at")


STOLEN_MONEY_TRAIL_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT ON (txn_id) txn_id, upper(trim(type)) AS type, name_orig, name_dest, event_time, is_fraud FROM transactions
),
carrying AS (
  SELECT txn_id, name_dest, event_time FROM t WHERE type = 'TRANSFER' AND is_fraud = 1
  UNION
  SELECT t.txn_id, t.name_dest, t.event_time FROM carrying c JOIN t ON t.name_orig = c.name_dest AND t.event_time > c.event_time AND t.type = 'TRANSFER'
),
reached AS (SELECT name_dest AS account, min(event_time) AS reached_at, arg_min(txn_id, (event_time, txn_id)) AS via_txn_id FROM carrying GROUP BY 1)
SELECT r.account, r.reached_at, r.via_txn_id,
       (SELECT min(t.event_time) FROM t WHERE t.type = 'CASH_OUT' AND t.name_orig = r.account AND t.event_time > r.reached_at) AS cashed_out_at
FROM reached r
"""
