"""Binary classifiers trained on array<double> feature columns: MLlib's learners, and our own forests and boosted trees.

Fits are eager Spark jobs that return small model objects to the driver;
scoring is a narrow projection over the rows. Parameters default to the
workloads' published settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.boosting import fit_boosted_trees
from quarry.operators.forest import Forest, fit_forest
from quarry.session import ensure_checkpoint_dir

# Work per partition of a training set, in rows times trees times depth (or
# times features, where that is more). Each tree level is a Spark job over
# every partition, so a small fit is kept in few of them.
WORK_PER_PARTITION = 5_000_000
# At every level each partition sends off counts for all nodes that are being
# split, however few rows it holds. More partitions than these are made only if
# each has as many rows as it has counts to send.
FEW_PARTITIONS = 24


def _partitions(rows: int, width: int, trees: int, depth: int) -> int:
    by_work = -(-rows * max(trees * depth, width) // WORK_PER_PARTITION)
    nodes = trees * min(2**depth, rows)
    return max(1, min(by_work, max(FEW_PARTITIONS, rows // max(1, 4 * nodes))))


def _vectors(df: DataFrame, features: str, label: str, trees: int = 1, depth: int = 1, weight: str | None = None) -> DataFrame:
    """Cached (vector, label, weight) rows, placed and ordered by their content.

    Learners draw each tree's rows by partition and position. Placing rows by
    value makes a seed give the same model however the input was laid out.
    Values are compared after rounding, as fitted means can differ in their last
    digits between runs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(features).cast("array<double>").alias("__values"), F.col(label).cast("double").alias("__label"), (F.col(weight) if weight else F.lit(1.0)).alias("__weight"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("__values")).alias("width")).first()
    parts = _partitions(size["n"], size["width"] or 1, trees, depth)
    rows = rows.withColumn("__place", F.transform("__values", lambda x: F.round(x, 6) + F.lit(0.0)))
    placed = rows.repartition(parts, F.xxhash64("__place", "__label")).sortWithinPartitions("__place", "__label")
    return placed.select(array_to_vector(F.col("__values")).alias("__vec"), "__label", "__weight").cache()


def _fit(learner, vectors: DataFrame):
    """The fitted model; the training rows are let go."""
    try:
        return learner.fit(vectors)
    finally:
        vectors.unpersist()


def logistic_regression(train: DataFrame, features: str = "features", label: str = "label", C: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression minimising sum(log loss) + |w|^2 / (2C), intercept unpenalised.

    MLlib minimises mean(log loss) + regParam |w|^2 / 2, so regParam = 1/(C n)
    gives the same optimum. Features are used as given (no internal scaling).
    """
    n = train.count()
    model = LogisticRegression(
        featuresCol="__vec", labelCol="__label", maxIter=max_iter, regParam=1.0 / (C * n),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-8,
    )
    return _fit(model, _vectors(train, features, label))


def decision_tree(train: DataFrame, features: str = "features", label: str = "label", max_depth: int = 6, seed: int = 42, max_bins: int = 32):
    """One Gini classification tree of bounded depth."""
    model = DecisionTreeClassifier(
        featuresCol="__vec", labelCol="__label", maxDepth=max_depth, impurity="gini", seed=seed, maxBins=max_bins,
    )
    return _fit(model, _vectors(train, features, label, depth=max_depth))


def random_forest(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    num_trees: int = 100,
    max_depth: int | None = 10,
    seed: int = 42,
    max_bins: int = 32,
    weight: str | None = None,
):
    """Bootstrap forest of Gini trees, sqrt(feature count) candidates per split; rows count by the weight column if one is named."""
    values, share = F.col(features).cast("array<double>"), F.col(weight) if weight else F.lit(1.0)
    rows = train.select(values.alias("values"), F.col(label).cast("double").alias("label"), share.cast("double").alias("weight"))
    return fit_forest(rows, num_trees, seed, max_bins, max_depth)


def boosted_trees(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    rounds: int = 150,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    row_share: float = 0.8,
    column_share: float = 0.8,
    seed: int = 42,
    max_bins: int = 32,
):
    """Gradient-boosted trees with logistic loss, row and column subsampling, no early stopping."""
    values = F.col(features).cast("array<double>")
    rows = train.select(values.alias("values"), F.col(label).cast("double").alias("label"), F.lit(1.0).alias("weight"))
    return fit_boosted_trees(rows, rounds, max_depth, learning_rate, row_share, column_share, seed, max_bins)


def score_rows(model, df: DataFrame, keep: Sequence[str], features: str = "features", threshold: float = 0.5) -> DataFrame:
    """Positive-class probability and prediction (probability > threshold) per row."""
    if isinstance(model, Forest):
        scored = model.score(df, list(keep), features)
        return scored.select(*keep, "probability", (F.col("probability") > F.lit(threshold)).cast("int").alias("prediction"))
    vec = df.select(*keep, array_to_vector(F.col(features).cast("array<double>")).alias("__vec"))
    model = model.copy()
    model.setFeaturesCol("__vec")
    for param, value in (("rawPredictionCol", "__raw"), ("probabilityCol", "__prob"), ("predictionCol", "__pred")):
        if model.hasParam(param):
            model._set(**{param: value})
    # A model that met one class only knows no second probability.
    out, prob = model.transform(vec), F.coalesce(F.get(vector_to_array(F.col("__prob")), F.lit(1)), F.lit(0.0))
    return out.select(*keep, prob.alias("probability"), (prob > F.lit(threshold)).cast("int").alias("prediction"))


def importances(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity importances of a tree model, normalised to sum to 1."""
    vals = model.importances if isinstance(model, Forest) else model.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, vals)]


def coefficients(model, names: Sequence[str]) -> list[tuple[str, float]]:
    vals = model.coefficients.toArray()
    return [(n, float(v)) for n, v in zip(names, vals)]


def count_leaves(model) -> int:
    """Leaves of a single decision tree, read from its debug string."""
    return model.toDebugString.count("Predict:")
