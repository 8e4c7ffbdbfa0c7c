"""Scores by models that have not seen the row's own answer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import keyed_hash
from quarry.operators import models
from quarry.operators.sampling import class_counts
from quarry.session import materialize

# transform(rows, keep) adds column features; what it fits comes from the training rows alone.
Prepare = Callable[[DataFrame], Callable[..., DataFrame]]


def out_of_fold_scores(rows: DataFrame, key: str, label: str, prepare: Prepare, fit=models.logistic_regression, folds: int = 5, seed: int = 42) -> DataFrame:
    """key and probability of every row, by a model of the other folds' labelled rows.

    A hash of the key alone decides the fold, so no answer, not even through the
    folds' make-up, reaches its own row's score. Rows with a null label are
    scored but not learned from. Where the other folds know fewer than two
    classes, the probability is the share of positive ones, or 0 without any.
    """
    rows = rows.withColumn("__fold", F.pmod(keyed_hash(seed, "score-fold", F.col(key)), F.lit(folds))).persist()
    scored = []
    for fold in range(folds):
        train = rows.filter((F.col("__fold") != fold) & F.col(label).isNotNull())
        test = rows.filter(F.col("__fold") == fold)
        counts = class_counts(train, label)
        if len(counts) < 2:
            share = float(max(counts, default=0))
            scored.append(test.select(key, F.lit(share).alias("probability")))
            continue
        transform = prepare(train)
        model = fit(transform(train, keep=(key, label)), "features", label)
        scored.append(materialize(models.score_rows(model, transform(test, keep=(key,)), [key]).select(key, "probability")))
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    out = materialize(out)
    rows.unpersist()
    return out
