"""Evaluation of scored rows: confusion counts, class report, ROC, PR, AUC and AP.

Inputs are tables of label (0/1), prediction and/or score, with optional
group columns such as `model`. Rows are first aggregated per distinct score,
and running counts over scores come from bucketed windows, so no step holds
the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_sums_desc


def confusion_matrix(scored: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per (label, prediction) in {0,1} x {0,1}; empty cells count 0."""
    by = list(by)
    counts = scored.groupBy(*by, F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction")) for a in (0, 1) for p in (0, 1)])
    if by:
        grid = scored.select(*by).distinct()
    else:
        grid = scored.sparkSession.range(1).select()
    grid = grid.select(*by, F.explode(cells).alias("c")).select(*by, "c.label", "c.prediction")
    return grid.join(counts, by + ["label", "prediction"], "left").select(
        *by, "label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def _cells(cm: DataFrame, by: list[str]) -> DataFrame:
    def cell(a: int, p: int):
        return F.sum(F.when((F.col("label") == a) & (F.col("prediction") == p), F.col("count")).otherwise(0)).alias(f"c{a}{p}")

    return cm.groupBy(*by).agg(cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means; 0/0 is 0."""
    by = list(by)
    c = _cells(confusion_matrix(scored, by, label, prediction), by)
    tn, fp, fn, tp = F.col("c00"), F.col("c01"), F.col("c10"), F.col("c11")
    total = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    def w(a, b):
        return _ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
    )
    return c.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def sensitivity_specificity(scored: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """TP, FP, FN, TN with sensitivity TP/(TP+FN) and specificity TN/(TN+FP); null on 0/0."""
    by = list(by)
    c = _cells(confusion_matrix(scored, by, label, prediction), by)
    tn, fp, fn, tp = F.col("c00"), F.col("c01"), F.col("c10"), F.col("c11")
    return c.select(
        *by,
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("sensitivity"),
        F.try_divide(tn.cast("double"), (tn + fp).cast("double")).alias("specificity"),
    )


def score_counts(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score: pos, neg, running counts at >= score, ordinal (1 = highest) and class totals."""
    return _score_counts(scored, list(by), label, score)[0]


def _score_counts(scored: DataFrame, by: list[str], label: str, score: str) -> tuple[DataFrame, int]:
    g = scored.filter(F.col(score).isNotNull()).groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    # One row per distinct score: persisted because the running sums, the
    # totals and the callers' joins all read it.
    g = g.persist()
    n = g.count()
    run = running_sums_desc(g, "score", {"cum_pos": F.col("pos"), "cum_neg": F.col("neg"), "ordinal": F.lit(1)}, by, total_rows=n)
    totals = g.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return run.join(totals, by), n


def _groups(scored: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    """Work with at least one group column; a constant one stands for 'no groups'."""
    if by:
        return scored, list(by), False
    return scored.withColumn("__all", F.lit(0)), ["__all"], True


def _finish(df: DataFrame, dropped: bool) -> DataFrame:
    return df.drop("__all") if dropped else df


def roc_auc(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve: the share of (positive, negative) pairs ranked right, ties half."""
    scored, by, dropped = _groups(scored, by)
    return _finish(_roc_auc(scored, by, label, score), dropped)


def _roc_auc(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    by = list(by)
    s = score_counts(scored, by, label, score)
    agg = s.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("__w"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    return agg.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__w") / (F.col("P") * F.col("N"))).alias("auc"))


def average_precision(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Step sum over distinct scores of (R_n - R_n-1) x P_n; null without positives."""
    scored, by, dropped = _groups(scored, by)
    return _finish(_average_precision(scored, by, label, score), dropped)


def _average_precision(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    by = list(by)
    s = score_counts(scored, by, label, score)
    agg = s.groupBy(*by).agg(
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("__w"), F.first("P").alias("P")
    )
    return agg.select(*by, F.when(F.col("P") > 0, F.col("__w") / F.col("P")).alias("ap"))


def pr_curve(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at each distinct score (ordinal 1 = highest), plus the end row (ordinal 0)."""
    scored, by, dropped = _groups(scored, by)
    return _finish(_pr_curve(scored, by, label, score), dropped)


def _pr_curve(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    by = list(by)
    s = score_counts(scored, by, label, score).filter(F.col("P") > 0)
    points = s.select(
        *by,
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.col("P")).alias("recall"),
    )
    end = s.select(*by).distinct().select(
        *by, F.lit(0).alias("ordinal"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return points.unionByName(end)


def roc_curve(scored: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """(fpr, tpr) from (0, 0) through each distinct score, without collinear interior points.

    A point is dropped when the counts entering it equal the counts leaving
    it (zero second differences); the first and last points always stay.
    """
    scored, by, dropped = _groups(scored, by)
    return _finish(_roc_curve(scored, by, label, score), dropped)


def _roc_curve(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    by = list(by)
    s, n = _score_counts(scored, by, label, score)
    s = s.filter((F.col("P") > 0) & (F.col("N") > 0)).persist()
    nxt = s.select(*by, (F.col("ordinal") - 1).alias("ordinal"), F.col("pos").alias("__npos"), F.col("neg").alias("__nneg"))
    joined = s.join(nxt, by + ["ordinal"], "left")
    keep = F.col("__npos").isNull() | (F.col("__npos") != F.col("pos")) | (F.col("__nneg") != F.col("neg"))
    kept = joined.filter(keep).select(*by, "score", "cum_pos", "cum_neg", "P", "N")
    renum = running_sums_desc(kept, "score", {"ordinal": F.lit(1)}, by, total_rows=n)
    points = renum.select(
        *by,
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    origin = s.select(*by).distinct().select(
        *by, F.lit(0).alias("ordinal"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def model_summary(scored: DataFrame, by: Sequence[str] = ("model",), label: str = "label", score: str = "score", prediction: str = "prediction") -> DataFrame:
    """One line per model: AUC, average precision, class-1 precision and recall.

    AUC and average precision come from one shared table of per-score counts.
    """
    by = list(by)
    counts = score_counts(scored, by, label, score)
    both = counts.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("__w"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("__a"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    both = both.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__w") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("__a") / F.col("P")).alias("average_precision"),
    )
    rep = classification_report(scored, by, label, prediction).filter(F.col("row") == "1").select(*by, "precision", "recall")
    return both.join(rep, by).select(*by, "roc_auc", "average_precision", "precision", "recall")


RISK_EDGES = (0.3, 0.7)


def risk_level(score: Column, edges: tuple[float, float] = RISK_EDGES) -> Column:
    """'low' below the first edge, 'high' from the second."""
    return F.when(score < edges[0], "low").when(score < edges[1], "medium").otherwise("high")


def risk_segments(scored: DataFrame, edges: tuple[float, float] = RISK_EDGES, by: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Low / medium / high risk groups by score with size, positives, rate and mean score."""
    by = list(by)
    seg = risk_level(F.col(score), edges)
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*by, seg.alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(label) == 1).alias("positives"),
            F.avg(F.col(score)).alias("mean_score"),
        )
        .select(*by, "segment", "n", "positives", (F.col("positives") / F.col("n")).alias("rate"), "mean_score")
    )
