"""Descriptive statistics: correlations, summaries, exact medians and approximate quantiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_sums_desc
from quarry.session import materialize


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per column, between two values by linear interpolation.

    Nulls and NaN are left out; a column without values has no row. Equal
    values are counted first; running counts over ranges of values then give
    each value its ranks, so no task holds a whole column.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(F.explode(cells).alias("c")).select("c.*").filter("value is not null and not isnan(value)")
    counts = materialize(values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    # One row per column.
    totals = F.broadcast(counts.groupBy("column").agg(F.sum("n").alias("total")))
    placed = running_sums_desc(counts, "value", {"at_least": F.col("n")}, ["column"]).join(totals, "column")
    first = F.col("total") - F.col("at_least")
    picks = []
    for name, p in probs.items():
        place = F.lit(p) * (F.col("total") - 1)
        for end, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            picks.append(F.max(F.when((first <= rank) & (rank < first + F.col("n")), F.col("value"))).alias(f"{name}_{end}"))
        picks.append(F.max(place - F.floor(place)).alias(f"{name}_part"))
    ends = placed.groupBy("column").agg(*picks)

    def between(name: str):
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        return F.when(low == high, low).otherwise(low + (high - low) * F.col(f"{name}_part")).alias(name)

    return ends.select("column", *[between(name) for name in probs])


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median (mean of the middle pair for an even count) over non-null values."""
    row = exact_quantiles(df, [column], {"median": 0.5}).first()
    return row["median"] if row else None


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair (a, b), diagonal included, over rows that have both values.

    Values are centred on their column's mean. Each task adds up one matrix
    of products over its Arrow batches and passes on one row per pair. r is null
    when either column is constant over the pair's rows; NaN counts as missing.
    """
    cols = list(columns)
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = numbers.agg(*[F.avg(F.nanvl(c, F.lit(None).cast("double"))).alias(c) for c in cols]).first()
    centre = np.array([m if m is not None else 0.0 for m in means])

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, low, high = None, np.inf, -np.inf
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            if not len(x):
                continue
            seen = ~np.isnan(x)
            both = seen.astype(np.float64)
            z = np.where(seen, x - centre, 0.0)
            part = np.stack([both.T @ both, z.T @ both, (z * z).T @ both, z.T @ z])
            sums = part if sums is None else sums + part
            # Extremes of column a over the rows that also have column b.
            pairs = [seen & seen[:, [b]] for b in range(len(cols))]
            low = np.minimum(low, np.stack([np.where(p, x, np.inf).min(axis=0) for p in pairs], axis=1))
            high = np.maximum(high, np.stack([np.where(p, x, -np.inf).max(axis=0) for p in pairs], axis=1))
        if sums is not None:
            n, total, square, product = sums
            yield pd.DataFrame(
                {
                    "a": np.repeat(cols, len(cols)), "b": np.tile(cols, len(cols)), "n": n.ravel(),
                    "x": total.ravel(), "y": total.T.ravel(), "xx": square.ravel(), "yy": square.T.ravel(), "xy": product.ravel(),
                    "x_low": low.ravel(), "x_high": high.ravel(), "y_low": low.T.ravel(), "y_high": high.T.ravel(),
                }
            )

    added = ["n", "x", "y", "xx", "yy", "xy"]
    schema = "a string, b string, " + ", ".join(f"{c} double" for c in [*added, "x_low", "x_high", "y_low", "y_high"])
    sums = (
        numbers.mapInPandas(products, schema)
        .groupBy("a", "b")
        .agg(*[F.sum(c).alias(c) for c in added], *[F.min(c).alias(c) for c in ("x_low", "y_low")], *[F.max(c).alias(c) for c in ("x_high", "y_high")])
    )
    spread = F.expr("sqrt(xx - x * x / nullif(n, 0)) * sqrt(yy - y * y / nullif(n, 0))")
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.expr("xy - x * y / nullif(n, 0)") / spread)))
    return sums.select("a", "b", F.when(F.expr("n > 0 and x_low < x_high and y_low < y_high"), r).alias("r"))


def summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact p25 / median / p75 (linear interpolation) and max per column."""
    cols = list(columns)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
            ).alias(c)
        )
    whole = df.agg(*aggs).select(F.explode(F.array(*[F.col(c) for c in cols])).alias("e")).select("e.*")
    quartiles = exact_quantiles(df, cols, {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return whole.join(quartiles, "column", "left").select("column", "count", "mean", "std", "min", "p25", "median", "p75", "max")


def approx_summary_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Exact count, min and max with approximate quantiles, in one pass over the table.

    percentile_approx keeps a bounded sketch per column per task; with the
    given accuracy, each returned value's rank is within n / accuracy of
    the exact rank.
    """
    cols = list(columns)
    probs = list(probs)
    aggs = []
    for c in cols:
        x = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]), accuracy).alias(f"{c}__q"),
        ]
    row = df.agg(*aggs)
    names = [f"p{round(p * 100):02d}" for p in probs]
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__min").alias("min"),
            *[F.col(f"{c}__q")[i].alias(n) for i, n in enumerate(names)],
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def log_bins(amount: F.Column, bins: int = 10) -> F.Column:
    """Decade bin 0..bins-1: [0, 10) is 0, [10, 100) is 1, ...; negatives in 0, the top bin open-ended."""
    decade = F.floor(F.log10(F.when(amount >= 10, amount))).cast("int")
    return F.when(amount < 10, F.lit(0)).otherwise(F.least(decade, F.lit(bins - 1)))
