"""Global positions and running sums without a single-partition window.

A window ordered over a whole table (or partitioned only by a binary label
or a model name) runs in one or two tasks. Instead, rows are cut into ordered
buckets, each bucket is totalled, the cumulative offsets of the bucket totals
(a table of groups x buckets rows) are joined back, and the window runs
inside each bucket. Every task then holds about one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import HASH_BITS

# Rows per bucket to aim for; a bucket is what one window task holds.
BUCKET_ROWS = 500_000


def _running(
    df: DataFrame,
    by: list[str],
    bucket: str,
    order: list[Column],
    sums: dict[str, Column],
    bucket_desc: bool,
) -> DataFrame:
    tmp = {name: f"__v_{name}" for name in sums}
    valued = df.select("*", *[expr.alias(tmp[name]) for name, expr in sums.items()])
    totals = valued.groupBy(*by, bucket).agg(*[F.sum(tmp[n]).alias(f"__t_{n}") for n in sums])
    bucket_order = F.desc(bucket) if bucket_desc else F.asc(bucket)
    before = Window.partitionBy(*by).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, bucket, *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in sums]
    )
    # The window below needs the same partitioning, so this join adds no shuffle of the rows; small offsets are broadcast at run time.
    joined = valued.join(offsets, [*by, bucket], "left")
    inside = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *df.columns,
        *[(F.sum(tmp[n]).over(inside) + F.col(f"__o_{n}")).alias(n) for n in sums],
    )
    return out


def hash_positions(
    df: DataFrame,
    hash_col: str,
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    name: str = "position",
    total_rows: int | None = None,
) -> DataFrame:
    """0-based position of each row in ascending order of a uniform 60-bit hash, within `by`.

    Buckets are hash prefixes, so they are balanced whatever the skew of `by`.
    """
    by = list(by)
    n = total_rows if total_rows is not None else df.count()
    bits = max(0, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS))) if n > BUCKET_ROWS else 0
    bits = min(bits, 24)
    bucketed = df.withColumn("__bucket", F.shiftright(F.col(hash_col), HASH_BITS - bits) if bits else F.lit(0))
    order = [F.asc(hash_col)] + [F.asc(t) for t in tiebreak]
    out = _running(bucketed, by, "__bucket", order, {name: F.lit(1)}, False)
    return out.withColumn(name, (F.col(name) - 1).cast("bigint")).drop("__bucket")


def running_sums_desc(
    df: DataFrame,
    order_col: str,
    sums: dict[str, Column],
    by: Sequence[str] = (),
    total_rows: int | None = None,
) -> DataFrame:
    """Inclusive running sums in descending order of a numeric column, within `by`.

    The values of order_col must be distinct within a group (aggregate ties
    first). Buckets come from approximate quantiles of order_col, so they
    follow the data's own distribution.
    """
    by = list(by)
    n = total_rows if total_rows is not None else df.count()
    n_buckets = max(1, math.ceil(n / BUCKET_ROWS))
    if n_buckets == 1:
        bucketed = df.withColumn("__bucket", F.lit(0.0))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))))
        splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol=order_col, outputCol="__bucket", handleInvalid="keep")
        bucketed = bucketizer.transform(df.withColumn(order_col, F.col(order_col).cast("double")))
    out = _running(bucketed, by, "__bucket", [F.desc(order_col)], sums, True)
    return out.drop("__bucket")
