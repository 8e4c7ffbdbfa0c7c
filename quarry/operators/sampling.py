"""Reproducible sampling, stratified splits, folds and undersampling.

Every choice is driven by a keyed hash of (seed, purpose, key), so results
depend only on the seed and the rows, never on partitioning or file layout.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import keyed_hash
from quarry.functions.hashing import HASH_BITS
from quarry.operators.ordering import hash_positions


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class. A label has few values, so the result is a small dict."""
    rows = df.groupBy(label).count().collect()
    return {r[label]: r["count"] for r in rows}


def split_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: the test part holds ceil(share x n) rows, and the
    training rows go to classes by their shares, floors first, then the
    largest remainders (ties to the smaller class value)."""
    n = sum(counts.values())
    share = Fraction(str(test_share))
    n_test = math.ceil(share * n)
    n_train = n - n_test
    train = {c: (n_train * k) // n if n else 0 for c, k in counts.items()}
    rema = sorted(counts, key=lambda c: (-(Fraction(n_train * counts[c], n) - train[c]) if n else 0, c))
    left = n_train - sum(train.values())
    for c in rema[:left]:
        train[c] += 1
    return {c: counts[c] - train[c] for c in counts}


def stratified_split(df: DataFrame, key: str, label: str, test_share: float, seed: int = 42, name: str = "part") -> DataFrame:
    """Add part = 'train' or 'test', keeping the class shares exactly."""
    counts = class_counts(df, label)
    quotas = split_quotas(counts, test_share)
    hashed = df.withColumn("__h", keyed_hash(seed, "split", F.col(key)))
    pos = hash_positions(hashed, "__h", by=[label], tiebreak=[key], name="__pos", total_rows=sum(counts.values()))
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return pos.withColumn(name, F.when(F.col("__pos") < quota, "test").otherwise("train")).drop("__h", "__pos")


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Add fold = 1..folds. Classes are laid end to end in hash order and dealt
    round-robin, so fold sizes and per-class counts each differ by at most 1."""
    counts = class_counts(df, label)
    offset, offsets = 0, {}
    for c in sorted(counts, key=lambda v: (v is None, v)):
        offsets[c] = offset
        offset += counts[c]
    hashed = df.withColumn("__h", keyed_hash(seed, "folds", F.col(key)))
    pos = hash_positions(hashed, "__h", by=[label], tiebreak=[key], name="__pos", total_rows=offset)
    off = F.lit(0)
    for c, o in offsets.items():
        off = F.when(F.col(label) == F.lit(c), F.lit(o)).otherwise(off)
    return pos.withColumn(name, (F.pmod(F.col("__pos") + off, F.lit(folds)) + 1).cast("int")).drop("__h", "__pos")


def sample_exact(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly n rows without replacement (all rows when there are fewer).

    The n rows with the smallest keyed hash are taken. A hash threshold a few
    standard deviations above the expected n-th value first cuts the table
    to about n candidates, so the final ordered take moves only those rows
    rather than n rows from every task.
    """
    total = df.count()
    if total <= n:
        return df
    hashed = df.withColumn("__h", keyed_hash(seed, "sample", F.col(key)))
    p = n / total
    margin = 6.0
    while True:
        cut = min(1.0, p + margin * math.sqrt(p * (1 - p) / total) + 16.0 / total)
        threshold = int(cut * 2**HASH_BITS)
        candidates = hashed.filter(F.col("__h") < F.lit(threshold))
        if cut >= 1.0 or candidates.count() >= n:
            break
        margin *= 2
    return candidates.orderBy("__h", key).limit(n).drop("__h")


def undersample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Every row of the rarer class plus as many hash-chosen rows of each other class."""
    counts = class_counts(df, label)
    minority = min(counts.values())
    hashed = df.withColumn("__h", keyed_hash(seed, "undersample", F.col(key)))
    pos = hash_positions(hashed, "__h", by=[label], tiebreak=[key], name="__pos", total_rows=sum(counts.values()))
    return pos.filter(F.col("__pos") < minority).drop("__h", "__pos")
