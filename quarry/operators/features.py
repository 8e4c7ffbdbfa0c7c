"""Feature preparation: standardisation, one-hot encoding, assembly and SMOTE.

Fitting is separate from applying. A fitted state is a handful of numbers
per column (means, deviations, category lists), computed by one aggregate
pass; applying it is a narrow projection with literals, which keeps the
expressions inside whole-stage code generation and works on streams too.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import keyed_hash, unit_interval
from quarry.operators.common import literal_array
from quarry.operators.neighbors import nearest_neighbors
from quarry.operators.ordering import hash_positions


@dataclass
class Scaler:
    """Mean and population deviation per column; a zero deviation scales by 1."""

    columns: list[str]
    means: dict[str, float | None]
    sds: dict[str, float | None]

    def column(self, c: str, null_as_zero: bool = False) -> Column:
        mean, sd = self.means[c], self.sds[c]
        if mean is None:
            z = F.lit(None).cast("double")
        else:
            z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd if sd else 1.0)
        return F.coalesce(z, F.lit(0.0)) if null_as_zero else z

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*keep, *[self.column(c).alias(c) for c in self.columns])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.means[c], self.sds[c]) for c in self.columns]
        return spark.createDataFrame(rows, "column string, mean double, sd double")

    def to_json(self) -> str:
        return json.dumps({"columns": self.columns, "means": self.means, "sds": self.sds})


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Mean and population standard deviation of each column over non-null values."""
    cols = list(columns)
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Scaler(cols, {c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})


@dataclass
class OneHot:
    """Fitted categories of each encoded column, in code-point order.

    With keep_null, a null value is a category of its own, placed first.
    A value not seen in fitting encodes as all zeros.
    """

    columns: list[str]
    categories: dict[str, list]
    keep_null: bool = False
    names: list[str] = field(default_factory=list)

    def vector(self, c: str) -> Column:
        """0/1 entries by category; the expression does not grow with their number."""
        values = self.categories[c]
        place = F.coalesce(F.array_position(literal_array(values), F.col(c).cast("string")), F.lit(0)).cast("int")
        if None in values:
            place = F.when(F.col(c).isNull(), F.lit(values.index(None) + 1)).otherwise(place)
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        hit = F.concat(zeros(place - 1), F.array(F.lit(1.0)), zeros(F.lit(len(values)) - place))
        return F.when(place > 0, hit).otherwise(zeros(F.lit(len(values))))

    def feature_names(self, c: str, sep: str = "=") -> list[str]:
        return [f"{c}{sep}{'null' if v is None else v}" for v in self.categories[c]]


def _code_point_key(v):
    return (0, "") if v is None else (1, [ord(ch) for ch in v])


def fit_one_hot(df: DataFrame, columns: Sequence[str], keep_null: bool = False) -> OneHot:
    """Distinct values of each column, as text, and whether nulls occur, from one aggregate pass.

    The values come to the driver. They are as many as the entries of every
    encoded row, which each task holds for many rows at once.
    """
    cols = list(columns)
    if not cols:
        return OneHot([], {}, keep_null)
    aggs = []
    for c in cols:
        aggs += [F.collect_set(F.col(c).cast("string")).alias(f"v_{c}"), F.max(F.col(c).isNull().cast("int")).alias(f"n_{c}")]
    row = df.agg(*aggs).first()
    cats = {}
    for c in cols:
        vals = list(row[f"v_{c}"] or [])
        if keep_null and row[f"n_{c}"]:
            vals.append(None)
        cats[c] = sorted(vals, key=_code_point_key)
    return OneHot(cols, cats, keep_null)


def concat_arrays(parts: Sequence[Column]) -> Column:
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def assemble(encoder: OneHot | None, scaler: Scaler | None, encoded_first: bool = True, null_as_zero: bool = True):
    """The feature-vector expression and its ordered feature names."""
    enc_parts, enc_names = [], []
    if encoder is not None:
        for c in encoder.columns:
            enc_parts.append(encoder.vector(c))
            enc_names += encoder.feature_names(c)
    num_parts, num_names = [], []
    if scaler is not None:
        num_parts.append(F.array(*[scaler.column(c, null_as_zero) for c in scaler.columns]))
        num_names += list(scaler.columns)
    parts = enc_parts + num_parts if encoded_first else num_parts + enc_parts
    names = enc_names + num_names if encoded_first else num_names + enc_names
    return concat_arrays(parts), names


def smote(
    df: DataFrame,
    key: str,
    label: str,
    features: str = "features",
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Oversample the rarer class with synthetic rows until the classes are equal.

    Each synthetic row is x + u (y - x): x a minority row, y one of its k
    nearest minority rows (x itself excluded by key, ties by key), u in
    [0, 1). The deficit is generated by spark.range, so any number of rows
    is spread over tasks. Synthetic row j takes base row j mod m (m minority
    rows, in keyed-hash order), so bases are used evenly, and draws the
    neighbour rank and u from keyed hashes of j. Output keeps every input row
    (synthetic false) and adds the new rows with a null key.
    """
    from quarry.operators.sampling import class_counts

    counts = class_counts(df, label)
    if len(counts) != 2:
        raise ValueError("SMOTE needs exactly two classes")
    minority_label = min(counts, key=lambda c: (counts[c], c))
    m = counts[minority_label]
    deficit = max(counts.values()) - m
    if m < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, found {m}")
    spark = df.sparkSession
    originals = df.select(key, features, label, F.lit(False).alias("synthetic"))
    if deficit == 0:
        return originals
    minority = df.filter(F.col(label) == F.lit(minority_label)).select(key, features)
    hashed = minority.withColumn("__h", keyed_hash(seed, "smote-base", F.col(key)))
    based = hash_positions(hashed, "__h", tiebreak=[key], name="__base", total_rows=m).drop("__h")
    nbrs = nearest_neighbors(minority, minority, k, key, key, features, exclude_same_key=True)
    nbrs = nbrs.select(F.col("query_key").alias(key), "rank", F.col("neighbor_features").alias("__y"))
    plan = spark.range(deficit).select(
        F.col("id").alias("__j"),
        F.pmod(F.col("id"), F.lit(m)).alias("__base"),
        (F.pmod(keyed_hash(seed, "smote-neighbor", F.col("id")), F.lit(k)) + 1).cast("int").alias("rank"),
        unit_interval(seed, "smote-gap", F.col("id")).alias("__u"),
    )
    synth = plan.join(based, "__base").join(nbrs, [key, "rank"])
    synth = synth.select(
        F.lit(None).cast(df.schema[key].dataType).alias(key),
        F.zip_with(F.col(features), F.col("__y"), lambda x, y: x + F.col("__u") * (y - x)).alias(features),
        F.lit(minority_label).cast(df.schema[label].dataType).alias(label),
        F.lit(True).alias("synthetic"),
    )
    return originals.unionByName(synth)

