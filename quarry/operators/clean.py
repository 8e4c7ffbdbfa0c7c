"""Cleaning: strict parsing, dropping incomplete rows, labels, roles and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import parse_decimal
from quarry.operators.stats import exact_median


def coerce_numeric(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Parse text columns as decimal numbers; anything else becomes null."""
    return df.select(*keep, *[parse_decimal(F.col(c)).alias(c) for c in columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where none of the columns is null."""
    return df.na.drop("any", subset=list(columns) if columns else None)


def threshold_label(value: F.Column) -> F.Column:
    """1 when the value is above 0, else 0; null stays null."""
    return F.when(value.isNull(), F.lit(None).cast("int")).when(value > 0, F.lit(1)).otherwise(F.lit(0))


def map_label(value: F.Column, positive: str = "Yes", negative: str = "No") -> F.Column:
    """1 for exactly `positive`, 0 for exactly `negative`, null for anything else."""
    return F.when(value == F.lit(positive), F.lit(1)).when(value == F.lit(negative), F.lit(0))


def column_roles(schema: T.StructType, exclude: Sequence[str] = ()) -> list[tuple[str, str, int]]:
    """(column, 'numeric' | 'categorical', 1-based position) from the schema alone."""
    out = []
    pos = 0
    for f in schema.fields:
        if f.name in exclude:
            continue
        pos += 1
        if isinstance(f.dataType, T.NumericType):
            out.append((f.name, "numeric", pos))
        elif isinstance(f.dataType, T.StringType):
            out.append((f.name, "categorical", pos))
    return out


def impute_mode(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the column's most frequent value (smallest value on ties).

    Adds `filled`, the number of fields filled in the row. The modes are one
    aggregate pass; applying them is a projection with literals.
    """
    cols = list(columns)
    # Adding 0.0 folds -0.0 into 0.0, so equal numbers count as one value.
    modes = df.agg(*[F.mode(F.col(c) + F.lit(0.0), True).alias(c) for c in cols]).first()
    filled = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return df.select(
        *keep,
        *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) if modes[c] is not None else F.col(c) for c in cols],
        filled.cast("int").alias("filled"),
    )


def impute_median(df: DataFrame, column: str, median: float | None = None, flag: str = "imputed") -> tuple[DataFrame, float | None]:
    """Fill nulls in a numeric column with its exact median (fitted here unless given)."""
    if median is None:
        median = exact_median(df, column)
    fill = F.lit(median).cast("double") if median is not None else F.lit(None).cast("double")
    out = df.withColumn(flag, F.col(column).isNull()).withColumn(column, F.coalesce(F.col(column), fill))
    return out, median


def with_record_key(df: DataFrame, key: str) -> DataFrame:
    """Give rows without a key a text key made from their values; equal rows are numbered.

    Equal rows are counted and written out again with their numbers, so the
    keys do not depend on the order of the rows and no task sorts a large
    group of copies.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    numbered = copies.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__n"))).alias("__copy"))
    return numbered.select(F.md5(F.to_json(F.struct(*df.columns, "__copy"))).alias(key), *df.columns)
