"""Shared steps: document keys, written intermediate tables and block counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder

# Documents without a number have keys below this one, which sort before all others.
LEAST_ID = -(2**62)


def key_columns(id_col: str, text_col: str) -> list[Column]:
    """Two columns, key_id and key_text, that tell documents apart.

    The number alone would do for clean tables. The text's hash keeps apart
    documents that share a number, and a longer one stands for a missing number.
    Rows repeated exactly share a key and are treated as one document that is
    reported once per row. Numbers below LEAST_ID count as missing.
    """
    number = F.col(id_col).cast("bigint")
    unnumbered = F.xxhash64(F.col(text_col)).bitwiseAND(F.lit(2**62 - 1)) + F.lit(-(2**63))
    return [
        F.when(number >= LEAST_ID, number).otherwise(unnumbered).alias("key_id"),
        F.hash(F.col(text_col)).alias("key_text"),
    ]


KEY = ["key_id", "key_text"]


def short_keys(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """key_columns for keys that travel with many rows: the text's hash is left at 0 if numbers alone tell documents apart."""
    number = F.col(id_col).cast("bigint").alias("number")
    unclear = docs.groupBy(number).agg(F.count("*").alias("n")).filter(f"n > 1 or number is null or number < {LEAST_ID}")
    keys = key_columns(id_col, text_col)
    return [keys[0], F.lit(0).alias("key_text")] if unclear.isEmpty() else keys


def own_id(name: str) -> Column:
    """The document number behind key_id."""
    return F.when(F.col("key_id") >= LEAST_ID, F.col("key_id")).alias(name)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df as a Parquet table in the shared folder and read it back.

    Cuts the lineage: a lost executor costs no earlier stage, and every later
    use reads the same rows. Each call has a folder of its own.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks_for(rows: int, per_block: int) -> int:
    """How many blocks hold `rows` rows at about per_block each; 1 at least."""
    return max(1, math.ceil(rows / per_block))
