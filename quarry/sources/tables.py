"""Named Parquet tables in a folder, and de-duplication of landed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read '<folder>/<name>.parquet'; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies.

    dropDuplicates on the key keeps every other column with first(), which
    the optimizer prunes to the columns the query reads, so the scan stays
    narrow. Partial de-duplication runs in every task before the shuffle, so
    a key held by a third of all rows collapses to one row per task first.
    """
    return df.dropDuplicates([key])
