"""Dealing rows to shards by jump consistent hashing.

A row's key and the number of shards decide its shard; no table of ranges or
rings is kept. When a shard is appended, a row either stays where it is or moves
to the new shard, and only as many move as that shard needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

SHARDS = 24
# What a row takes in a shard besides its text.
ROW_BYTES = 8
# The generator of the published method: a 64-bit linear congruence.
_FACTOR = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to shards - 1, of each 64-bit key.

    As shards are added one by one, a key moves to each new one with the
    probability 1 / (number of shards). Rather than tossing that coin for every
    number, a key draws the next number at which it moves.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    found = np.zeros(len(keys), dtype=np.int64)
    going, state = np.arange(len(keys)), keys.astype(np.uint64)
    while len(going):
        state = state * _FACTOR + np.uint64(1)
        draw = ((state >> np.uint64(33)) + np.uint64(1)).astype(np.float64) / 2.0**31
        following = np.floor((found[going] + 1) / draw)
        moves = following < shards
        going, state = going[moves], state[moves]
        found[going] = following[moves].astype(np.int64)
    return found.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; a key's text form decides."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(dtype=np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key.cast("string")))


def _stable_key(key_col: str, text_col: str) -> Column:
    return F.coalesce(F.col(key_col).cast("string"), F.col(text_col).cast("string"), F.lit(""))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each row goes: key, size, text_crc32, shard, slot and grown_shard.

    size is the text's UTF-8 bytes and ROW_BYTES; a null text counts as empty.
    grown_shard is the shard once one more is appended. slot numbers the rows of
    a shard from 0 without gaps, in the order in which docs is stored. Rows
    without a key go by their text. Repeated rows share a shard and have a slot
    each. Other columns are not read.
    """
    text, key = F.coalesce(F.col(text_col), F.lit("")), _stable_key(key_col, text_col)
    placed = docs.select(
        F.col(key_col),
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
    )
    placed = written(placed, "shards")
    # A shard's rows are numbered within each part of the input, so no task holds a whole shard.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(key_col, "text_crc32")) - 1
    slotted = placed.withColumn("within", within).join(starts, ["shard", "part"])
    return slotted.select(key_col, "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key_col: str = "doc_id", text_col: str = "text", files: int = 1) -> str:
    """Write docs under path, a folder per shard with about `files` Parquet files; returns the folders' column.

    The column is called shard, with underscores in front where docs has one of
    that name. path must not exist yet. Rows are dealt to a shard's files in
    turn, so a key that many rows share fills no single file.
    """
    name = "shard"
    while name.lower() in map(str.lower, docs.columns):
        name = "_" + name
    dealt = docs.withColumn(name, shard_of(_stable_key(key_col, text_col), shards))
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(files))
    dealt.repartition(shards * files, name, spread).write.partitionBy(name).parquet(path)
    return name


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard among 25."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
