"""Small shared helpers: ranking small result tables, size-checked broadcast, unpivot."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Side tables whose rows take no more than this, written out as text, may be copied to every task.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a side table only after adding up its size; else leave the join to the planner."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in the given order.

    Meant for result tables that are already small (one row per category,
    or the output of a top-k), where one ordered partition costs nothing.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first k rows in the given order, numbered from 1.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its own
    k best rows, so only k rows per task ever move.
    """
    return ranked(df.orderBy(*order).limit(k), order, name)


def literal_array(values: Sequence, kind: str = "string") -> Column:
    """A constant array, one expression however many values it has."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Columns to rows: one (name, value) row per listed column."""
    return df.unpivot(list(ids), list(columns), name, value)
