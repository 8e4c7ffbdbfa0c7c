"""Spread along timed transfers: what can be reached, and when at the earliest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def earliest_arrivals(starts: DataFrame, moves: DataFrame) -> DataFrame:
    """(node, at, via): every node reached, its earliest time and the move that brings it.

    starts and moves have columns via, at and target; moves also have source. A move
    carries on what has reached its source before it, strictly. Each round follows
    the moves of nodes whose time got earlier in the last one, so it ends after the
    longest trail that improves anything, and circles end by themselves. Of moves
    at the same time the smallest via counts.
    """
    moves = materialize(moves.filter("source is not null and target is not null").select("via", "at", "source", "target"))
    first = lambda rows: rows.groupBy("node").agg(F.min(F.struct("at", "via")).alias("arrival"))
    reached = materialize(first(starts.filter("target is not null").select(F.col("target").alias("node"), "at", "via")).withColumn("earlier", F.lit(True)))
    while not reached.filter("earlier").isEmpty():
        news = reached.filter("earlier").select(F.col("node").alias("source"), F.col("arrival.at").alias("since"))
        carried = first(moves.join(news, "source").filter("at > since").select(F.col("target").alias("node"), "at", "via"))
        known = reached.select("node", F.col("arrival").alias("before"))
        both = known.join(carried, "node", "full")
        earliest = F.least(F.col("before"), F.col("arrival"))
        earlier = F.col("before").isNull() | (F.col("arrival.at") < F.col("before.at"))
        reached = materialize(both.select("node", earliest.alias("arrival"), F.coalesce(earlier, F.lit(False)).alias("earlier")))
    return reached.select("node", "arrival.at", "arrival.via")
