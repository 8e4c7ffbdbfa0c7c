"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(a, b), root being the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Groups shrink
    to stars in a few turns, also along chains. Minima combine before the
    shuffle, joins on a much-linked node can be split, and each turn's links are
    written to the shared folder.
    """
    now = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _signature(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        handed = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        handed = handed.union(low.filter("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = handed.groupBy("a").agg(F.min("b").alias("m"))
        pulled = handed.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = written(pulled.union(least).distinct(), "links")
        before, state = state, _signature(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
