"""How long customers stay, from those who left and those who are still there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leaving_rates(rows: DataFrame, group: str, time: str, left: str) -> DataFrame:
    """group, time and rate: of those who stayed for at least that time, the share that left at it.

    rows has one row per customer: the time stayed so far, and left, which is 1 if it
    ended then. Customers are counted per time first; the running counts are over
    those few rows.
    """
    counts = rows.groupBy(group, time).agg(F.count(F.lit(1)).alias("n"), F.sum(left).alias("left"))
    onward = Window.partitionBy(group).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("at_risk", F.sum("n").over(onward)).filter("left > 0").select(group, time, (F.col("left") / F.col("at_risk")).alias("rate"))


def expected_months(rows: DataFrame, group: str, time: str, left: str, ahead: int) -> DataFrame:
    """group, time and expected_months: how many of the next `ahead` months a customer at that time will stay.

    The chance to stay k more months is the product of the chances not to leave
    at each time on the way (Kaplan and Meier). Past the longest time seen nobody
    leaves.
    """
    rates = leaving_rates(rows, group, time, left)
    # A rate touches the customers up to `ahead` months before it.
    coming = rates.select(group, F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("k"), F.col(time).alias("at"), "rate")
    coming = coming.groupBy(group, (F.col("at") - F.col("k")).alias(time)).agg(F.map_from_entries(F.collect_list(F.struct("k", "rate"))).alias("rates"))
    stages = rows.filter(F.col(left) == 0).select(group, time).distinct().join(coming, [group, time], "left")

    def month(state: F.Column, k: F.Column) -> F.Column:
        stays = state["stays"] * (1 - F.coalesce(F.try_element_at("rates", k), F.lit(0.0)))
        return F.struct(stays.alias("stays"), (state["months"] + stays).alias("months"))

    start = F.struct(F.lit(1.0).alias("stays"), F.lit(0.0).alias("months"))
    total = F.aggregate(F.sequence(F.lit(1), F.lit(ahead)), start, month, lambda state: state["months"])
    return stages.select(group, time, total.alias("expected_months"))
