"""Monthly forecasts from counts per category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_forecast(counts: DataFrame, year: int, prior: float = 100.0) -> DataFrame:
    """Expected number per category and month of `year`, from the years before it.

    `counts` holds one row per category, year and month (1 to 12). The last
    year's total is spread over the months by the category's own past
    shares, drawn towards those of all categories with the weight of `prior`
    requests, so that a rare category does not repeat last year's chance.
    A category without a past is expected to have none.
    """
    past = counts.filter(F.col("year") < year)
    shared = past.groupBy("month").agg(F.sum("count").alias("n")).select("month", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("usual"))
    own = past.groupBy("category", "month").agg(F.sum("count").alias("own"))
    totals = past.groupBy("category").agg(
        F.sum("count").alias("total"), F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("count"))), F.lit(0)).alias("level")
    )
    months = counts.select("category").distinct().select("category", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    joined = months.join(totals, "category", "left").join(own, ["category", "month"], "left").join(shared, "month", "left")
    share = (F.coalesce("own", F.lit(0)) + prior * F.coalesce("usual", F.lit(0.0))) / (F.col("total") + prior)
    return joined.select("category", F.lit(year).alias("year"), "month", F.coalesce(F.col("level") * share, F.lit(0.0)).alias("forecast"))
