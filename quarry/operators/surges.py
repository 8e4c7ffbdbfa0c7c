"""Days that stand out from the two weeks before them, by sentiment and by words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# Compound scores have four decimals; as whole numbers their sums are exact.
SCORE_UNIT = 10_000


def _day(date: Column) -> Column:
    return F.unix_date(date)


def sentiment_surges(scored: DataFrame, words: DataFrame, days: int = 14, top: int = 5) -> DataFrame:
    """Per date: n, mean_compound, its change against the `days` days before, how surprising that is, and the words that rose.

    scored has a row per post with post_date and compound, words one per post
    and word with post_date and word. surprise is the change in standard errors of
    a day's mean, as the posts before would have it. A word rises by the share of
    posts that hold it. Days and words are counted first; windows run over those
    counts, by day or by day of one word.
    """
    units = F.round(F.col("compound") * SCORE_UNIT).cast("bigint")
    daily = scored.groupBy("post_date").agg(F.count(F.lit(1)).alias("n"), F.avg("compound").alias("mean_compound"), F.sum(units).alias("s"), F.sum((units * units).cast("decimal(38,0)")).alias("q"))
    before = Window.orderBy(_day(F.col("post_date"))).rangeBetween(-days, -1)
    earlier = [F.sum(c).over(before).alias(f"{c}0") for c in ("n", "s", "q")]
    daily = materialize(daily.select("*", *earlier))
    change = F.when(F.col("n0") > 0, F.col("mean_compound") - F.col("s0") / F.col("n0") / SCORE_UNIT)
    spread = F.col("n0").cast("decimal(18,0)") * F.col("q0") - F.col("s0").cast("decimal(19,0)") * F.col("s0")
    deviation = F.sqrt(spread.cast("double")) / F.col("n0") / SCORE_UNIT
    surprise = F.when(spread > 0, change * F.sqrt("n") / deviation)

    counts = words.groupBy("word", "post_date").agg(F.count(F.lit(1)).alias("c"))
    same_word = Window.partitionBy("word").orderBy(_day(F.col("post_date"))).rangeBetween(-days, -1)
    counts = counts.withColumn("c0", F.coalesce(F.sum("c").over(same_word), F.lit(0)))
    risen = counts.join(daily.filter("n0 > 0").select("post_date", "n", "n0"), "post_date")
    # Within a day all shares have the same denominators, so the numerators decide.
    rise = F.col("c").cast("decimal(18,0)") * F.col("n0") - F.col("c0").cast("decimal(18,0)") * F.col("n")
    rank = F.row_number().over(Window.partitionBy("post_date").orderBy(F.desc("rise"), "word"))
    best = risen.select("post_date", "word", rise.alias("rise")).filter("rise > 0").withColumn("rank", rank).filter(F.col("rank") <= top)
    listed = best.groupBy("post_date").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"]).alias("words"))
    found = F.when(F.col("n0") > 0, F.coalesce("words", F.array().cast("array<string>")))
    return daily.join(listed, "post_date", "left").select(
        F.col("post_date").alias("date"), "n", "mean_compound", change.alias("change"), surprise.alias("surprise"), found.alias("words")
    )
