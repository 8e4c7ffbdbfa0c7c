"""Retweets traced to the posts they spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import post_instant
from quarry.session import materialize

# 'RT @name: ' and the repeated text, which may have been cut short.
RETWEET = r"(?s)\ART @([A-Za-z0-9_]+): (.+)\z"


def retweet_sources(posts: DataFrame) -> DataFrame:
    """(post_id, source) of each retweet whose source is among the posts.

    The source is the named user's earliest post that begins with the
    retweeted text, if it is earlier than the retweet. As only the earliest can
    be the source, a user's posts are cut to the lengths at which that user is
    retweeted and grouped by the cut text; no two posts are compared.
    """
    timed = posts.select("post_id", "content", F.col("user.username").alias("name"), post_instant(F.col("date")).alias("at"))
    timed = timed.filter("at is not null and content is not null")
    retweets = (
        timed.filter(F.col("content").rlike(RETWEET))
        .select("post_id", "at", F.regexp_extract("content", RETWEET, 1).alias("name"), F.regexp_extract("content", RETWEET, 2).alias("text"))
    )
    lengths = retweets.groupBy("name").agg(F.collect_set(F.length("text")).alias("lengths"))
    cut = timed.join(lengths, "name").select(
        "name", "post_id", "at", "content", F.explode(F.filter("lengths", lambda n: n <= F.length("content"))).alias("n")
    )
    first = cut.groupBy("name", F.expr("left(content, n)").alias("text")).agg(F.min(F.struct("at", "post_id")).alias("first"))
    return (
        retweets.join(first, ["name", "text"])
        .filter(F.col("first") < F.struct("at", "post_id"))
        .select("post_id", F.col("first.post_id").alias("source"))
    )


def spread_of_posts(sources: DataFrame) -> DataFrame:
    """Reach of each post that has retweets but no source: direct and total retweets, and levels.

    Every retweet points to its source; in each round it takes over its
    target's own pointer, so chains of n steps are resolved in log2(n) rounds.
    """
    links = materialize(sources.select("post_id", F.col("source").alias("root"), F.lit(1).alias("steps")))
    while True:
        further = links.select(F.col("post_id").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"))
        joined = links.join(further, "root", "left")
        moved = materialize(
            joined.select(
                "post_id", F.coalesce("next", "root").alias("root"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved"),
            )
        )
        links = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return links.groupBy(F.col("root").alias("post_id")).agg(
        F.count_if(F.col("steps") == 1).alias("direct"), F.count(F.lit(1)).alias("total"), F.max("steps").cast("int").alias("levels")
    )
