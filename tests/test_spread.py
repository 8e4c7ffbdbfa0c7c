"""Retweet sources and reach against a plain Python search."""

from __future__ import annotations

import datetime
import re

from quarry.operators.spread import retweet_sources, spread_of_posts
from quarry.plans import posts


def plain_sources(rows) -> dict:
    timed = [(datetime.datetime.fromisoformat(r["date"].strip()), r["post_id"], r["user"]["username"], r["content"]) for r in rows]
    timed.sort(key=lambda r: r[:2])
    found = {}
    for at, post, _, content in timed:
        m = re.match(r"RT @([A-Za-z0-9_]+): (.+)\Z", content or "", re.S)
        first = m and next((p for a, p, name, text in timed if name == m[1] and text and text.startswith(m[2])), None)
        if first is not None and first != post and [p for _, p, _, _ in timed].index(first) < [p for _, p, _, _ in timed].index(post):
            found[post] = first
    return found


def test_sources_and_reach_match_a_plain_search(spark, sf01):
    table = spark.read.parquet(f"{sf01}/posts.parquet").dropDuplicates(["post_id"])
    want = plain_sources(table.select("post_id", "date", "user", "content").collect())
    assert want and {r["post_id"]: r["source"] for r in retweet_sources(table).collect()} == want
    reach = posts.viral_posts(spark, sf01).collect()
    assert sum(r["total"] for r in reach) == len(want)
    assert {r["post_id"] for r in reach} == set(want.values()) - set(want)
    assert all(-1 <= r["compound"] <= 1 for r in reach)


def test_chains_lead_to_their_first_post(spark):
    links = spark.createDataFrame([(2, 1), (3, 2), (4, 3), (5, 4), (6, 1), (9, 8)], "post_id long, source long")
    assert sorted(tuple(r) for r in spread_of_posts(links).collect()) == [(1, 2, 5, 4), (8, 1, 1, 1)]
    assert spread_of_posts(links.limit(0)).count() == 0
