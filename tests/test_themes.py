"""Planted themes are found, and followed over time."""

from __future__ import annotations

import random

import pytest

from quarry.operators.themes import find_themes
from quarry.plans import posts


def test_planted_themes(spark):
    rng = random.Random(1)
    groups = [[f"{name}{i}" for i in range(12)] for name in ("dose", "travel", "school")]
    rows = [(i, rng.choices(groups[i % 3], k=12) + rng.choices(sum(groups, []), k=1)) for i in range(600)] + [(900, []), (901, ["rare"])]
    df = spark.createDataFrame(rows, "id long, tokens array<string>")
    themes, shares = find_themes(df.repartition(5), "id", "tokens", themes=3)
    kinds = {r["theme"]: {w.rstrip("0123456789") for w in r["words"]} for r in themes.collect()}
    assert sorted(kinds.values(), key=str) == [{"dose"}, {"school"}, {"travel"}]
    total, right = {}, 0
    for r in shares.collect():
        total[r["id"]] = total.get(r["id"], 0) + r["share"]
        right += r["share"] > 0.5 and kinds[r["theme"]] == {("dose", "travel", "school")[r["id"] % 3]}
    assert total.keys() == set(range(600)) and all(t == pytest.approx(1) for t in total.values()) and right > 590
    again = find_themes(df.repartition(2), "id", "tokens", themes=3)[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, themes.collect()))
    assert find_themes(df.filter("id > 800"), "id", "tokens")[1].count() == 0


def test_monthly_shares_add_up(spark, sf01):
    months = {}
    for r in posts.post_themes(spark, sf01).collect():
        assert len(r["words"]) == 10 and 0 < r["share"] <= 1
        months[r["month"]] = months.get(r["month"], 0) + r["share"]
    assert months and all(s == pytest.approx(1) for s in months.values())
