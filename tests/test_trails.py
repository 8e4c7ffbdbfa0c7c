"""Earliest arrivals over circles, detours and simultaneous moves."""

from __future__ import annotations

from quarry.operators.trails import earliest_arrivals


def test_earliest_arrivals(spark):
    moves = [
        (1, 10, "thief", "a"), (2, 12, "a", "b"), (3, 12, "a", "c"), (4, 12, "b", "d"), (5, 20, "b", "a"), (6, 15, "c", "b"),
        (7, 30, "b", "e"), (9, 25, "c", "f"), (8, 25, "b", "f"), (10, 9, "a", "early"), (11, 40, "f", "g"), (12, 35, "e", "f"), (13, 50, "x", "y"), (14, 60, "g", None),
    ]
    df = spark.createDataFrame(moves, "via long, at int, source string, target string").repartition(3)
    got = {r["node"]: (r["at"], r["via"]) for r in earliest_arrivals(df.filter("via = 1"), df).collect()}
    assert got == {"a": (10, 1), "b": (12, 2), "c": (12, 3), "f": (25, 8), "e": (30, 7), "g": (40, 11)}
    assert earliest_arrivals(df.limit(0), df).count() == 0
