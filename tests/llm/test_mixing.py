"""Targets against a plain loop, and the mix against its targets."""

from __future__ import annotations

import pytest

from quarry.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes: dict, share=1.5, most=2, cycle=(3, 1, 2)):
    """Share by weight, cap, share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_targets(spark):
    docs = []
    for s, (name, n) in enumerate([("b", 900), ("a", 60), (None, 300), ("Z", 200), ("é", 40), ("empty", 3)]):
        for i in range(n):
            docs.append((len(docs), None if name == "empty" else " ".join(["w"] * (1 + (i * 7 + s) % 13)), name, 0))
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, size int").repartition(5)
    rows = mix_sources(df).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    want = plain_targets(sizes)
    assert len(rows) == len(docs) and sizes == {r["source"]: r["source_size"] for r in rows}
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 14
    again = {r["doc_id"]: r["copies"] for r in mix_sources(df.repartition(2)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}
    assert mixed_documents(df).count() == sum(again.values())


def test_equal_rows_are_taken_as_often_as_the_mix_says(spark):
    same = [(1, "a b", "x", 7, 8)] * 400 + [(2, "a b c", "y", 7, 8)] * 100 + [(None, "d", "y", 7, 8)]
    df = spark.createDataFrame(same, "doc_id long, text string, source string, copies int, key_id int").repartition(6)
    want = {(r["doc_id"], r["source"]): r["copies"] for r in mix_sources(df).groupBy("doc_id", "source").sum("copies").toDF("doc_id", "source", "copies").collect()}
    got = mixed_documents(df)
    assert got.columns == df.columns
    assert {(r["doc_id"], r["source"]): r["count"] for r in got.groupBy("doc_id", "source").count().collect()} == {k: n for k, n in want.items() if n}


def test_odd_tables(spark):
    one = spark.createDataFrame([(None, None, None), (1, "a b", "x"), (1, "a b", "x")], "doc_id long, text string, source string")
    assert sorted((r["size"], r["source_size"]) for r in mix_sources(one).collect()) == [(0, 0), (2, 4), (2, 4)]
    assert mix_sources(one.limit(0)).count() == 0 and mixed_documents(one.limit(0)).count() == 0
