"""Near words, forms and roots against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm.spelling import Words, build_filters, count_words, follow_forms, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict) -> set:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def vocabulary(seed: int) -> dict:
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(2, 6))) for _ in range(300)}
    words |= {"", "a", "aa", "aaa", "aaaa", "x" * 70, "x" * 69, "x" * 69 + "y", "x" * 5000, "x" * 5001, "\U0001f600ab", "\U0001f601ab", "�ab"}
    return {w: rng.choice([1, 2, 2, 4, 9, 40]) for w in words}


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_match_all_pairs(spark, seed):
    counts = vocabulary(seed)
    df = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long").repartition(4)
    got = [tuple(r) for r in spelling_variants(df).collect()]
    assert len(got) == len(counts) and set(got) == plain_variants(counts)


def test_small_filters_lose_nothing(spark):
    df = spark.createDataFrame(list(vocabulary(3).items()), "word string, n long")
    pairs = sorted(map(tuple, near_words(df, most_bytes=8 * 70).collect()))
    assert pairs == sorted(map(tuple, near_words(df).collect())) and len(pairs) == len(set(pairs))


def test_filters_keep_most_strangers_out(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 9))
    filters = build_filters(spark.createDataFrame([(w,) for w in {word() for _ in range(20_000)}], "word string"))
    asked = Words([word() for _ in range(20_000)])
    assert filters.hold(asked.hashes, asked.sizes).mean() < 0.05
    assert not filters.hold(asked.hashes, asked.sizes + 1).any()


def test_long_chains(spark):
    chain = [(f"w{i:03}", f"w{i + 1:03}") for i in range(37)]
    assert {r["root"] for r in follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()} == {"w037"}


def test_counts(spark):
    texts = ["Hello hello HELLO Élan élan 123hello", None, "", "Élan, Élan; elan—hello " + "word " * 4000, "hell", "café-cafés cafés cafés"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter({"hello": 5, "cafés": 3})
    assert dict(map(tuple, count_words(df).collect())) == want
    assert dict(map(tuple, count_words(df, min_length=4, min_count=2).collect())) == want | {"word": 4000, "Élan": 3}
    assert spelling_variants(count_words(df.limit(0))).count() == 0
