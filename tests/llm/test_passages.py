"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm.fm_index import FmIndex
from quarry.llm.passages import remove_repeated_passages


def plain(rows, n):
    """rows: (id, text) with distinct ids. The kept words, by looking at every window."""
    texts = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(texts, key=lambda i: (i is not None, i)):
        for s in range(len(texts[i]) - n + 1):
            first.setdefault(tuple(texts[i][s : s + n]), (i, s))
    out = {}
    for i, words in texts.items():
        gone = set()
        for s in range(len(words) - n + 1):
            if first[tuple(words[s : s + n])] != (i, s):
                gone.update(range(s, s + n))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def made_up_corpus(seed: int) -> list[tuple]:
    """Invented texts that share passages of all lengths around the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)] + ["é", "x" * 300, "x" * 299 + "y"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 60))] for _ in range(12)]
    rows = []
    for i in range(80):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        rows.append((i * 3, rng.choice([" ", "\n", "\t \v"]).join(words)))
    rows += [(2000 + n, " ".join(f"own{n}-{i}" for i in range(n)) * 9) for n in range(1, 12)]
    rows += [(1000, None), (1001, ""), (1002, "a " * 500), (1003, " a" * 77), (None, rows[5][1]), (-4, rows[7][1])]
    return rows


@pytest.mark.parametrize("shard_segments", [40_000, 7])
def test_matches_plain_search(spark, shard_segments):
    rows = made_up_corpus(shard_segments)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")
    got = remove_repeated_passages(df.repartition(3), min_words=8, shard_segments=shard_segments).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == plain(rows, 8)
    assert len(got) == len(rows)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"v{i}" for i in range(40))
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(df).collect())
    assert got == [(1, 0), (1, 0), (2, 40)]
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_backward_search_counts():
    rng = np.random.default_rng(5)
    text = np.append(rng.integers(1, 5, 400), 0)
    index = FmIndex(text, 6)
    ends = np.arange(6, 401)
    found = index.search(text, ends, 6)
    grams = [tuple(text[e - 6 : e]) for e in ends]
    for gram, interval in zip(grams, found):
        assert (interval >= 0) == (grams.count(gram) > 1)
    assert len(set(found[found >= 0])) == len({g for g in grams if grams.count(g) > 1})
