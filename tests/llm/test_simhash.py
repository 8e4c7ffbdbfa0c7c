"""Fingerprints and their groups against all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from quarry.llm.components import connected_components
from quarry.llm.simhash import _byte_keys, fingerprint, link_group, near_duplicates, without_near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, most):
    """Smallest index reachable, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= most and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_match_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", "  ", "One", "one", "one TWO", "É a b", "é a b"]
    for _ in range(25):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(3, 300))]
        for _ in range(rng.randint(1, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in near_duplicates(df).collect()}
    want = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{v:016x}" for v in want]
    assert [got[i]["component_id"] for i in range(len(texts))] == groups(want, 3)
    assert len(set(groups(want, 3))) < len(set(want))


@pytest.mark.parametrize("most", [0, 1, 3, 4])
def test_every_close_pair_shares_a_key(spark, most):
    rng = random.Random(most)
    rows = []
    for _ in range(60):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), most):
            b ^= 1 << bit
        rows.append(tuple(v - (1 << 64) if v >> 63 else v for v in (a, b)))
    keys = [spark.createDataFrame([(r[i],) for r in rows], "fp long").select(*_byte_keys(most)).collect() for i in (0, 1)]
    assert all(any(x == y for x, y in zip(p, q)) for p, q in zip(*keys))


def test_large_group_walks_by_changed_bits():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 17, 90_000, dtype=np.uint64))
    members, centres = link_group(values, 3)
    assert len(members) == len(values) - 1 and set(centres) == {values.min()}


def test_odd_rows(spark):
    df = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (9, "x y z")], "doc_id long, text string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicates(df).collect()), key=str)
    assert got == [(5, 5), (5, 5), (9, 9), (None, 5)]
    lone = spark.createDataFrame([(None, "a b c", 1), (None, "x y z", 2), (3, "x y z", 3)], "doc_id long, text string, key_id int")
    assert sorted(r["component_id"] or 0 for r in near_duplicates(lone).collect()) == [0, 3, 3]
    assert sorted((r["doc_id"] or 0, r["key_id"]) for r in without_near_duplicates(lone).collect()) == [(0, 1), (3, 3)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(2).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(199)] + [(order[i], order[i + 1]) for i in range(201, 299)] + [(7000, 7000)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: min(order[:200]) for n in order[:200]} | {n: min(order[201:]) for n in order[201:]}
    assert got == want


def test_fingerprint_of_long_text():
    text = " ".join(f"t{i}" for i in range(70_000))
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)
