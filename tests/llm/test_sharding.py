"""Jump hashing against its scalar definition, and the laws of growing."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.sharding import assign_shards, jump_hash, shard_of, write_shards


def plain_jump(key: int, shards: int) -> int:
    """Decide at every added shard whether the key moves there, by the same chain of draws."""
    shard, following = 0, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) / (((key >> 33) + 1) / 2**31))
    return shard


def test_jump_hash():
    rng = np.random.default_rng(5)
    keys = np.concatenate([rng.integers(0, 2**64, 3000, dtype=np.uint64), np.array([0, 1, 2**64 - 1], dtype=np.uint64)])
    before = jump_hash(keys, 1)
    assert not before.any() and jump_hash(keys[:0], 7).tolist() == []
    for shards in range(2, 40):
        now = jump_hash(keys, shards)
        moved = now != before
        assert (now[moved] == shards - 1).all() and 0 < moved.sum() < 3 * len(keys) / shards
        before = now
    assert before.tolist() == [plain_jump(int(k), 39) for k in keys]
    with pytest.raises(ValueError):
        jump_hash(keys, 0)


def test_every_row_has_a_slot(spark):
    rows = [(i, f"text {i % 50} é", "x") for i in range(2000)] + [(7, "again", None)] * 300 + [(None, None, None)] * 3 + [(None, "no key", "x")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7)
    got = assign_shards(df, 5).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"}
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert sorted(slots) == list(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == 1
    # Growing by one shard gives the shards that a run with one more finds.
    assert {r["doc_id"]: r["grown_shard"] for r in got if r["doc_id"]} == {r["doc_id"]: r["shard"] for r in assign_shards(df, 6).collect() if r["doc_id"]}
    assert assign_shards(df.limit(0)).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    df = spark.createDataFrame([(i, f"text {i}", i % 3) for i in range(500)] + [(None, None, None)], "doc_id long, text string, Shard int")
    name = write_shards(df, str(tmp_path / "out"), 4, files=3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert name == "_shard" and sorted(map(str, back.select(df.columns).collect())) == sorted(map(str, df.collect()))
    wrong = back.filter("doc_id is not null").filter(shard_of(F.col("doc_id"), 4) != F.col(name))
    assert wrong.count() == 0 and len(list((tmp_path / "out" / "_shard=0").glob("*.parquet"))) == 3
