"""Near duplicates by SimHash, found through an index of positional bytes.

Two 64-bit fingerprints that differ in at most d bits have at least 8 - d equal
bytes, place by place. The index therefore has one key for every choice of
8 - d byte places with their bytes: exactly the pairs that reach the guaranteed
count share a key, and only those are verified bit by bit. Equal fingerprints
are merged first. At d = 3 a key fixes 40 bits, so at most 2**24 distinct
fingerprints can share one; within a key each connected part is reported as a
star, never as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import KEY, LEAST_ID, key_columns, written
from quarry.llm.components import connected_components
from quarry.sources.tables import read_table

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash over all runs of `shingle` words, ASCII letters in lower case; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8", count=n)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), dtype=np.uint64, count=len(batch))
            yield pa.record_batch([batch["key_id"], batch["key_text"], pa.array(found.view(np.int64))], names=[*KEY, "fp"])

    return run


def _flips(bits: np.ndarray, most: int) -> np.ndarray:
    """All masks that change 1 to `most` of the given bits."""
    return np.array([sum(1 << int(b) for b in c) for k in range(1, most + 1) for c in combinations(bits, k)], dtype=np.uint64)


def link_group(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars (value, centre) over distinct fingerprints that differ in at most `most` bits.

    Walks outward from each centre. Small groups compare bits; in a large one
    every reached value looks up the values its changed bits can lead to, so
    the work per value stays bounded.
    """
    rest = np.sort(values)
    free = np.flatnonzero([(int(np.bitwise_or.reduce(rest ^ rest[0])) >> b) & 1 for b in range(64)])
    flips = None
    members, centres = [], []
    while len(rest):
        centre, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            near = np.zeros(len(rest), dtype=bool)
            if len(rest) > 50_000:
                flips = _flips(free, most) if flips is None else flips
                for i in range(0, len(edge), 256):
                    wanted = (edge[i : i + 256, None] ^ flips[None, :]).ravel()
                    at = np.minimum(np.searchsorted(rest, wanted), len(rest) - 1)
                    near[at[rest[at] == wanted]] = True
            else:
                step = max(1, 1_000_000 // len(rest))
                for i in range(0, len(edge), step):
                    near |= (np.bitwise_count(rest[:, None] ^ edge[None, i : i + step]) <= most).any(axis=1)
            edge, rest = rest[near], rest[~near]
            members.append(edge)
            centres.append(np.full(len(edge), centre))
    return (np.concatenate(members), np.concatenate(centres)) if members else (values[:0], values[:0])


def _link_keys(most: int):
    """Rows (key, fp) sorted by key to the links within each key; holds one key's rows at a time."""

    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= most]
        a, b = [fps[near]], [fps[near + 1]]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            more = link_group(fps[s : s + n], most)
            a.append(more[0])
            b.append(more[1])
        return pa.record_batch([np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not len(batch):
                continue
            keys, fps = batch["key"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[0][0][0] != keys[0]):
                held.append((keys[:last], fps[:last]))
                yield links(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((keys[last:], fps[last:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def _byte_keys(most: int) -> list:
    """One key column per choice of byte places that must all be equal; a free byte tells the choices apart."""
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    keys = []
    for number, places in enumerate(combinations(range(8), 8 - most)):
        mask = sum(0xFF << (8 * p) for p in places)
        free = min(set(range(8)) - set(places), default=0)
        mark = number << (8 * free) if most else 0
        keys.append(F.col("fp").bitwiseAND(F.lit(signed(mask))).bitwiseOR(F.lit(signed(mark))))
    return keys


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every row.

    component_id is the smallest number in the row's group; groups join
    fingerprints that differ in at most max_bits bits (0 to 4), directly or
    through others. Texts without words, null included, share fingerprint 0. A
    null number stays null and counts for no group, unless it has no other. Repeated rows
    fall into one group and are each reported.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    base = docs.select(*key_columns(id_col, text_col), F.col(text_col).cast("binary").alias("text"))
    rows = written(base.mapInArrow(_fingerprints(shingle), "key_id long, key_text int, fp long"), "fingerprints")
    # Documents with a number come first.
    place = F.struct((F.col("key_id") < LEAST_ID).alias("unnumbered"), *KEY)
    distinct = rows.groupBy("fp").agg(F.min(place).alias("least"))
    keyed = distinct.select("fp", F.explode(F.array(*_byte_keys(max_bits))).alias("key"))
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_keys(max_bits), "a long, b long")
    roots = connected_components(links)
    grouped = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("least").alias("first"))
    classes = grouped.join(lowest, "root").select("fp", "first")
    clean = lambda c: F.when(F.col(c) >= LEAST_ID, F.col(c))
    return rows.join(classes, "fp").select(
        clean("key_id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        clean("first.key_id").alias("component_id"),
        (place == F.col("first")).alias("is_first"),
        *KEY,
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """docs with one row of each group: the one with the smallest number. All columns stay, whatever their names."""
    first = near_duplicates(docs, id_col, text_col, shingle, max_bits).filter("is_first").select(*KEY).distinct()
    keyed = docs.select(F.struct("*").alias("row"), *key_columns(id_col, text_col))
    return keyed.join(first, KEY).dropDuplicates(KEY).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")
