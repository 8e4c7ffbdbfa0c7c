"""Keyed hashes: reproducible pseudo-random numbers tied to a row's key.

Unlike rand(seed), a keyed hash depends only on the seed, a purpose string and
the key, never on partitioning or file layout, so a rerun picks the same rows.
The purpose string keeps, say, a sample independent of a later split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def keyed_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """A 60-bit non-negative bigint from md5('seed:purpose:key...')."""
    parts = [F.lit(f"{seed}:{purpose}")]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(F.coalesce(k.cast("string"), F.lit("\u0000")))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def unit_interval(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform double in [0, 1) drawn from the keyed hash."""
    return keyed_hash(seed, purpose, *keys) / F.lit(float(2**HASH_BITS))
