"""Grouping of spelling variants through Bloom filters.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Instead of comparing words, each one writes down its possible edits
and asks a Bloom filter whether such a word exists. There is one filter per word
length, made of small blocks, so a question costs one memory access. Only the
few edits that pass are sent out to meet the vocabulary, which removes the
filters' false positives.

A word's hash is the sum of one number per character and place, so the hash of
an edit follows from the word's own by a few additions, without building it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.llm.words import mix

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words that a task counts before it passes them on.
COUNTED = 500_000
# Words of this length or more share a filter.
LONGEST = 64
# Filter bits per word, and the most that all filters take; beyond it they only let more false positives through.
WORD_BITS = 16
MOST_BYTES = 32 << 20
FEWEST_BLOCKS = 256
# Edits worked on at once.
CHUNK = 1 << 18
_PLACE, _LETTER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word, n: the runs of letters in all whole texts, A to Z in lower case.

    Words shorter than min_length characters or rarer than min_count are left
    out. Null texts hold none; repeated rows count each time.
    """
    pattern = re.compile(f"[{letters}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        emit = lambda: pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                seen.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > COUNTED:
                    yield emit()
                    seen.clear()
        yield emit()

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _at(code: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What a character adds to its word's hash at a place."""
    return mix(code.astype(np.uint64) * _LETTER + (place.astype(np.uint64) + np.uint64(1)) * _PLACE)


class Words:
    """A batch of words as character codes, laid end to end."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        self.sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.codes)) - self.starts[self.owner]
        self.parts = _at(self.codes, self.place)
        # Sums wrap around at 64 bits, which keeps differences right.
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.parts, dtype=np.uint64)])
        self.hashes = self.sums[self.starts + self.sizes] - self.sums[self.starts]

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Character positions to delete, one for each different outcome, and the outcomes' hashes."""
        moved = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_at(self.codes, self.place - 1), dtype=np.uint64)])
        at = np.arange(len(self.codes))
        end = (self.starts + self.sizes)[self.owner]
        outcome = self.sums[at] - self.sums[self.starts[self.owner]] + moved[end] - moved[at + 1]
        # Any letter of a double letter gives the same outcome.
        first = np.ones(len(at), dtype=bool)
        first[1:] = (self.codes[1:] != self.codes[:-1]) | (self.place[1:] == 0)
        return at[first], outcome[first]

    def replacements(self, code: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose character is smaller than `code`, and the hashes with `code` there instead."""
        at = np.flatnonzero(self.codes < code)
        outcome = self.hashes[self.owner[at]] - self.parts[at] + _at(np.full(len(at), code), self.place[at])
        return at, outcome


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Four bits of a 64-bit block."""
    found = np.zeros(len(hashes), dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        found |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return found


def _blocks(hashes: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """A block number below count, from other bits than _bits takes."""
    return ((hashes >> np.uint64(32)) * np.asarray(count, dtype=np.uint64)) >> np.uint64(32)


class BloomFilters:
    """Filters by word length in one array; length `i` has counts[i] blocks from starts[i]."""

    def __init__(self, words_by_length: dict[int, int], most_bytes: int = MOST_BYTES):
        wanted = {length: max(FEWEST_BLOCKS, n * WORD_BITS // 64) for length, n in words_by_length.items()}
        shrink = min(1.0, most_bytes / 8 / max(1, sum(wanted.values())))
        self.counts = np.zeros(LONGEST + 2, dtype=np.int64)
        for length, n in wanted.items():
            self.counts[length] = max(1, int(n * shrink))
        self.starts = np.cumsum(self.counts) - self.counts
        self.data = np.zeros(int(self.counts.sum()), dtype=np.uint64)

    def places(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        length = np.minimum(sizes, LONGEST)
        return self.starts[length] + _blocks(hashes, self.counts[length]).astype(np.int64)

    def hold(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """False where no word of that size has that hash."""
        known = self.counts[np.minimum(sizes, LONGEST)] > 0
        block = self.data[np.where(known, self.places(hashes, sizes), 0)] if len(self.data) else np.zeros(len(hashes), dtype=np.uint64)
        bits = _bits(hashes)
        return known & ((block & bits) == bits)


def _chunks(words: list[str]) -> Iterator[Words]:
    """Words in groups of about CHUNK characters."""
    i = 0
    while i < len(words):
        j, size = i, 0
        while j < len(words) and (j == i or size + len(words[j]) <= CHUNK):
            size += len(words[j])
            j += 1
        yield Words(words[i:j])
        i = j


def build_filters(vocabulary: DataFrame, most_bytes: int = MOST_BYTES) -> BloomFilters:
    """Filters over the words; the cluster sets the bits and at most most_bytes come back."""
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    filters = BloomFilters({r["length"]: r["count"] for r in vocabulary.groupBy(length).count().collect()}, most_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _chunks(batch["word"].to_pylist()):
                yield pa.record_batch([pa.array(filters.places(words.hashes, words.sizes)), pa.array(_bits(words.hashes).view(np.int64))], names=["block", "bits"])

    bits = vocabulary.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.data[bits["block"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """word, near: all pairs of words that one edit turns into each other, in both directions.

    vocabulary has a column word without repeats or nulls. A replacement is tried from
    the word with the smaller character and an insertion is found as a deletion
    from the longer word, so each pair comes up once. A word has at most a few
    edits per character that exist, whatever the vocabulary's size.
    """
    filters = build_filters(vocabulary, most_bytes)
    codes = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()
    alphabet = sorted(ord(r["c"]) for r in codes if r["c"])
    shared = vocabulary.sparkSession.sparkContext.broadcast((filters, alphabet))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = shared.value
        for batch in batches:
            for words in _chunks(batch["word"].to_pylist()):
                left, right = [], []

                def ask(at: np.ndarray, outcome: np.ndarray, shorter: int, code: str) -> None:
                    owner = words.owner[at]
                    hit = filters.hold(outcome, words.sizes[owner] - shorter)
                    for w, p in zip(owner[hit].tolist(), words.place[at[hit]].tolist()):
                        word = words.words[w]
                        left.append(word)
                        right.append(word[:p] + code + word[p + 1 :])

                ask(*words.deletions(), 1, "")
                for code in alphabet:
                    ask(*words.replacements(code), 0, chr(code))
                yield pa.record_batch([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["word", "near"])

    asked = vocabulary.select("word").mapInArrow(run, "word string, near string")
    pairs = written(asked.join(vocabulary.select(F.col("word").alias("near")), "near").select("word", "near"), "near-words")
    shared.destroy()
    return pairs.union(pairs.select("near", "word"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word, root: the end of the chain word, form, form of form; forms(word, form) has no cycle.

    Each turn doubles the steps taken, so a chain takes as many turns as its
    length has binary digits.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        taken = written(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = taken.select("word", "root")
        if not taken.filter("moved").limit(1).count():
            return roots


def spelling_variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with the more frequent spelling it is likely a variant of.

    counts(word, n) has a row per word. Returns word, form (the near word of
    largest n, ties to the smallest word, if its n is at least ratio times the
    word's; else null), root (the last form of the chain, or the word itself), n,
    n_near (near words) and form_n. ratio must be 2 or more, which keeps chains
    free of cycles. Null words are left out.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    vocabulary = written(counts.filter("word is not null").select("word", "n"), "vocabulary")
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = vocabulary.join(best, "word", "left")
    has_form = -F.col("best.less") >= ratio * F.col("n")
    forms = known.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(has_form, -F.col("best.less")).alias("form_n")
    )
    forms = written(forms, "forms")
    roots = follow_forms(forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
