"""Removal of repeated runs of lines through a distributed suffix array of lines.

A document is read as the sequence of its lines that hold a word. Suffixes of
these sequences are sorted by prefix doubling: a place's rank over 2n lines comes
from its rank over n lines and that of the place n further on. Ranks of equal
runs are equal, so they bound the intervals of suffixes that share at least that
many lines. Runs that occur once can't be part of a longer repeated one and drop
out at each step, which leaves little to sort after the first.

Sorting stops once runs of `min_lines` lines are told apart: what follows inside
an interval no longer changes which lines are repeated. Overlapping runs that
stand earlier add up to the longest repeated ones.

A long passage may fill a single line or two. Runs of fewer than `min_lines`
lines therefore count too if they hold `min_words` words; they are compared by
a hash of their lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import KEY, key_columns, written
from quarry.llm.words import WORD_PATTERN, mix
from quarry.sources.tables import read_table


def _hashed_lines(docs: DataFrame, text: Column) -> DataFrame:
    """Per document, the hashes and the numbers of words of its lines that hold a word. Repeated rows count once."""
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    lines = F.transform(full, lambda line: F.struct(F.xxhash64(line).alias("h"), F.regexp_count(line, F.lit(WORD_PATTERN)).alias("n")))
    hashed = docs.select(*KEY, lines.alias("lines")).filter("size(lines) > 0")
    return written(hashed.select(*KEY, "lines.h", "lines.n").dropDuplicates(KEY), "line-hashes")


def _line_pairs(lines: DataFrame) -> DataFrame:
    """One row per line: its number, hash and the next one's hash."""
    rows = lines.select(
        *KEY, F.posexplode(F.arrays_zip(F.col("h").alias("a"), F.slice("h", F.lit(2), F.size("h")).alias("b"))).alias("at", "pair")
    )
    return rows.select(*KEY, "at", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))


def _ranked(pairs: DataFrame) -> DataFrame:
    """Places of repeated pairs (a, b) with an order-preserving rank of the pair.

    Pairs are counted before they move, so a run found in a third of all
    documents is one row here; the range-sorted numbering needs no single task.
    """
    repeated = pairs.filter("b is not null").groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1")
    ordered = repeated.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    ranks = written(ordered.select("a", "b", F.monotonically_increasing_id().alias("rank")), "line-ranks")
    return pairs.join(ranks, ["a", "b"]).select(*KEY, "at", "rank")


def _wordy_runs(min_lines: int, min_words: int):
    """Runs of fewer than min_lines lines that hold min_words words: first line, number of lines and hash.

    A run is left out if it stays long enough without its first line and also
    without its last: those two shorter runs cover it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["h"].value_lengths().to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashes = batch["h"].flatten().to_numpy().view(np.uint64)
            words = np.concatenate([[0], np.cumsum(batch["n"].flatten().to_numpy(), dtype=np.int64)])
            run = hashes
            for size in range(1, min(min_lines, len(doc) + 1)):
                if size > 1:
                    run = mix(run[:-1]) + hashes[size - 1 :]
                last = len(doc) - size + 1
                shorter = np.minimum(words[size:] - words[1 : last + 1], words[size - 1 : -1] - words[:last])
                long_enough = (words[size:] - words[:last] >= min_words) & (shorter < min_words)
                found = np.flatnonzero(long_enough & (doc[:last] == doc[size - 1 :]))
                keys = [batch[k].take(pa.array(doc[found])) for k in KEY]
                columns = [pa.array(at[found], pa.int32()), pa.array(np.full(len(found), size), pa.int32()), pa.array(run[found].view(np.int64))]
                yield pa.record_batch([*keys, *columns], names=[*KEY, "at", "size", "run"])

    return find


def _later_copies(places: DataFrame, first: DataFrame, by: list[str]) -> DataFrame:
    """What is left of runs (key, at, size) that stand earlier too: their lines outside an overlapping first copy."""
    inside = (F.col("key_id") == F.col("first.key_id")) & (F.col("key_text") == F.col("first.key_text"))
    start = F.when(inside, F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
    later = places.join(first, by).filter("place > first").withColumn("start", start)
    return later.select(*KEY, F.col("start").alias("at"), (F.col("at") + F.col("size") - F.col("start")).alias("size"))


def repeated_wordy_runs(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Later copies (key, at, size) of runs of fewer than min_lines lines that hold min_words words or more."""
    runs = lines.mapInArrow(_wordy_runs(min_lines, min_words), "key_id long, key_text int, at int, size int, run long")
    runs = runs.withColumn("place", F.struct(*KEY, "at"))
    repeated = runs.groupBy("size", "run").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    first = written(repeated.select("size", "run", "first"), "wordy-runs")
    return _later_copies(runs, first, ["size", "run"])


def repeated_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Later copies (key, at, size) of runs of min_lines lines; longer ones are made up of them."""
    places = _ranked(_line_pairs(lines))
    length = 2
    while length < min_lines:
        step = min(length, min_lines - length)
        places = written(places, "line-places")
        further = places.select(*KEY, (F.col("at") - step).alias("at"), F.col("rank").alias("b"))
        places = _ranked(places.withColumnRenamed("rank", "a").join(further, [*KEY, "at"]))
        length += step
    places = written(places.withColumn("place", F.struct(*KEY, "at")), "line-places")
    first = places.groupBy("rank").agg(F.min("place").alias("first"))
    return _later_copies(places.withColumn("size", F.lit(min_lines)), first, ["rank"])


def _without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Texts without the given lines, which are counted among those that hold a word."""
    for texts, repeated in batches:
        kept, removed = [], []
        for text, numbers in zip(texts, repeated):
            gone: set[int] = set()
            if numbers is not None and len(numbers):
                lines = text.split("\n")
                full = np.flatnonzero([bool(line.encode().split()) for line in lines])
                gone = set(full[numbers].tolist())
                text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            kept.append(text)
            removed.append(len(gone))
        yield pd.DataFrame({"kept": kept, "n_removed": removed})


def _cut_rows(docs: DataFrame, id_col: str, text_col: str, min_lines: int, min_words: int) -> DataFrame:
    """docs as column row, with column cut: kept (what stays of the text) and n_removed."""
    if min_lines < 2:
        raise ValueError("min_lines must be 2 or more")
    keyed = docs.select(F.struct("*").alias("row"), *key_columns(id_col, text_col))
    text = F.col("row")[text_col]
    lines = _hashed_lines(keyed, text)
    runs = repeated_runs(lines, min_lines).unionByName(repeated_wordy_runs(lines, min_lines, min_words))
    numbers = F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1))))
    repeated = runs.groupBy(*KEY).agg(numbers.alias("repeated"))
    # Otherwise a later filter on the outcome would have every text cut twice.
    without_lines = F.pandas_udf(_without_lines, "kept string, n_removed long").asNondeterministic()
    return keyed.join(repeated, KEY, "left").select("row", without_lines(text, F.col("repeated")).alias("cut"))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """docs with two more columns: kept (the text without repeated runs of lines) and n_removed.

    A line goes if it belongs to consecutive lines that also stand earlier, in a
    document with a smaller number or higher up in the same one, and that are
    min_lines lines or hold min_words words or more. Where a text repeats itself
    without a break, one whole copy stays. Lines without words are looked through
    and stay. Null texts stay null, a null number sorts first, and rows repeated
    exactly count as one document and leave each other alone. Existing columns
    called kept or n_removed are replaced.
    """
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("kept", "n_removed")]
    return _cut_rows(docs, id_col, text_col, min_lines, min_words).select(*others, "cut.kept", "cut.n_removed")


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """docs with their texts, and the lengths of these, as remove_repeated_lines leaves them.

    Documents that lose lines and keep no word are dropped. All columns stay.
    """
    cut = _cut_rows(docs, id_col, text_col, min_lines, min_words).filter(F.col("cut.n_removed").eqNullSafe(0) | F.col("cut.kept").rlike(WORD_PATTERN))
    changed = {text_col: F.col("cut.kept")}
    if length_col in docs.columns:
        changed[length_col] = F.length("cut.kept").cast(docs.schema[length_col].dataType)
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines removed as later copies of repeated runs, and the hash of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id",
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("bigint").alias("n_lines"),
        "n_removed",
        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"),
    )
