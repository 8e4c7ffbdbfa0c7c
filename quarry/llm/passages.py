"""Removal of passages that stand earlier in the corpus, with sharded FM-indexes.

A word goes if a window of `min_words` consecutive words covers it whose words,
in the same order, also start earlier: in a document with a smaller number, or
earlier in the same one. Windows are judged on the input as it came.

How the work is spread:

1. Each window has an anchor, the smallest hash among its runs of GRAM words.
   Equal windows have equal anchors, so only windows that share an anchor need
   to meet. Neighbouring windows with one anchor form a segment; about one
   segment starts every nine words.
2. Anchors found at one place only are dropped. The rest are dealt to shards. An anchor
   with more segments than a shard takes is spread over several.
3. Each shard indexes its distinct segments (words as symbols) and looks up all
   their windows by backward search. Every window found twice or more belongs to
   an interval of suffixes, whose earliest place stays.
4. Windows of spread anchors that stay within their shard meet once more, by
   their own hash, to find the earliest over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import KEY, blocks_for, own_id, short_keys, written
from quarry.llm.fm_index import FmIndex
from quarry.llm.words import mix, word_chunks
from quarry.sources.tables import read_table

GRAM = 5
# Segments per index: about a million words, some 100 MB while it is built.
SHARD_SEGMENTS = 40_000
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _rolling(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive values."""
    out = h[: len(h) - n + 1].copy()
    for i in range(1, n):
        out = out * _STEP + h[i : len(h) - n + 1 + i]
    return mix(out)


def _sliding_min(v: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every n consecutive values."""
    width = 1
    while 2 * width <= n:
        v = np.minimum(v[:-width], v[width:])
        width *= 2
    rest = n - width
    return np.minimum(v[:-rest], v[rest:]) if rest else v


def _find_segments(min_words: int, gram: int):
    """Rows of documents to rows of segments: anchor, first window, number of windows and of the anchor's places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch["text"]):
                h = chunk.hashes()
                n = len(h) - min_words + 1
                if n < 1:
                    continue
                runs, reach = _rolling(h, gram), min_words - gram + 1
                anchor = _sliding_min(runs, reach)
                row = np.repeat(np.arange(chunk.n_rows), np.diff(chunk.row_words))
                whole = row[:n] == row[min_words - 1 :]
                change = np.ones(n, dtype=bool)
                change[1:] = (anchor[1:] != anchor[:-1]) | (row[1:n] != row[: n - 1])
                start = np.flatnonzero(change & whole)
                breaks = np.append(np.flatnonzero(change | ~whole), n)
                stop = breaks[np.searchsorted(breaks, start) + 1]
                # A text that repeats a few words on and on has one anchor throughout; its segments are cut to size.
                cuts = -(-(stop - start) // min_words)
                nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start, stop = np.repeat(start, cuts) + nth * min_words, np.repeat(stop, cuts)
                stop = np.minimum(stop, start + min_words)
                # A text that repeats itself within a window can have an anchor at several places of one segment.
                close = np.zeros(len(runs) + 1, dtype=np.int64)
                for step in range(1, reach + 1):
                    close[step + 1 :] |= runs[step:] == runs[: len(runs) - step]
                close = np.cumsum(close)
                places = 1 + (close[stop + reach - 1] > close[start]) + (stop - start) // reach
                rows = pa.array(chunk.first_row + row[start])
                yield pa.record_batch(
                    [
                        pa.array(anchor[start].view(np.int64)),
                        batch["key_id"].take(rows),
                        batch["key_text"].take(rows),
                        pa.array((start - chunk.row_words[row[start]]).astype(np.int32)),
                        pa.array((stop - start).astype(np.int32)),
                        pa.array(places.astype(np.int32)),
                    ],
                    names=["anchor", *KEY, "start", "windows", "places"],
                )

    return run


def _segment_bits(min_words: int, shards: int) -> tuple[int, int]:
    """Bits for a segment's number of windows and for its shard, in a number that also holds its start."""
    return min_words.bit_length(), shards.bit_length()


def _cut_segments(min_words: int, shards: int):
    """Documents with their listed segments to one row per segment with its words as 32-bit hashes."""
    window_bits, shard_bits = _segment_bits(min_words, shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch["segments"]
            at = listed.offsets.to_numpy()
            packed = listed.values.to_numpy()
            shard = (packed & ((1 << shard_bits) - 1)).astype(np.int32)
            windows = (packed >> shard_bits) & ((1 << window_bits) - 1)
            spread = (packed >> (shard_bits + window_bits)) & 1 == 1
            start = (packed >> (shard_bits + window_bits + 1)).astype(np.int32)
            for chunk in word_chunks(batch["text"]):
                h = (chunk.hashes() >> np.uint64(32)).astype(np.uint32)
                a, b = at[chunk.first_row], at[chunk.first_row + chunk.n_rows]
                row = np.repeat(np.arange(chunk.n_rows), np.diff(at[chunk.first_row : chunk.first_row + chunk.n_rows + 1]))
                begin = chunk.row_words[row] + start[a:b]
                size = windows[a:b] + min_words - 1
                offsets = np.concatenate([[0], np.cumsum(size)])
                for i, j in _pieces(offsets, 1 << 21):
                    words = h[np.repeat(begin[i:j] - offsets[i:j], size[i:j]) + np.arange(offsets[i], offsets[j])]
                    content = pa.Array.from_buffers(
                        pa.binary(), j - i, [None, pa.py_buffer(((offsets[i : j + 1] - offsets[i]) * 4).astype(np.int32)), pa.py_buffer(words)]
                    )
                    rows = pa.array(chunk.first_row + row[i:j])
                    yield pa.record_batch(
                        [pa.array(shard[a + i : a + j]), pa.array(spread[a + i : a + j]), batch["key_id"].take(rows), batch["key_text"].take(rows), pa.array(start[a + i : a + j]), content],
                        names=["shard", "spread", *KEY, "start", "words"],
                    )

    return run


def _pieces(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of items whose sizes add up to about `most`."""
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, j
        i = j


REMOVED = "key_id long, key_text int, start int, stop int, window long"


def _search_shard(min_words: int):
    """One shard's segments to the word spans that also stand earlier in it.

    Rows with a window hash are the windows of spread anchors that stay here.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, texts, start = (table[c].to_numpy() for c in (*KEY, "start"))
        spread = table["spread"].to_numpy(zero_copy_only=False)
        content = table["words"].cast(pa.large_binary()).chunk(0)
        _, offsets, data = content.buffers()
        at = np.frombuffer(offsets, dtype=np.int64, count=len(content) + 1 + content.offset)[content.offset :] // 4
        words = np.frombuffer(data, dtype=np.uint32)[at[0] : at[-1]]
        at = at - at[0]
        size = np.diff(at)
        # Places compare by document, then by word.
        order = np.lexsort((texts, ids))
        fresh = np.ones(len(ids), dtype=bool)
        fresh[1:] = (ids[order][1:] != ids[order][:-1]) | (texts[order][1:] != texts[order][:-1])
        document = np.empty(len(ids), dtype=np.int64)
        document[order] = np.cumsum(fresh)
        place = (document << 32) + start
        # One copy of each distinct segment is indexed.
        within = (np.arange(len(words)) - np.repeat(at[:-1], size)).astype(np.uint64)
        marks = np.add.reduceat(mix(words.astype(np.uint64) * _STEP + mix(within)), at[:-1])
        _, example, kind = np.unique(marks, return_index=True, return_inverse=True)
        width = size[example]
        head = np.concatenate([[0], np.cumsum(width + 1)[:-1]])
        text = np.zeros(int((width + 1).sum()), dtype=np.int64)
        inner = np.arange(int(width.sum())) - np.repeat(np.cumsum(width) - width, width)
        symbols = np.unique(words[np.repeat(at[:-1][example], width) + inner], return_inverse=True)[1] + 1
        text[np.repeat(head, width) + inner] = symbols
        index = FmIndex(text, min_words)
        # All windows of the distinct segments, and the earliest place of each.
        windows = width - min_words + 1
        first_window = np.concatenate([[0], np.cumsum(windows)])
        offset = np.arange(first_window[-1]) - np.repeat(first_window[:-1], windows)
        interval = index.search(text, np.repeat(head, windows) + offset + min_words, min_words)
        earliest_copy = np.full(len(example), np.iinfo(np.int64).max)
        np.minimum.at(earliest_copy, kind, place)
        earliest = np.repeat(earliest_copy, windows) + offset
        found = interval >= 0
        lowest = np.full(index.size, np.iinfo(np.int64).max)
        np.minimum.at(lowest, interval[found], earliest[found])
        earliest[found] = lowest[interval[found]]
        # Compare every copy's windows with the earliest place of the same words.
        mine = windows[kind]
        owner = np.repeat(np.arange(len(kind)), mine)
        nth = np.arange(int(mine.sum())) - np.repeat(np.cumsum(mine) - mine, mine)
        gone = earliest[first_window[kind][owner] + nth] < place[owner] + nth
        edge = gone.copy()
        edge[1:] &= ~(gone[:-1] & (owner[1:] == owner[:-1]))
        tail = gone.copy()
        tail[:-1] &= ~(gone[1:] & (owner[1:] == owner[:-1]))
        a, b = np.flatnonzero(edge), np.flatnonzero(tail)
        stays = np.flatnonzero(~gone & spread[owner])
        rolled = np.zeros(len(stays), dtype=np.uint64)
        for i in range(min_words):
            rolled = rolled * _STEP + words[at[:-1][owner[stays]] + nth[stays] + i]
        who = np.concatenate([owner[a], owner[stays]])
        begin = np.concatenate([start[owner[a]] + nth[a], start[owner[stays]] + nth[stays]])
        stop = np.concatenate([start[owner[b]] + nth[b], start[owner[stays]] + nth[stays]]) + min_words
        window = pa.array(np.concatenate([np.zeros(len(a), dtype=np.int64), mix(rolled).view(np.int64)]), mask=np.arange(len(who)) < len(a))
        return pa.table(
            {
                "key_id": ids[who],
                "key_text": texts[who],
                "start": begin.astype(np.int32),
                "stop": stop.astype(np.int32),
                "window": window,
            }
        )

    return run


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join what is left of each text and count its words."""
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            spans = spans.as_py()
            if spans:
                keep = np.ones(len(words), dtype=bool)
                for s in spans:
                    keep[s["start"] : s["stop"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch(
            [batch["key_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["key_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, shard_segments: int = SHARD_SEGMENTS
) -> DataFrame:
    """Each document without the passages of min_words or more words that start earlier elsewhere.

    Returns one row per input row: the number, n_words, n_removed and kept, the
    remaining words joined by single spaces. A null text counts as empty; a null
    number sorts before all others. Rows repeated exactly are one document and
    leave each other alone; of different texts under one number, the one with
    the smaller hash counts as earlier. Other columns are not read.
    """
    if min_words < GRAM:
        raise ValueError(f"min_words must be {GRAM} or more")
    base = docs.select(*short_keys(docs, id_col, text_col), F.col(text_col).alias("text"))
    segments = base.mapInArrow(_find_segments(min_words, GRAM), "anchor long, key_id long, key_text int, start int, windows int, places int")
    repeated = written(segments.groupBy("anchor").agg(F.sum("places").alias("n")).filter("n > 1"), "anchors")
    shards = blocks_for(repeated.agg(F.sum("n")).first()[0] or 0, shard_segments)
    spread = F.ceil(F.col("n") / shard_segments)
    window_bits, shard_bits = _segment_bits(min_words, shards)
    shard = F.pmod(F.xxhash64("anchor", F.pmod(F.hash(*KEY), spread)), F.lit(shards))
    # One number per segment, as many of them travel: start, whether its anchor is spread, windows and shard.
    packed = F.shiftleft((2 * F.col("start") + (spread > 1).cast("int")).cast("bigint"), window_bits) + F.col("windows")
    dealt = segments.join(repeated, "anchor").select(*KEY, (F.shiftleft(packed, shard_bits) + shard).alias("segment"))
    listed = dealt.groupBy(*KEY).agg(F.collect_set("segment").alias("segments"))
    cut = (
        base.join(listed, KEY)
        .dropDuplicates(KEY)
        .select(*KEY, "text", "segments")
        .mapInArrow(_cut_segments(min_words, shards), "shard int, spread boolean, key_id long, key_text int, start int, words binary")
    )
    found = written(cut.groupBy("shard").applyInArrow(_search_shard(min_words), REMOVED), "spans")
    meeting = found.filter("window is not null").withColumn("place", F.struct(*KEY, "start"))
    earliest = meeting.groupBy("window").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = meeting.join(earliest, "window").filter("place > first")
    spans = (
        found.filter("window is null")
        .select(*KEY, "start", "stop")
        .unionByName(later.select(*KEY, "start", "stop"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    rest = base.join(spans, KEY, "left").select("key_id", "text", "spans")
    out = rest.mapInArrow(_keep_rest, "key_id long, n_words long, n_removed long, kept string")
    return out.select(own_id(id_col), "n_words", "n_removed", "kept")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and the hash of what stays once repeated 20-word passages are gone."""
    out = remove_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
