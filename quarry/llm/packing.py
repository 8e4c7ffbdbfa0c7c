"""Packing tokenized documents into sequences of fixed length by best-two-fit."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import blocks_for, written
from quarry.sources.tables import read_table

# Pieces packed together; large enough that the last, partly filled sequences don't count.
BLOCK_PIECES = 50_000
# Words whose ids a Python worker remembers, some 200 MB.
REMEMBERED = 1_000_000
# How the vocabulary marks the last token of a word.
WORD_END = "</w>"
# Marks at a word's end, but for the apostrophe, which can belong to what follows.
LAST_MARKS = re.compile(rb"[!-&(-/:-@\[-`{-~]+\Z")
# Words that hold this may be special tokens, which are told apart from plain text by their letters' case.
SPECIAL = b"<|"
# Texts whose new words are learned together.
LEARNED_BYTES = 4 << 20


class WordTokenizer:
    """Ids of whole texts, for tokenizers that lower-case, drop white space and never join across it.

    Such a tokenizer gives the same ids word by word, so each word is encoded
    once and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _add(self, words: list[bytes]) -> None:
        """Encode new words. Those of letters only go in one text, whose ids part after each word's last token."""
        plain, other = [], []
        for w in words:
            text = w.decode()
            (plain if text.isalpha() else other).append((w, text))
        together = self.tokenizer.encode_batch_fast([" ".join(text for _, text in plain)], add_special_tokens=False)
        ids = np.array(together[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else []
        if len(ends) == len(plain):
            data, start = ids.tobytes(), 0
            for (w, _), stop in zip(plain, (4 * np.asarray(ends)).tolist()):
                self.known[w], start = data[start:stop], stop
        else:
            other += plain
        for (w, _), e in zip(other, self.tokenizer.encode_batch_fast([text for _, text in other], add_special_tokens=False)):
            self.known[w] = pack(f"<{len(e.ids)}I", *e.ids)

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {}
        parts = {}
        for w in words - self.known.keys():
            # Marks right after a letter are tokens of their own, so both parts serve other words too.
            marks = LAST_MARKS.search(w)
            at = marks.start() if marks else 0
            parts[w] = (w[:at], w[at:]) if at and w[:at].decode().isalpha() else (w,)
        self._add([p for p in {p for pair in parts.values() for p in pair} if p not in self.known])
        for word, pair in parts.items():
            if len(pair) > 1:
                self.known[word] = self.known[pair[0]] + self.known[pair[1]]

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [_words(text) for text in texts]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def _words(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    if SPECIAL not in raw:
        return raw.lower().split()
    return [w if SPECIAL in w else w.lower() for w in raw.split()]


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """Consecutive texts of about LEARNED_BYTES together."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size > LEARNED_BYTES:
            yield group
            group, size = [], 0
    yield group


_loaded: dict[str, WordTokenizer] = {}


def _cut_pieces(path: str, capacity: int, end_id: int):
    """Documents to pieces of at most `capacity` ids, each document ending in end_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a worker per core; threads of the tokenizer's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in _loaded:
            _loaded[path] = WordTokenizer(path)
        tokenizer = _loaded[path]
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            encoded = itertools.chain.from_iterable(map(tokenizer.encode_all, _groups(batch["text"])))
            for doc, ids in zip(batch["doc"].to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc", "piece", "start", "length", "ids_crc32"])

    return run


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length.

    Each sequence takes the largest piece that fits until none does. If room is
    left, its smallest piece gives way to the two unpacked ones that fill the
    widened gap best, where they fill more of it.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    next_item = np.cumsum(left) - left
    present = np.flatnonzero(left)
    sizes = present.tolist()
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)

    def take(size: int) -> None:
        nonlocal present
        left[size] -= 1
        if not left[size]:
            sizes.remove(size)
            present = np.array(sizes, dtype=np.int64)

    number = 0
    while sizes:
        filled, room = [], capacity
        while at := bisect_right(sizes, room):
            filled.append(sizes[at - 1])
            room -= filled[-1]
            take(filled[-1])
        if room and sizes:
            gap = room + filled[-1]
            first = present[: bisect_right(sizes, gap)]
            at = np.searchsorted(present, gap - first, side="right") - 1
            at -= (at >= 0) & (present[at] == first) & (left[first] < 2)
            total = np.where(at >= 0, first + present[at], 0)
            if len(total) and total.max() > filled[-1]:
                best = int(total.argmax())
                back, pair = filled.pop(), (int(first[best]), int(present[at[best]]))
                filled += pair
                for size in pair:
                    take(size)
                left[back] += 1
                if left[back] == 1:
                    sizes.insert(bisect_right(sizes, back), back)
                    present = np.array(sizes, dtype=np.int64)
        spot = 0
        for size in filled:
            item = order[next_item[size]]
            next_item[size] += 1
            sequence[item], offset[item] = number, spot
            spot += size
        number += 1
    return sequence, offset


def _pack_block(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = best_two_fit(table["length"].to_numpy(), capacity)
        block = table["block"].to_numpy().astype(np.int64)
        return table.drop_columns("block").append_column("sequence_id", pa.array((block << 32) + sequence)).append_column("offset", pa.array(offset))

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Where each piece of each document goes: number, piece, start, length, ids_crc32, sequence_id, offset.

    `tokenizer` is the path of a tokenizers file that drops white space; every
    machine must have it. Documents longer than a sequence are cut, others stay
    whole. Pieces are dealt to blocks by hash and each block is packed by
    itself, so memory is bounded and a lost executor costs a few blocks. A null
    text is an empty one, which still has its end id; repeated rows are each
    packed.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    schema = "doc long, piece int, start long, length long, ids_crc32 long"
    pieces = written(texts.mapInArrow(_cut_pieces(tokenizer, capacity, end_id), schema), "pieces")
    blocks = blocks_for(pieces.count(), block_pieces)
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc", "piece", "ids_crc32"), F.lit(blocks)).cast("int"))
    packed = dealt.groupBy("block").applyInArrow(_pack_block(capacity), schema + ", sequence_id long, offset long")
    return packed.withColumnRenamed("doc", id_col)


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer())
