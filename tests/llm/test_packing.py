"""Packing: ids against the tokenizer itself, sequences without gaps, and few of them."""

from __future__ import annotations

import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm.packing import WordTokenizer, best_two_fit, pack_documents, word_tokenizer

PLAIN = Tokenizer.from_file(word_tokenizer())
BY_WORD = WordTokenizer(word_tokenizer())


SIGNS = st.one_of(
    st.characters(exclude_categories=["Cs"]),
    st.sampled_from("a'sSt \n\t\x0b\x1c éΣσ1,.$%́"),
    st.sampled_from(["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "<|"]),
)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(SIGNS, max_size=60).map("".join), max_size=3))
def test_ids_equal_whole_text_ids(texts):
    got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in BY_WORD.encode_all(texts)]
    assert got == [PLAIN.encode(text, add_special_tokens=False).ids for text in texts]



def test_pieces_fill_sequences(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"word{rng.randint(0, 99)}" for _ in range(rng.randint(0, 160)))) for i in range(300)]
    rows += [(900, None), (901, "é " * 1000), (None, "same"), (7, "same"), (7, "same")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int").repartition(4)
    got = pack_documents(df, word_tokenizer(), capacity=256, block_pieces=200).collect()
    want = []
    for i, t in rows:
        ids = PLAIN.encode(t or "", add_special_tokens=False).ids + [0]
        for k, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at : at + 256], dtype="<u4")
            want.append((i, k, at, len(part), zlib.crc32(part.tobytes())))
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in got) / 256 + 4
    assert pack_documents(df.limit(0), word_tokenizer()).count() == 0


def test_two_pieces_replace_the_smallest():
    sequence, offset = best_two_fit(np.array([60, 35, 20, 19]), 100)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]
    assert sorted(offset[[0, 2, 3]].tolist()) == [0, 60, 79]
