"""License scan with an index of rare license words.

A notice must hold its template's mandatory phrases. Each template is therefore
indexed by the word of these phrases that is rarest over the whole corpus: files
without that word can't hold the notice, and all others are searched for the
phrases. The words around them give the score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Phrases that name a license by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wordings of notices: label, text, and the phrases that must be there.
TEMPLATES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["permission is hereby granted", "free of charge"]),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ["general public license"]),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", ["general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ["source and binary forms"]),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution"]),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa 4 0"]),
]

# A notice may lose or gain this many words before a phrase.
SLACK = 2

# Lower-cases ASCII letters and turns every other ASCII character but digits into a space.
_PLAIN = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (in lower case) and non-ASCII characters."""
    return (text or "").encode().translate(_PLAIN).split()


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of a phrase stand one after another."""
    at, n, out = 0, len(phrase), []
    last = phrase[-1]
    while True:
        try:
            at = words.index(last, at)
        except ValueError:
            return out
        if at + 1 >= n and words[at - n + 1 : at + 1] == phrase:
            out.append(at - n + 1)
        at += 1


@dataclass(frozen=True)
class LicenseIndex:
    """Templates with the rarity of their words; postings say which templates a word leads to."""

    labels: list[str]
    texts: list[list[bytes]]
    phrases: list[list[tuple[int, list[bytes]]]]
    rarity: dict[bytes, float]
    postings: dict[bytes, list[int]]

    @classmethod
    def build(cls, templates: Sequence[tuple[str, str, list[str]]], files: int, files_with: dict[bytes, int]) -> LicenseIndex:
        texts = [license_words(text) for _, text, _ in templates]
        rarity = {w: math.log((files + 1) / (files_with.get(w, 0) + 1)) for words in texts for w in words}
        phrases = []
        for (_, _, needed), words in zip(templates, texts):
            split = [license_words(p) for p in needed]
            phrases.append([(phrase_places(words, p)[0], p) for p in split])
        postings = defaultdict(list)
        for t, needed in enumerate(phrases):
            postings[max((w for _, p in needed for w in p), key=rarity.__getitem__)].append(t)
        return cls([label for label, _, _ in templates], texts, phrases, rarity, dict(postings))

    def find(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the verified notices in a file, each with its best match from 0 to 1."""
        found: dict[str, float] = {}
        for template in (t for w in self.postings.keys() & set(words) for t in self.postings[w]):
            text, (first, *others), label = self.texts[template], self.phrases[template], self.labels[template]
            total = sum(self.rarity[w] for w in text)
            starts = {at - first[0] + gap for at in phrase_places(words, first[1]) for gap in range(-SLACK, SLACK + 1)}
            for start in starts:
                if all(self._near(words, start + at, phrase) for at, phrase in others):
                    window = words[max(0, start) : max(0, start + len(text))]
                    shared = Counter(window) & Counter(text)
                    score = sum(self.rarity[w] * n for w, n in shared.items()) / total if total else 1.0
                    found[label] = max(found.get(label, 0.0), min(1.0, score))
        return found

    @staticmethod
    def _near(words: list[bytes], at: int, phrase: list[bytes]) -> bool:
        return any(words[i : i + len(phrase)] == phrase for i in range(max(0, at - SLACK), at + SLACK + 1))


def _count_words(vocabulary: frozenset[bytes]):
    """Number of files with each license word, summed up per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                seen.update(vocabulary & set(license_words(text.as_py())))
            yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    return run


FOUND = "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: Sequence[tuple[str, str, list[str]]] = TEMPLATES,
) -> DataFrame:
    """License phrases and notices of every row.

    n_base counts the places of the given phrases, first_word and last_word are
    the smallest and largest of them (null if none). labels adds those of the
    templates found; score is the best template match, weighted by rarity. Both
    passes read every whole text; only one count per template word comes to the
    driver. Null texts count as empty, each row is judged by itself.
    """
    base = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    vocabulary = frozenset(w for _, text, _ in templates for w in license_words(text))
    counts = base.select("text").mapInArrow(_count_words(vocabulary), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    index = LicenseIndex.build(templates, docs.count(), {bytes(r["word"]): r["n"] for r in counts.collect()})
    wanted = [(license_words(p), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, text in zip(batch["id"], batch["text"]):
                words = license_words(text.as_py())
                places, labels = [], set()
                for phrase, label in wanted:
                    if at := phrase_places(words, phrase):
                        places += at
                        labels.add(label)
                found = index.find(words)
                ends = (min(places), max(places)) if places else (None, None)
                both = ",".join(sorted(labels | found.keys()))
                rows.append((number.as_py(), len(words), len(places), *ends, ",".join(sorted(labels)), both, max(found.values(), default=0.0)))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in FOUND.split(", ")])

    return base.mapInArrow(scan, FOUND).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and match score of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
