"""License phrases against a regular expression, and notices with changed words."""

from __future__ import annotations

import re

from quarry.llm.licenses import PHRASES, TEMPLATES, scan_licenses

NOTICE = "Redistribution and use in source and binary forms, with or without small modification, are permitted"


def base(text):
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_and_notices(spark):
    texts = [None, "", "License", "mit license", "MIT-License, the apache  LICENSE", "é mit license mit license", "general public license " * 3]
    texts += [NOTICE, "Licensed under CC BY-NC 4.0.", "we take source code in binary forms"] + [f"plain words about nothing {i} in the of and" for i in range(60)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(2)
    got = {r["doc_id"]: r for r in scan_licenses(df).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == base(t)
        assert set(filter(None, r["base_labels"].split(","))) <= set(filter(None, r["labels"].split(","))) and 0 <= r["score"] <= 1
    assert got[7]["labels"] == "bsd" and got[7]["score"] > 0.8
    assert got[8]["labels"] == "cc-by-nc" and got[8]["score"] == 1
    assert got[9]["labels"] == "" and all(got[i]["labels"] == "" for i in range(10, 70))
    assert scan_licenses(df.limit(0)).count() == 0


def test_notice_in_many_files(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    df = spark.createDataFrame([(i, notice if i % 3 == 0 else f"plain words {i}") for i in range(60)], "doc_id long, text string")
    assert all(r["labels"] == ("bsd" if r["doc_id"] % 3 == 0 else "") for r in scan_licenses(df).collect())


def test_every_notice_of_a_file(spark):
    notices = [text for _, text, _ in TEMPLATES]
    texts = ["\n".join(notices), f"{notices[5]}. Licensed under CC BY-NC 4.0"] + ["cc by nc licensed under 4 0"] * 20
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(df).collect()}
    assert got == {0: ",".join(sorted({label for label, _, _ in TEMPLATES})), 1: "bsd,cc-by-nc"} | {i: "" for i in range(2, 22)}
