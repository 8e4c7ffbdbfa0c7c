"""Quality counts against plain Python on odd and made-up texts."""

from __future__ import annotations

import random
import re

from quarry.llm.quality import Rule, good_documents, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen: dict = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    covered = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n\n", "a", "a b", "a b c", "a a a a", "﻿ x  y #$|", "😀😀 é\v\fz", "l\nl\n l\nl", "x y z " * 3000]
    texts += ["".join(rng.choice(["a", "b", "cc", " ", " ", "\n", "é", "#", "\t"]) for _ in range(rng.randint(1, 400))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in judge_quality(df).collect()}
    for i, t in enumerate(texts):
        r, want = got[i], counts(t)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, t[:80]
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])
        assert r["kept"] == (not r["failed_rules"])


def test_rules_table_and_empty_input(spark):
    df = spark.createDataFrame([(1, "one two"), (None, "# # #")], "doc_id long, text string")
    rows = judge_quality(df, base_rules=[Rule("some words", "n_words", low=1)], rules=[Rule("symbols", "n_symbols", "n_words", high=0.5)]).collect()
    assert {r["doc_id"]: (r["kept"], r["failed_rules"]) for r in rows} == {1: (True, []), None: (False, ["symbols"])}
    assert judge_quality(df.limit(0)).count() == 0


def test_stop_words_only_where_the_list_is_for(spark):
    text = "слово " * 20 + " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, text, "en"), (2, text, "ru"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["failed_rules"] for r in judge_quality(df).collect()} == {1: ["stop words"], 2: [], 3: []}
    assert [r["doc_id"] for r in good_documents(df).orderBy("doc_id").collect()] == [2, 3]
    assert judge_quality(df.drop("lang")).filter("kept").count() == 3


def test_no_python_in_the_plan(spark):
    plan = judge_quality(spark.createDataFrame([(1, "x")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
