"""Repeated runs of lines against a plain search."""

from __future__ import annotations

import random

import pytest

from quarry.llm.lines import remove_repeated_lines


def plain(rows, n):
    first, full = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        lines = (text or "").split("\n")
        full[i] = [k for k, line in enumerate(lines) if line.encode().split()]
        for s in range(len(full[i]) - n + 1):
            first.setdefault(tuple(lines[k] for k in full[i][s : s + n]), (i, s))
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = set()
        for s in range(len(full[i]) - n + 1):
            where, start = first[tuple(lines[k] for k in full[i][s : s + n])]
            if (where, start) != (i, s):
                gone.update(full[i][max(s, start + n) if where == i else s : s + n])
        out[i] = (None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    return out


@pytest.mark.parametrize("n", [2, 3, 5])
def test_matches_plain_search(spark, n):
    rng = random.Random(n)
    lines = ["", " ", "a", "b", "c", "d e", "é"] + [f"line {i}" for i in range(12)]
    block = ["one", "", "two", "three", "four", "five", "six"]
    rows = [(i * 2, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 30)))) for i in range(40)]
    rows += [(i, "\n".join([f"start {i}", *block, f"end {i}"])) for i in range(101, 120, 2)]
    rows += [(500, None), (501, "x\n" * 200), (None, "\n".join(block)), (-3, "\n".join(lines * 2))]
    df = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    got = remove_repeated_lines(df, min_lines=n).collect()
    assert {r["doc_id"]: (r["kept"], r["n_removed"]) for r in got} == plain(rows, n)
    assert {r["source"] for r in got} == {"own"}


def test_one_whole_copy_and_all_columns_stay(spark):
    df = spark.createDataFrame([(1, "a\na\na\na\na", 5, 6)], "doc_id long, text string, key_id int, key_text int")
    assert remove_repeated_lines(df).collect()[0].asDict() == {"doc_id": 1, "text": "a\na\na\na\na", "key_id": 5, "key_text": 6, "kept": "a\na\na", "n_removed": 2}


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nd")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["kept"]) for r in remove_repeated_lines(df).collect()) == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d")]
    assert remove_repeated_lines(df.limit(0)).count() == 0


def plain_with_words(rows, min_lines, min_words):
    """Lines gone by document, if runs of every length are compared."""
    full = {i: [(k, line) for k, line in enumerate(text.split("\n")) if line.split()] for i, text in rows}
    seen, gone = {}, {i: set() for i, _ in rows}
    for i in sorted(full):
        for s in range(len(full[i])):
            for n in range(1, min(min_lines, len(full[i]) - s) + 1):
                run = full[i][s : s + n]
                lines = tuple(line for _, line in run)
                if n == min_lines or sum(len(line.split()) for line in lines) >= min_words:
                    where, start = seen.setdefault(lines, (i, s))
                    if (where, start) != (i, s):
                        gone[i].update(k for k, _ in full[i][max(s, start + n) if where == i else s : s + n])
    return {i: len(lines) for i, lines in gone.items()}


@pytest.mark.parametrize("min_lines", [2, 3, 5])
def test_short_runs_of_many_words(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["", *(" ".join(f"w{i}" for _ in range(i % 9 + 1)) for i in range(25))]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 8)))) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_repeated_lines(df, min_lines=min_lines, min_words=10).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == plain_with_words(rows, min_lines, 10)


def test_long_line_goes_by_default(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    half = [" ".join(f"{side}{i}" for i in range(30)) for side in "ab"]
    rows = [(1, passage), (2, f"own\n{passage}\nend"), (3, "\n".join(half)), (4, "\n".join(["own", *half])), (5, half[0])]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {1: passage, 2: "own\nend", 3: rows[2][1], 4: "own", 5: half[0]}
