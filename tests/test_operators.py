"""Operators on small hand-made tables: worked examples and brute-force comparisons."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import activity, clean, features, metrics, requests, sampling, stats, text


def test_latest_resource_example(spark):
    res = [("311 2023", "ZIP", "u1"), ("311 2024", "zip", "u2"), ("zzz", "ZIP", "u3"), ("311 2025", "CSV", "u4")]
    rows = [
        (1, {"resources": [{"name": n, "format": f, "url": u} for n, f, u in res]}),
        (2, {"resources": [{"name": n, "format": f, "url": u} for n, f, u in res[2:]]}),
        (3, None),
        (4, {"resources": [{"name": None, "format": "Zip", "url": "a"}, {"name": None, "format": "ZIP", "url": "b"}]}),
    ]
    df = spark.createDataFrame(rows, "package_id long, result struct<resources: array<struct<name string, format string, url string>>>")
    out = {r["package_id"]: (r["name"], r["url"], r["matched"]) for r in requests.latest_resource(df).collect()}
    assert out[1] == ("311 2024", "u2", True)
    assert out[2] == ("zzz", "u3", False)
    assert out[3] == (None, None, None)
    assert out[4] == (None, "a", False)


def test_one_hot_and_standardize_examples(spark):
    fit = spark.createDataFrame([("b",), ("a",)], "t string")
    enc = features.fit_one_hot(fit, ["t"])
    app = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "t string")
    assert [r[0] for r in app.select(enc.vector("t")).collect()] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    sc = features.fit_scaler(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"])
    vals = spark.createDataFrame([(1.0,), (3.0,), (5.0,)], "x double").select(sc.column("x")).collect()
    assert [r[0] for r in vals] == [-1.0, 1.0, 3.0]
    const = features.fit_scaler(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"])
    assert spark.createDataFrame([(2.0,)], "x double").select(const.column("x")).first()[0] == 0.0


def test_median_example_and_brute_force(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    out, med = clean.impute_median(df, "v")
    assert med == 2.5
    assert sorted(r["v"] for r in out.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]
    rng = random.Random(7)
    for n in (1, 2, 7, 1000):
        vals = [rng.choice([rng.random(), 5.0]) for _ in range(n)]
        got = stats.exact_median(spark.createDataFrame([(v,) for v in vals], "v double"), "v")
        assert got == pytest.approx(float(np.median(vals)))


def test_impute_mode_smallest_on_ties(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 1.0), (3, None), (4, 2.0), (5, 1.0)], "id long, a double")
    out = {r["id"]: (r["a"], r["filled"]) for r in clean.impute_mode(df, ["a"], keep=["id"]).collect()}
    assert out[3] == (1.0, 1) and out[1] == (2.0, 0)


def test_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (4.0, 6.0), (None, 9.0), (7.0, None)], "x double, y double")
    out = {(r["a"], r["b"]): r["r"] for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert out[("x", "y")] == pytest.approx(0.866025, abs=1e-6)
    assert out[("y", "x")] == out[("x", "y")]
    assert out[("x", "x")] == 1.0
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "c double, y double")
    got = {(r["a"], r["b"]): r["r"] for r in stats.correlation_matrix(const, ["c", "y"]).collect()}
    assert got[("c", "y")] is None and got[("c", "c")] is None


def test_summary_statistics_brute_force(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 20, 37).astype(float)
    df = spark.createDataFrame([(float(v), None) for v in vals], "x double, e double")
    rows = {r["column"]: r for r in stats.summary_statistics(df, ["x", "e"]).collect()}
    x = rows["x"]
    assert x["count"] == 37
    assert x["std"] == pytest.approx(np.std(vals, ddof=1))
    for name, q in (("p25", 25), ("median", 50), ("p75", 75)):
        assert x[name] == pytest.approx(np.percentile(vals, q))
    assert rows["e"]["count"] == 0 and rows["e"]["mean"] is None


def test_split_example_and_partition_independence(spark):
    d = spark.createDataFrame([(i, 0 if i < 7 else 1) for i in range(11)], "id long, label int")
    counts = {(r["label"], r["part"]): r["count"] for r in sampling.stratified_split(d, "id", "label", 0.3).groupBy("label", "part").count().collect()}
    assert counts == {(0, "train"): 4, (1, "train"): 3, (0, "test"): 3, (1, "test"): 1}
    big = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(500)], "id long, label int")
    a = {r["id"]: r["part"] for r in sampling.stratified_split(big, "id", "label", 0.3).collect()}
    b = {r["id"]: r["part"] for r in sampling.stratified_split(big.repartition(13), "id", "label", 0.3).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == math.ceil(0.3 * 500)


def test_folds_balanced(spark):
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(103)], "id long, label int")
    out = sampling.stratified_folds(df, "id", "label", 5).groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("pos")).collect()
    sizes = [r["n"] for r in out]
    pos = [r["pos"] for r in out]
    assert sorted(r["fold"] for r in out) == [1, 2, 3, 4, 5]
    assert max(sizes) - min(sizes) <= 1 and max(pos) - min(pos) <= 1


def test_sample_exact_and_undersample(spark):
    df = spark.range(3000).withColumnRenamed("id", "k").withColumn("l", (F.col("k") % 10 == 0).cast("int"))
    s1 = {r["k"] for r in sampling.sample_exact(df, "k", 700).collect()}
    s2 = {r["k"] for r in sampling.sample_exact(df.repartition(7), "k", 700).collect()}
    assert len(s1) == 700 and s1 == s2
    assert sampling.sample_exact(df, "k", 5000).count() == 3000
    u = sampling.undersample(df, "k", "l").groupBy("l").count().collect()
    assert {r["l"]: r["count"] for r in u} == {0: 300, 1: 300}


def test_smote_example_and_between_parents(spark):
    rows = [(i, [float(i), float(i % 3)], int(i >= 20)) for i in range(26)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label int")
    out = features.smote(df, "id", "label")
    synth = [r for r in out.collect() if r["synthetic"]]
    assert len(synth) == 14 and all(r["label"] == 1 and r["id"] is None for r in synth)
    mins = np.array([r[1] for r in rows if r[2] == 1])
    for r in synth:
        assert np.all(r["features"] >= mins.min(axis=0) - 1e-9) and np.all(r["features"] <= mins.max(axis=0) + 1e-9)
    assert out.filter(~F.col("synthetic")).count() == 26
    with pytest.raises(ValueError):
        features.smote(df.filter((F.col("label") == 0) | (F.col("id") < 25)), "id", "label")


WORKED = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.5), (0, 0.3), (1, 0.2), (0, 0.1)]


def scored(spark, rows=WORKED):
    return spark.createDataFrame(rows, "label int, score double").withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_metrics_worked_rows(spark):
    df = scored(spark)
    cm = {(r["label"], r["prediction"]): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(1, 1): 3, (0, 1): 1, (1, 0): 1, (0, 0): 3}
    rep = {r["row"]: r for r in metrics.classification_report(df).collect()}
    assert rep["1"]["precision"] == 0.75 and rep["1"]["recall"] == 0.75 and rep["accuracy"]["f1"] == 0.75
    assert rep["accuracy"]["precision"] is None and rep["macro avg"]["support"] == 8
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.71875)
    assert metrics.average_precision(df).first()["ap"] == pytest.approx(0.747024, abs=1e-6)
    roc = sorted((r["ordinal"], r["threshold"]) for r in metrics.roc_curve(df).collect())
    assert [t for _, t in roc] == [None, 0.9, 0.8, 0.6, 0.3, 0.2, 0.1]
    pr = sorted((r["ordinal"], r["recall"]) for r in metrics.pr_curve(df).collect())
    assert pr[0] == (0, 0.0) and len(pr) == 8
    one_class = scored(spark, [(1, 0.4), (1, 0.6)])
    assert metrics.roc_auc(one_class).first()["auc"] is None
    assert metrics.roc_curve(one_class).count() == 0


def test_auc_is_pairwise_win_rate(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert metrics.roc_auc(scored(spark, rows)).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


LEXICON = [("good", 2.0, "word"), ("bad", -2.0, "word"), ("very", 0.293, "booster"), ("not", None, "negation"),
           ("never", None, "negation"), ("so", 0.293, "booster"), ("kind", 1.0, "word")]


def python_compound(words, lex):
    toks = [t for t in words.split() if len(t) >= 2]
    but = toks.index("but") if "but" in toks else -1
    total = 0.0
    for i, t in enumerate(toks):
        kind, val = lex.get(t, (None, None))
        v = val if kind == "word" and not (t == "kind" and i + 1 < len(toks) and toks[i + 1] == "of") else 0.0
        if v == 0:
            continue
        for d, w in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            j = i - d
            if j < 0 or lex.get(toks[j], (None,))[0] == "word":
                continue
            pk, pv = lex.get(toks[j], (None, None))
            if pk == "booster":
                v += pv * (1 if v > 0 else -1) * w
            if toks[j] == "never" and toks[j + 1] in ("so", "this"):
                v *= 1.25
            elif pk == "negation":
                v *= -0.74
        if but >= 0:
            v = v * 0.5 if i < but else v * 1.5 if i > but else v
        total += v
    return round(total / math.sqrt(total * total + 15), 4)


def test_sentiment_examples_and_brute_force(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    texts = ["good", "not good", "very good", "good but bad", "", "never so good", "kind of bad", "a good"]
    rng = random.Random(2)
    vocab = ["good", "bad", "very", "not", "never", "so", "this", "but", "kind", "of", "x", "the"]
    texts += [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, clean_text string")
    got = {r["post_id"]: r["compound"] for r in text.sentiment_scores(df, lex).collect()}
    assert len(got) == len(texts)
    assert [got[i] for i in range(5)] == [0.4588, -0.357, 0.5095, -0.4588, 0.0]
    lookup = {t: (k, v) for t, v, k in LEXICON}
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(python_compound(t, lookup), abs=1e-4), t


def test_word_frequencies_fold_plurals(spark):
    posts = spark.createDataFrame([("cats cat the dogs class classes glass",), ("cats a",)], "clean_text string")
    stop = spark.createDataFrame([("the",), ("a",)], "word string")
    out = {r["word"]: (r["count"], r["weight"]) for r in text.word_frequencies(posts, stop, 200).collect()}
    assert out["cat"] == (3, 1.0)
    assert "dogs" in out and "class" in out and "classes" in out and "the" not in out


def test_dedupe_posts_keeps_earliest(spark):
    rows = [
        (1, "2025-01-02T00:00:00+00:00", "hello world"),
        (2, "2025-01-01T20:00:00-05:00", "RT @bob_1: hello world"),
        (3, "2025-01-01T00:00:00+00:00", "RT @bob: hello wor"),
        (4, "2025-01-03T00:00:00+00:00", " hello world "),
    ]
    df = spark.createDataFrame(rows, "post_id long, date string, content string")
    out = {r["text_key"]: (r["post_id"], r["copies"]) for r in text.dedupe_posts(df).collect()}
    assert out["hello world"] == (1, 3)
    assert out["hello wor"] == (3, 1)


def test_hashtags_case_insensitive(spark):
    df = spark.createDataFrame([(1, ["Vax", " vax ", ""]), (2, None), (3, ["VAX", "flu"])], "post_id long, hashtags array<string>")
    out = {r["hashtag"]: r["count"] for r in text.hashtag_counts(df, 20).collect()}
    assert out == {"vax": 3, "flu": 1}


def test_smooth_density_keeps_total(spark):
    cells = spark.createDataFrame([(10, 20, 4), (10, 21, 2), (50, 50, 1)], "cell_lat long, cell_lon long, count long")
    out = requests.smooth_density(cells, radius=1)
    total = out.agg(F.sum("density")).first()[0]
    assert total == pytest.approx(7.0)
    peak = {(r["cell_lat"], r["cell_lon"]): r["density"] for r in out.collect()}
    assert peak[(10, 20)] > peak[(11, 20)] > 0


def test_one_hot_and_stop_words_of_any_number(spark):
    names = [f'n"{i}\\' for i in range(20_000)]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "t string")
    encoder = features.fit_one_hot(df, ["t"], keep_null=True)
    probe = spark.createDataFrame([(names[0],), (names[-1],), (None,), ("new",)], "t string").select("t", encoder.vector("t").alias("v"))
    places = {r["t"]: [i for i, x in enumerate(r["v"]) if x] for r in probe.collect()}
    assert places == {n: [encoder.categories["t"].index(n)] for n in (names[0], names[-1], None)} | {"new": []}
    posts = spark.createDataFrame([(1, f"b {names[5]} a {names[19_999]} a"), (2, names[7]), (3, "")], "id long, clean_text string")
    got = text.remove_stop_words(posts, df.withColumnRenamed("t", "word"), "id").collect()
    assert {r["id"]: r["tokens"] for r in got} == {1: ["b", "a", "a"], 2: [], 3: []}


def test_activity_sorts_bounded_parts_of_a_long_ledger(spark, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_PER_TASK", 10)
    rows = [(i, f"C{i % 7}", "M1", 1.0, i) for i in range(100)]
    ledger = spark.createDataFrame(rows, "txn_id long, name_orig string, name_dest string, amount double, s long").withColumn("event_time", F.timestamp_seconds("s"))
    found = activity.account_activity(ledger)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    got = {r["txn_id"]: tuple(r)[1:] for r in found.collect()}
    assert got == {i: (i // 7, float(i // 7), i, float(i)) for i in range(100)}
