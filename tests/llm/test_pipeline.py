"""Each stage of the corpus pipeline on odd rows, and the pipeline's whole run."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, copies int, key_id int"


def prose(seed: int, n: int = 80) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{a} w{b}" for a, b in zip(rng.choice(["the", "of", "and", "to"], n // 2), rng.integers(0, 5000, n // 2)))


@pytest.fixture(scope="module")
def docs(spark):
    lines = [prose(i) for i in range(90, 94)]
    texts = [None, "", " \n ", "short", prose(1), prose(1), prose(2), prose(2) + " more", "\n".join(lines), "\n".join([prose(5), *lines]), "\n".join([*lines[:3], prose(6)]), prose(7, 60_000)]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), 1, 2, 3) for i, t in enumerate(texts)] + [(None, prose(8), None, None, None, None, None, None)] * 3
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_none(spark, docs, name, stage):
    for rows in (docs, docs.limit(0)):
        out = stage(spark, rows, "")
        count = out.count()
        assert (count > 0) == (rows is docs)
        assert name == "packing" or out.columns == docs.columns


def test_what_stages_decide(spark, docs):
    good = corpus_pipeline.keep_good(spark, docs, "")
    assert {r["doc_id"] for r in good.collect()} == {None, *range(4, 12)}
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, good, "").collect()}
    assert cut[9] == prose(5) and cut[10] == prose(6) and cut[8].count("\n") == 3 and 5 not in cut
    single = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, good, "").collect()]
    assert len(single) == len(set(single)) and 5 not in single and {4, 9, 11} <= set(single)


def test_whole_run(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    full = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n"), F.avg("n")).first()
    assert full[0] <= 2048 and full[1] > 1900
