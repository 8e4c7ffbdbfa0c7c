"""Scans and sinks on small files written by the tests themselves."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from quarry.sources import files, sinks


def scratch() -> str:
    return tempfile.mkdtemp(prefix="quarry-src-")


def test_csv_keeps_spaces_and_reads_blanks_as_null(spark):
    folder = scratch()
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write('a,b,n\n" x ",,1\n"say ""hi""",""," 2"\n')
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("n", T.StringType())])
    rows = files.read_csv(spark, folder, schema=schema).collect()
    assert [tuple(r) for r in rows] == [(" x ", None, "1"), ('say "hi"', None, " 2")]


def test_headerless_clinical_lines(spark):
    folder = scratch()
    with open(os.path.join(folder, "p.csv"), "w") as fh:
        fh.write(", ".join(["63.0"] * 13 + ["?"]) + "\n")
        fh.write(",".join(["1"] * 12 + ["NaN", "2"]) + "\n")
    rows = files.read_headerless_csv(spark, folder).collect()
    assert rows[0]["age"] == 63.0 and rows[0]["num"] is None
    assert rows[1]["thal"] is None and rows[1]["num"] == 2.0


def _zip(path: str, members: list[tuple[str, str]]) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        for name, body in members:
            zf.writestr(name, body)


def test_zip_takes_first_csv_member(spark):
    folder = scratch()
    _zip(os.path.join(folder, "a.zip"), [("README.txt", "x"), ("one.CSV", "request_id,status\n1,Closed\n2,\n"), ("two.csv", "request_id\n9\n")])
    _zip(os.path.join(folder, "b.zip"), [("data.csv", "status,request_id\nOpen,3\n")])
    rows = sorted(tuple(r) for r in files.read_zip_csv(spark, folder, ["request_id", "status"]).collect())
    assert rows == [("a.zip", "1", "Closed"), ("a.zip", "2", None), ("b.zip", "3", "Open")]


def test_publisher_headings_become_standard_names(spark):
    folder = scratch()
    _zip(os.path.join(folder, "a.zip"), [("a.csv", "Creation Date,Service Request Type\n2025-01-02,Pothole\n")])
    _zip(os.path.join(folder, "b.zip"), [("b.csv", "Ward,Creation Date\n,2025-01-03\n")])
    present = files.zip_csv_columns(spark, folder)
    assert present == ["creation_date", "ward", "service_request_type"]
    rows = sorted(tuple(r) for r in files.read_zip_csv(spark, folder, present).collect())
    assert rows == [("a.zip", "2025-01-02", None, "Pothole"), ("b.zip", "2025-01-03", None, None)]


def test_zip_without_csv_fails(spark):
    folder = scratch()
    _zip(os.path.join(folder, "c.zip"), [("notes.txt", "nothing here")])
    with pytest.raises(Exception):
        files.read_zip_csv(spark, folder, ["request_id"]).collect()


def test_jsonl_defaults_for_absent_and_null(spark):
    folder = scratch()
    # Made-up posts for the test.
    lines = [
        {"id": 1, "date": "2025-03-01T23:30:00-05:00", "content": "a", "user": {"username": "u1", "displayName": "U"}},
        {"id": 2, "date": "2025-03-02T01:00:00+00:00", "content": "b", "user": {"username": "u2"}, "sourceLabel": None, "hashtags": None},
        {"id": 3, "date": "2025-03-02T01:00:00+00:00", "content": "c", "user": {"username": "u3"}, "sourceLabel": "Web", "hashtags": ["x"]},
    ]
    with open(os.path.join(folder, "posts.json"), "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines))
    rows = {r["post_id"]: r for r in files.read_posts_jsonl(spark, folder).collect()}
    assert str(rows[1]["date"]) == "2025-03-01" and rows[1]["source"] == "" and rows[1]["hashtags"] == []
    assert rows[2]["source"] == "" and rows[2]["hashtags"] == []
    assert rows[3]["source"] == "Web" and rows[3]["hashtags"] == ["x"]


def test_named_folder_holds_one_run(spark):
    base = scratch()
    first = spark.createDataFrame([("a", 1), ("b", 2)], "status string, count long")
    second = spark.createDataFrame([("a", 5)], "status string, count long")
    for fmt in ("parquet", "json", "csv"):
        for table in (first, second):
            folder = sinks.write_results(table, base, f"t_{fmt}", fmt)
        plain = spark.read.format(fmt).option("header", True).load(folder)
        for got in (plain, sinks.read_results(spark, base, f"t_{fmt}", fmt)):
            assert [(r["status"], int(r["count"])) for r in got.collect()] == [("a", 5)]
    sinks.write_results(first.limit(0), base, "t_parquet")
    assert sinks.read_results(spark, base, "t_parquet").count() == 0


def test_writes_that_break_off(spark, monkeypatch):
    base = scratch()
    rows = [spark.createDataFrame([(i,)], "n long") for i in range(4)]
    read = lambda: [r["n"] for r in sinks.read_results(spark, base, "t").collect()]
    sinks.write_results(rows[0], base, "t")
    moves, real = [], sinks._Folders.move

    def stop_after(count):
        moves.clear()

        def move(self, source, target):
            if len(moves) == count:
                raise KeyboardInterrupt
            moves.append(target)
            real(self, source, target)

        monkeypatch.setattr(sinks._Folders, "move", move)

    for count, seen in ((0, 0), (1, 0)):
        stop_after(count)
        with pytest.raises(KeyboardInterrupt):
            sinks.write_results(rows[1], base, "t")
        assert read() == [seen] and [r["n"] for r in spark.read.parquet(f"{base}/t").collect()] == [seen]
    stop_after(2)
    with pytest.raises(KeyboardInterrupt):
        sinks.write_results(rows[2], base, "t")
    assert read() == [2]
    monkeypatch.setattr(sinks._Folders, "move", real)
    sinks.write_results(rows[3], base, "t")
    assert read() == [3] and [r["n"] for r in spark.read.parquet(f"{base}/t").collect()] == [3]


def test_partitions_are_replaced_one_by_one(spark):
    base = scratch()
    write = lambda rows, values: sinks.replace_partitions(spark.createDataFrame(rows, "n long, year int"), base, "t", "year", values)
    read = lambda: sorted((r["year"], r["n"]) for r in spark.read.parquet(f"{base}/t").collect())
    write([(1, 2023), (2, 2024), (3, 2025)], [2023, 2024, 2025])
    write([(4, 2025), (5, 2025)], [2025])
    assert read() == [(2023, 1), (2024, 2), (2025, 4), (2025, 5)]
    write([(6, 2023)], [2023, 2024])
    assert read() == [(2023, 6), (2025, 4), (2025, 5)]
