"""Result tables under fixed names, replaced by swapping folders.

A run is first written beside the tables, under '_runs', which Spark's readers
pass over. Only when all its files are there does its folder take the table's
name, and what stood there moves back under '_runs'. A plain read of the named
folder thus returns one whole run, also after a write that broke off. Earlier
runs stay under '_runs' until a retention job removes them.

On file systems that rename folders in one step, readers never see a part of a
run. If a write stops between its two renames, read_results still finds the new
run and the next write finishes the swap.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv", "json")
RUNS = "_runs"


def _run_id() -> str:
    """A name that sorts by the time of the run."""
    return f"r{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class _Folders:
    """Folder moves on the file system that holds base."""

    def __init__(self, spark: SparkSession, base: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self._files.listStatus(self._path(path))) if self.exists(path) else []

    def move(self, source: str, target: str) -> None:
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def _current(folders: _Folders, base: str, name: str) -> str:
    """Where the table's last finished run lies: under its name, or still waiting for it if a swap broke off."""
    waiting = f"{base}/{RUNS}/waiting/{name}"
    for run in folders.names(waiting)[-1:] if not folders.exists(f"{base}/{name}") else []:
        if folders.exists(f"{base}/{RUNS}/replaced/{name}/{run}"):
            return f"{waiting}/{run}"
    return f"{base}/{name}"


def _swap(folders: _Folders, base: str, name: str, written: str | None, run: str) -> None:
    """Give the folder `written` the table's name; None leaves no folder of that name."""
    table, last = f"{base}/{name}", _current(folders, base, name)
    if last != table:
        folders.move(last, table)
    if folders.exists(table):
        if written:
            folders.move(written, f"{base}/{RUNS}/waiting/{name}/{run}")
            written = f"{base}/{RUNS}/waiting/{name}/{run}"
        folders.move(table, f"{base}/{RUNS}/replaced/{name}/{run}")
    if written:
        folders.move(written, table)


def _writer(df: DataFrame, fmt: str):
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    writer = df.write.mode("errorifexists").format(fmt)
    return writer.option("header", True).option("escape", '"') if fmt == "csv" else writer


def publish(spark: SparkSession, base: str, name: str, write: Callable[[str], None]) -> str:
    """Let write(path) fill a new folder, then give it the name under base; returns the named folder."""
    base, run = base.rstrip("/"), _run_id()
    written = f"{base}/{RUNS}/new/{name}/{run}"
    write(written)
    _swap(_Folders(spark, base), base, name, written, run)
    return f"{base}/{name}"


def write_results(df: DataFrame, base: str, name: str, fmt: str = "parquet") -> str:
    """Write df as the table `name` under base, replacing the last run; returns the table's folder."""
    return publish(df.sparkSession, base, name, _writer(df, fmt).save)


def replace_partitions(df: DataFrame, base: str, name: str, by: str, values: Iterable) -> str:
    """Replace those partitions of the Parquet table `name` that `values` lists with df's rows.

    The table has one folder per value of column `by`. Other partitions stay
    untouched; a listed value without rows in df loses its earlier ones. All
    partitions are written in one job and swapped in one by one.
    """
    base, run = base.rstrip("/"), _run_id()
    values = sorted(set(values))
    written = f"{base}/{RUNS}/new/{name}/{run}"
    df.filter(F.col(by).isin(values)).write.mode("errorifexists").partitionBy(by).parquet(written)
    folders = _Folders(df.sparkSession, base)
    for value in values:
        part = f"{by}={value}"
        _swap(folders, f"{base}/{name}", part, f"{written}/{part}" if folders.exists(f"{written}/{part}") else None, run)
    return f"{base}/{name}"


def read_results(spark: SparkSession, base: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The table `name` as its last finished write left it, also if it has no rows."""
    base = base.rstrip("/")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(_current(_Folders(spark, base), base, name))
