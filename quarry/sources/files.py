"""Scans of landed files: CSV with or without a header, ZIP archives of CSV, JSON-lines posts."""

from __future__ import annotations

import io
import itertools
import re
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import parse_decimal, written_date

# Column order of the headerless clinical file.
PATIENT_FIELDS = [
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal", "num",
]

# Declared schema of the subscriber extract: two counts and one amount are
# typed, everything else (including total_charges, which holds blanks) is text.
SUBSCRIBER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType())]
    + [T.StructField("gender", T.StringType()), T.StructField("senior_citizen", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["partner", "dependents"]]
    + [T.StructField("tenure", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "phone_service", "multiple_lines", "internet_service", "online_security",
            "online_backup", "device_protection", "tech_support", "streaming_tv",
            "streaming_movies", "contract", "paperless_billing", "payment_method",
        ]
    ]
    + [T.StructField("monthly_charges", T.DoubleType()), T.StructField("total_charges", T.StringType())]
    + [T.StructField("churn", T.StringType())]
)

# Fields of the service-request archives, all read as text.
REQUEST_FIELDS = [
    "request_id", "creation_date", "status", "first_3_chars_of_postal_code",
    "intersection_street_1", "intersection_street_2", "ward", "service_request_type",
    "division", "section", "latitude", "longitude", "closed_date",
]

# Nested layout of one captured post in the JSON-lines feed.
POST_JSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField(
            "user",
            T.StructType([T.StructField("username", T.StringType()), T.StructField("displayName", T.StringType())]),
        ),
        T.StructField("sourceLabel", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    null_tokens: Sequence[str] = ("",),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header line.

    With a declared schema (the default for production use) no pass is spent
    on inference; infer=True samples the files instead. Fields keep their
    leading and trailing spaces. Quoted fields use '"' with inner quotes
    doubled. Text values equal to one of null_tokens become null, so an empty
    field reads as null whether it was quoted or not. With multi_line, quoted
    fields may hold line breaks; each file is then read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    tokens = list(null_tokens)
    if not tokens:
        return df
    return df.select(
        *[
            F.when(~F.col(f.name).isin(tokens), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str] = PATIENT_FIELDS, missing: str = "?") -> DataFrame:
    """Read a headerless CSV under fixed names, every field parsed as a decimal.

    Spaces after a comma are skipped. The missing marker, and anything else
    that is not a decimal number, becomes null.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (
        spark.read.option("header", False)
        .option("ignoreLeadingWhiteSpace", True)
        .option("nullValue", missing)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return raw.select(*[parse_decimal(F.col(n)).alias(n) for n in names])


def standard_heading(heading: str) -> str:
    """A publisher's heading as a column name: 'Creation Date' becomes 'creation_date'."""
    return re.sub(r"[^a-z0-9]+", "_", heading.lower()).strip("_")


def _csv_chunks(archive: str, content: bytes, rows: int) -> Iterator[pd.DataFrame]:
    """The archive's first CSV member in chunks of text columns under standard names."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        member = next((i for i in zf.infolist() if i.filename.lower().endswith(".csv")), None)
        if member is None:
            raise ValueError(f"archive {archive} has no CSV member")
        with zf.open(member) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
            for chunk in pd.read_csv(text, dtype=str, keep_default_na=False, na_values=[""], chunksize=rows):
                yield chunk.rename(columns=standard_heading)


def _per_archive(spark: SparkSession, folder: str | Sequence[str], glob: str, read, schema) -> DataFrame:
    """read(name, content) applied to each archive by itself, so a task holds one at a time."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    files = files.load(folder if isinstance(folder, str) else list(folder)).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from read(path.as_py().rsplit("/", 1)[-1], content.as_py())

    return files.groupBy("path").applyInArrow(run, schema)


def zip_csv_headings(spark: SparkSession, folder: str | Sequence[str], glob: str = "*.zip") -> DataFrame:
    """archive, column: the standard name of each heading in an archive's first CSV member."""

    def headings(name: str, content: bytes) -> Iterator[pa.RecordBatch]:
        for first in itertools.islice(_csv_chunks(name, content, 1), 1):
            yield pa.record_batch([pa.array([name] * first.shape[1]), pa.array(list(first.columns))], names=["archive", "column"])

    return _per_archive(spark, folder, glob, headings, "archive string, column string")


def zip_csv_columns(spark: SparkSession, folder: str | Sequence[str], columns: Sequence[str] = REQUEST_FIELDS, glob: str = "*.zip") -> list[str]:
    """Those of `columns` that at least one archive's header line names.

    Passed to read_zip_csv, it keeps a column that no archive has out of the
    table, so that later steps can tell it from one that is empty.
    """
    found = zip_csv_headings(spark, folder, glob).filter(F.col("column").isin(list(columns))).select("column").distinct()
    names = {r["column"] for r in found.collect()}
    return [c for c in columns if c in names]


def read_zip_csv(
    spark: SparkSession,
    folder: str | Sequence[str],
    columns: Sequence[str] = REQUEST_FIELDS,
    glob: str = "*.zip",
    batch_rows: int = 50_000,
) -> DataFrame:
    """Read every ZIP archive in a folder, or the listed ones, taking each archive's first CSV member.

    Archives are spread over tasks and read in parallel. A task holds one
    archive at a time and streams its CSV in batches of batch_rows. Headings are brought to
    standard names first ('Creation Date' is creation_date). The
    member chosen is the first, in archive order, whose name ends in '.csv'
    in any case; an archive without one fails the job. All columns are text
    and empty fields are null. One archive is one binary value, so a single
    archive must stay under 2 GB.
    """
    names = ["archive", *columns]

    def rows(name: str, content: bytes) -> Iterator[pa.RecordBatch]:
        for chunk in _csv_chunks(name, content, batch_rows):
            cells = [pa.array(chunk[c], pa.string(), from_pandas=True) if c in chunk.columns else pa.nulls(len(chunk), pa.string()) for c in columns]
            yield pa.record_batch([pa.array([name] * len(chunk), pa.string()), *cells], names=names)

    return _per_archive(spark, folder, glob, rows, T.StructType([T.StructField(c, T.StringType()) for c in names]))


def read_posts_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read captured posts from JSON lines and flatten them.

    Output: post_id, date (the calendar date written in the post's own
    offset), text, username, source ('' when absent or null) and hashtags
    ([] when absent or null). A date that does not parse fails the job.
    """
    raw = spark.read.schema(POST_JSON_SCHEMA).option("mode", "FAILFAST").json(path)
    return raw.select(
        F.col("id").alias("post_id"),
        written_date(F.col("date")).alias("date"),
        F.col("content").alias("text"),
        F.col("user.username").alias("username"),
        F.coalesce(F.col("sourceLabel"), F.lit("")).alias("source"),
        F.coalesce(F.col("hashtags"), F.array().cast("array<string>")).alias("hashtags"),
    )
