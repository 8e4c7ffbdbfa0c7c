"""A stored request table kept current from republished yearly archives.

A load reads ZIP archives whose names hold their year, such as 'sr_2025.zip', and
replaces what the stored tables hold of those years. Three tables lie under one
folder, each with a folder per archive:

- requests: one row per request with a creation date;
- undated_requests: rows as written whose number or date does not parse;
- lacking_columns: standard columns that the archive does not have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_wall_clock
from quarry.sources import files, sinks

REQUESTS, UNDATED, LACKING = "requests", "undated_requests", "lacking_columns"
COLUMNS = ["request_id", "creation_date", "status", "ward", "service_request_type"]


def refresh(spark: SparkSession, archives: str | Sequence[str], base: str) -> None:
    """Bring the tables under base up to date with a folder of archives, or the listed ones.

    The publisher's headings are mapped to standard names. A status column that
    an archive lacks reads as 'Unknown', other columns as null. Repeating a load
    leaves the same rows. Years that the archives don't name stay as they are.
    """
    year = F.regexp_extract("archive", "([0-9]{4})", 1).try_cast("int")
    found: dict[str, set[str]] = {}
    years: dict[str, int] = {}
    # One row per archive and heading.
    for r in files.zip_csv_headings(spark, archives).select("archive", year.alias("year"), "column").distinct().collect():
        if r["year"] is None:
            raise ValueError(f"the name of archive {r['archive']} holds no year")
        found.setdefault(r["archive"], set()).add(r["column"])
        years[r["archive"]] = r["year"]
    if not found:
        return
    lacking = [(c, years[name]) for name, columns in sorted(found.items()) for c in COLUMNS if c not in columns]
    sinks.replace_partitions(spark.createDataFrame(lacking, "column string, archive int"), base, LACKING, "archive", years.values())
    without_status = [name for name, columns in found.items() if "status" not in columns]
    raw = files.read_zip_csv(spark, archives, COLUMNS).select(
        year.alias("archive"),
        *[F.when(F.col("archive").isin(without_status), "Unknown").otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in COLUMNS],
        F.col("request_id").try_cast("bigint").alias("number"),
        parse_wall_clock(F.col("creation_date")).alias("created_date"),
    )
    # Both tables take their rows from one reading of the archives.
    raw = raw.persist()
    usable = F.col("number").isNotNull() & F.col("created_date").isNotNull()
    dated = raw.filter(usable).dropDuplicates(["archive", "number"])
    dated = dated.select(F.col("number").alias("request_id"), "archive", "created_date", "status", "ward", F.col("service_request_type").alias("request_type"))
    sinks.replace_partitions(dated, base, REQUESTS, "archive", years.values())
    sinks.replace_partitions(raw.filter(~usable).select("archive", *COLUMNS), base, UNDATED, "archive", years.values())
    raw.unpersist()


def stored_requests(spark: SparkSession, base: str) -> DataFrame:
    """The stored requests of all archives."""
    schema = "request_id bigint, created_date timestamp_ntz, status string, ward string, request_type string, archive int"
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{REQUESTS}").select(
        "request_id", "archive", "created_date", "status", "ward", "request_type"
    )
