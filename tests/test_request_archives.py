"""Loading yearly archives into the stored tables, and loading them again."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest

from quarry.plans import request_archives


def land(**archives: str) -> str:
    folder = tempfile.mkdtemp(prefix="quarry-land-")
    for name, body in archives.items():
        with zipfile.ZipFile(os.path.join(folder, f"{name}.zip"), "w") as zf:
            zf.writestr("data.csv", body)
    return folder


def tables(spark, base: str) -> tuple:
    read = lambda name: spark.read.parquet(f"{base}/{name}")
    rows = request_archives.stored_requests(spark, base).select("request_id", "archive", "created_date", "status", "ward", "request_type")
    return (
        sorted((r[0], r[1], str(r[2]), *r[3:]) for r in rows.collect()),
        sorted((r["archive"], str(r["request_id"])) for r in read("undated_requests").collect()),
        sorted((r["archive"], r["column"]) for r in read("lacking_columns").collect()),
    )


def test_republished_archive_replaces_its_rows(spark):
    base = tempfile.mkdtemp(prefix="quarry-tables-")
    first = land(
        sr_2024="Request ID,Creation Date,Ward\n1,2024-01-02,North (01)\n1,2024-01-02,North (01)\n2,,East\n3,2024-05-01T10:00:00.000,\n",
        sr_2025="Request ID,Creation Date,Ward\n4,2025-01-02,unknown\n5,2025-13-01,\nx,2025-01-01,\n",
    )
    request_archives.refresh(spark, first, base)
    rows, undated, lacking = tables(spark, base)
    assert rows == [
        (1, 2024, "2024-01-02 00:00:00", "Unknown", "North (01)", None),
        (3, 2024, "2024-05-01 10:00:00", "Unknown", None, None),
        (4, 2025, "2025-01-02 00:00:00", "Unknown", "unknown", None),
    ]
    assert undated == [(2024, "2"), (2025, "5"), (2025, "x")]
    assert lacking == [(y, c) for y in (2024, 2025) for c in ("service_request_type", "status")]
    second = land(sr_2025='Request ID,Creation Date,Ward,Status,Service Request Type\n6,2025-02-03,W,,"Tree, fallen "\n7,2025-02-04,W,closed,\n')
    for _ in range(2):
        request_archives.refresh(spark, second, base)
        again, undated, lacking = tables(spark, base)
        assert again == rows[:2] + [(6, 2025, "2025-02-03 00:00:00", None, "W", "Tree, fallen "), (7, 2025, "2025-02-04 00:00:00", "closed", "W", None)]
        assert undated == [(2024, "2")] and lacking == [(2024, "service_request_type"), (2024, "status")]
    # A year published without rows loses its earlier ones.
    request_archives.refresh(spark, land(sr_2025="Request ID,Creation Date\n"), base)
    assert [r[0] for r in tables(spark, base)[0]] == [1, 3]


def test_archive_without_a_year_is_refused(spark):
    with pytest.raises(ValueError):
        request_archives.refresh(spark, land(latest="Request ID\n1\n"), tempfile.mkdtemp())
