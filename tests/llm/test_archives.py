"""Archives: exact round trips, revisits, and readers that notice damage."""

from __future__ import annotations

import hashlib
import io
import struct

import pytest
import zstandard

from quarry.llm.archives import build_record, parse_record, parse_response, read_archive, read_archives, train_dictionary, write_archive, write_archives
from quarry.session import run_folder


def test_round_trip(spark):
    long, short = "<p>é</p>" * 40, "<p>"
    pages = [(i, f"http://example.org/{i}", f"<html>{i} " + "text " * (i % 50)) for i in range(100, 400)]
    pages += [(7, "u", long), (3, None, long), (9, "a b\r\nX: y", long), (11, "", short), (12, "", short), (13, "", None), (None, "n", long), (None, "n", "alone" * 50)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, record_type string").repartition(3)
    archives = write_archives(df, run_folder(spark, "test-warc"), archive_bytes=20_000)
    assert archives.count() > 3
    got = read_archives(archives, with_payload=True).collect()
    key = lambda x: str(x)
    assert sorted(((r["page_id"], bytes(r["payload"])) for r in got if r["record_type"] == "response"), key=key) == sorted(
        ((i, (h or "").encode()) for i, _, h in pages if h != long or i == 3), key=key
    )
    assert {(r["page_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit"} == {(7, 3), (9, 3), (None, 3)}
    full = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in got if r["page_id"]}
    assert full == {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in pages if i}
    assert read_archives(write_archives(df.limit(0), run_folder(spark, "test-warc"))).count() == 0


def record(i: int) -> bytes:
    body = f"<html><p>number {i}</p></html>".encode() * 20
    return build_record("response", f"urn:page:{i}", "2020-01-01T00:00:00Z", "about:blank", hashlib.sha256(body).hexdigest(), len(body), body, None)


@pytest.mark.parametrize("squeezed", [False, True])
def test_dictionary_frame(squeezed):
    records = [record(i) for i in range(300)]
    dictionary = train_dictionary(records)
    out = io.BytesIO()
    write_archive(out, iter(records), dictionary)
    data = out.getvalue()
    assert dictionary and struct.unpack("<I", data[:4])[0] == 0x184D2A5D
    if squeezed:
        small = zstandard.ZstdCompressor().compress(dictionary)
        data = data[:4] + struct.pack("<I", len(small)) + small + data[8 + len(dictionary) :]
    assert list(read_archive(io.BytesIO(data), chunk_bytes=777)) == records
    with pytest.raises(ValueError):
        list(read_archive(io.BytesIO(data[:-3])))


def test_damaged_records():
    good = record(1)
    parse_response(*parse_record(good))
    for bad in (good[:-1], good.replace(b"WARC/1.1", b"WARC/9"), good.replace(b"WARC-Date", b"Date"), good.replace(b"\r\nContent-Type: app", b"\r\nbroken app"), b""):
        with pytest.raises(ValueError):
            parse_record(bad)
    with pytest.raises(ValueError):
        parse_response(*parse_record(good.replace(b"number", b"nUmber")))
