"""WARC archives under Zstandard: one frame per record, with a shared dictionary in front.

A file starts with a skippable frame that holds the dictionary its records were
compressed with; each record is a frame of its own, so a reader can start at any
record. Files are written and read by the executors through the file system that
their address names.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.session import run_folder
from quarry.sources.tables import read_table

# Magic numbers of the dictionary's skippable frame and of a plain frame.
DICTIONARY_FRAME = 0x184D2A5D
PLAIN_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 16_384
# The dictionary is trained on this much of each file's first records.
SAMPLE_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20
# Archives are read one per task, or several beyond this many.
MOST_TASKS = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


def train_dictionary(samples: list[bytes]) -> bytes | None:
    """A dictionary for records like these; None if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return None


def build_record(kind: str, record: str, date: str, uri: str, digest: str, size: int, payload: bytes, refers_to: str | None) -> bytes:
    """One response or revisit record; the block is an HTTP response, without its body in a revisit."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        fields += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Fields (names in lower case) and block of a record; ValueError if it breaks the format."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", first):
        raise ValueError("not a WARC record")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"broken header line {line!r}")
        fields[name.lower()] = value.strip()
    missing = [name for name in NEEDED_FIELDS if name not in fields]
    if missing:
        raise ValueError(f"missing {', '.join(missing)}")
    length = fields["content-length"]
    if not length.isascii() or not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"Content-Length {length} doesn't match the record")
    return fields, rest[:-4]


def parse_response(fields: dict[str, str], block: bytes) -> tuple[int, str, bytes]:
    """Payload size, digest and bytes of a record's HTTP response, all checked."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*([0-9]+)\s*$", head)
    if not gap or not size:
        raise ValueError("the block is not an HTTP response with a length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if fields["warc-type"] == "revisit":
        if payload:
            raise ValueError("a revisit record has a payload")
    elif len(payload) != int(size[1]) or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("the payload doesn't match its length and digest")
    return int(size[1]), digest, payload


def write_archive(stream, records: Iterator[bytes], dictionary: bytes | None) -> int:
    """Write the dictionary and one frame per record; returns the number of records."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if dictionary:
        stream.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    compressor, n = zstandard.ZstdCompressor(level=3, dict_data=shared), 0
    for n, record in enumerate(records, 1):
        stream.write(compressor.compress(record))
    return n


def read_archive(stream, chunk_bytes: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one at a time; ValueError if it is cut short."""
    shared, data = None, stream.read(8)
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        dictionary = stream.read(size)
        if len(dictionary) != size:
            raise ValueError("the dictionary is cut short")
        if dictionary.startswith(PLAIN_FRAME):
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        shared, data = zstandard.ZstdCompressionDict(dictionary), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=shared) if shared else zstandard.ZstdDecompressor()
    while data := data or stream.read(chunk_bytes):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(chunk_bytes)):
                raise ValueError("the last record is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _page_name(number: int | None) -> str:
    return f"urn:page:{'' if number is None else number}"


def _page_number(name: str | None) -> int | None:
    return int(name) if name and (name := name.strip("<>").removeprefix("urn:page:")) else None


def _write_part(folder: str, date: str, archive_bytes: int):
    """A partition of pages to archives in folder; one row per finished archive."""

    def save(records: list[bytes]) -> pa.RecordBatch:
        where, path = fs.FileSystem.from_uri(folder)
        where.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        sample, size = [], 0
        for r in records:
            sample.append(r[: SAMPLE_BYTES // 16])
            size += len(sample[-1])
            if size > SAMPLE_BYTES:
                break
        with where.open_output_stream(f"{path}/{name}", compression=None) as out:
            n = write_archive(out, iter(records), train_dictionary(sample))
        return pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], names=["archive", "records"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page, url, html, digest, first in zip(*(batch[c] for c in ("page", "url", "html", "digest", "refers_to"))):
                page, first = page.as_py(), first.as_py()
                payload = (html.as_py() or "").encode()
                uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url.as_py() or "") or "about:blank"
                kind, refers_to = ("response", None) if first is None else ("revisit", _page_name(first))
                record = build_record(kind, _page_name(page), date, uri, digest.as_py(), len(payload), b"" if refers_to else payload, refers_to)
                records.append(record)
                size += len(record)
                if size >= archive_bytes:
                    yield save(records)
                    records, size = [], 0
        if records:
            yield save(records)

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write every page as a WARC record into archives under folder; returns (archive, records).

    Of equal payloads with least_revisit bytes or more, the one with the
    smallest number is stored and the others refer to it. A null payload is an
    empty one. Rows that share the smallest number are all stored, as are pages
    without a number if no numbered one has the payload. Only archives in the
    returned table are complete: a task that was lost may leave others behind.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long_enough = rows.filter(F.octet_length("html") >= least_revisit)
    first = long_enough.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    records = rows.join(first, "digest", "left").select("page", "url", "html", "digest", refers_to)
    return written(records.mapInArrow(_write_part(folder, date, archive_bytes), "archive string, records long"), "archives")


RECORD = "archive string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all listed archives, validated; a broken one fails the job with its archive's name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")] + ["payload"] * with_payload
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()] + [pa.binary()] * with_payload
        make = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                where, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with where.open_input_stream(path, compression=None) as stream:
                    records = read_archive(stream)
                    while True:
                        try:
                            record = next(records, None)
                            if record is None:
                                break
                            fields, block = parse_record(record)
                            size, digest, payload = parse_response(fields, block)
                        except (ValueError, zstandard.ZstdError) as e:
                            raise ValueError(f"{archive}: {e}") from e
                        row = (archive, _page_number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], _page_number(fields.get("warc-refers-to")), size, digest)
                        rows.append(row + (payload,) * with_payload)
                        held += len(payload) * with_payload + 1000
                        if held > 8 << 20:
                            yield make(rows)
                            rows, held = [], 0
                if rows:
                    yield make(rows)

    tasks = max(1, min(archives.count(), MOST_TASKS))
    return archives.select("archive").repartition(tasks).mapInArrow(run, RECORD + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back, and say what each record holds."""
    archives = write_archives(read_table(spark, folder, "pages"), run_folder(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
