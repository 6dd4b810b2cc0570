"""Dictionary-compressed web archives: WARC records in Zstandard files.

An archive file starts with a skippable frame that holds a Zstandard dictionary
trained on the file's own records. Every record follows as a frame of its own,
so a reader can start at any of them. Spark's text writer puts the files in
place and commits them; the line end it must write is an empty skippable
frame, which readers of the format pass over.

Records whose payload another record holds are written as revisits: headers that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
# A skippable frame of no bytes, as text.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
# Compressed bytes handed to the decompressor at once.
CHUNK = 1 << 13
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORDS = ("page_id long, record_type string, refers_to long, url string, payload_bytes long, "
           "payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _uri(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit carries the size and digest of its payload, not the payload."""
    block = b"" if revisit else HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_uri(page)}",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"Payload-Length: {len(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        head += [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of ``RECORDS`` of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    return (number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), fields.get("WARC-Target-URI"),
            int(fields["Payload-Length"]), fields["WARC-Payload-Digest"][5:], payload)


def archive(records: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    """The bytes of one file: the dictionary's frame, then a frame for each record.

    Records too few or too small to train a dictionary are compressed without one.
    """
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, records, k=200, d=8, level=level)
        body = trained.as_bytes()
        parts = [DICTIONARY_MAGIC.to_bytes(4, "little") + len(body).to_bytes(4, "little") + body]
        packer = zstandard.ZstdCompressor(level=level, dict_data=trained)
    except zstandard.ZstdError:
        parts, packer = [], zstandard.ZstdCompressor(level=level)
    return b"".join([*parts, *map(packer.compress, records)])


def unarchive(data: bytes) -> Iterator[bytes]:
    """The records of a file, in order."""
    unpacker, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, size = (int.from_bytes(data[i:i + 4], "little") for i in (at, at + 4))
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8:at + 8 + size]))
            at += 8 + size
        else:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                parts.append(frame.decompress(data[at:at + CHUNK]))
                at = min(at + CHUNK, len(data))
            at -= len(frame.unused_data)
            yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   file_bytes: int = 8 << 20, dictionary_bytes: int = 64 << 10, level: int = 3,
                   least_revisit: int = 0) -> None:
    """Write one record per page into files of about ``file_bytes`` uncompressed bytes.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one
    with the largest id keeps the payload. NULL payloads count as empty, NULL
    urls are left out, and pages that repeat both id and payload are all written in full.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    key = F.when(F.length("payload") >= least_revisit, F.sha2("payload", 256))
    # Only payloads that repeat are joined; the ids of a payload's pages are counted before they are shuffled.
    keepers = (rows.select("page_id", key.alias("_sha")).where("_sha IS NOT NULL").groupBy("_sha")
               .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page, address, payload, keeper in zip(*(c for c in batch.columns), strict=True):
                page, keeper = page.as_py(), keeper.as_py()
                held.append(record(page, address.as_py(), payload.as_py(), keeper, keeper is not None and keeper != page))
                size += len(held[-1])
                if size >= file_bytes:
                    yield pa.record_batch({"archive": pa.array([archive(held, dictionary_bytes, level)], pa.binary())})
                    held, size = [], 0
        if held:
            yield pa.record_batch({"archive": pa.array([archive(held, dictionary_bytes, level)], pa.binary())})

    (rows.withColumn("_sha", key).join(keepers, "_sha", "left").select("page_id", "url", "payload", "keeper")
     .mapInArrow(compress, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``; a revisit has no payload of its own."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                            for n, t in (c.split() for c in RECORDS.split(", "))])
        for batch in batches:
            for data in batch.column(0):
                found = [parse(x) for x in unarchive(data.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(unpack, RECORDS)
