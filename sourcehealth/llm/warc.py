"""Web archives (WARC 1.1) whose records are compressed one by one with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes that one archive holds on average.
ARCHIVE_BYTES = 32 << 20
#: The dictionary's size, and the records that it is built from: at most so many, and so many bytes of each.
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 8 << 10
LEVEL = 6

#: The frame that carries the dictionary at the start of an archive, and an empty one that any reader skips.
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One archived page: its HTTP response, or only the head of it where another record holds an equal payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "WARC-Profile": REVISIT_PROFILE if refers_to else None,
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like the samples; empty where these are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _page_id(name: str) -> str:
    return f"urn:page:{name}"


def _records(rows: pd.DataFrame, date: str) -> Iterator[bytes]:
    for name, url, payload, other in zip(rows["name"], rows["url"], rows["payload"], rows["refers_to"], strict=True):
        yield record(_page_id(name), url, payload, other and _page_id(other), date)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: dt.datetime | None = None, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archives every page into ``folder``, a new one on any storage that Spark can write to.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the greatest id is a response and the others are revisits that refer to it;
    all other pages are responses.  A dictionary, built once from a sample of the
    records, opens each archive in a skippable frame; then comes a frame for each
    record, so that any of them can be read alone.  Spark's text writer puts the
    frames on storage, since it publishes a task's file only when it is whole and
    once, also after a retry; in place of a line's end it writes an empty frame.
    Hence the files are named ``part-*.txt``.  Each is a complete ``.warc.zst``.

    A null payload is empty; a null URL is left out; white space and control
    characters in a URL are percent-encoded.  A row without an id gets a record id
    of its own and is always a response.  Rows that repeat an id and its payload
    are judged alike.  An empty table gives a folder without archives.
    """
    name = F.col(f"`{id_col}`")
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(name.alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    hashed = rows.select("id", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("content"))
    alike = hashed.where(F.col("size") >= min_revisit_bytes).groupBy("content").agg(F.max("id").alias("response"), F.count("id").alias("n"))
    revisits = hashed.where("id is not null").join(alike.where("n > 1").drop("n"), "content").where("id <> response").select(
        F.col("id").alias("own_id"), F.col("content").alias("own_content"), F.col("response").cast("string").alias("refers_to")).distinct()

    count, size = hashed.agg(F.count("size"), F.sum("size")).first()
    stamp = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    named = F.coalesce(F.col("id").cast("string"), F.concat(F.lit("unnamed:"), F.uuid()))
    share = min(1.0, 2 * SAMPLE_RECORDS / max(count, 1))
    sample = rows.sample(share, seed=1).limit(SAMPLE_RECORDS).select(
        named.alias("name"), "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"), F.lit(None).cast("string").alias("refers_to")).toPandas()
    dictionary = _dictionary(list(_records(sample, stamp)))

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_checksum=True)
        lead = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"frame": lead + [compressor.compress(own) for own in _records(batch, stamp)]})
                lead = []

    # Both sides are dealt out alike, so that the join moves no payload again.
    archives = 1 + int(size or 0) // archive_bytes
    joined = rows.withColumn("content", F.sha2("payload", 256)).repartition(archives, "id", "content").join(
        revisits.repartition(archives, "own_id", "own_content"),
        (F.col("id") == F.col("own_id")) & (F.col("content") == F.col("own_content")), "left")
    archived = joined.select(named.alias("name"), "url", "payload", "refers_to").mapInPandas(frames, "frame binary")
    archived.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Named fields up to the next empty line, names in lower case."""
    fields = {}
    for line in iter(stream.readline, b"\r\n"):
        if not line:
            raise ValueError("an archived record ends within its head")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(archive: bytes) -> Iterator[tuple]:
    """The responses and revisits of one archive, as in ``RECORDS``; a payload that does not match its digest is an error."""
    mark, size = struct.unpack("<II", archive[:8]) if len(archive) >= 8 else (0, 0)
    trained = None
    if mark == DICTIONARY_FRAME:
        content = archive[8 : 8 + size]
        # A dictionary may itself be compressed.
        trained = zstandard.ZstdCompressionDict(
            zstandard.ZstdDecompressor().decompressobj().decompress(content) if content[:4] == zstandard.FRAME_HEADER else content)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(archive, read_across_frames=True))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a web archive")
        head = _fields(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        if head["warc-type"] not in ("response", "revisit"):
            continue
        body = io.BytesIO(block)
        body.readline()
        http = _fields(body)
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        payload = body.read() if head["warc-type"] == "response" else None
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError("an archived payload does not match its digest")
        yield (head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"),
               head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None, digest, int(http["content-length"]), payload)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The archived pages: ``record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload``.

    A revisit has the digest and size of the payload that it does not repeat.
    Every response is read and checked against its digest, also where
    ``payloads`` is false and the column stays null.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for row in read_records(archive):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += len(row[-1] or b"") if payloads else 100
                    if size > SAMPLE_RECORDS * SAMPLE_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(read, RECORDS)
