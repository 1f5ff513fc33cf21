"""WARC archives as seekable Zstandard bundles, written and read back by Spark tasks."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import slices
from orderlake.llm.storage import Scratch, with_small_batches

# The seekable format: a skippable frame at the end lists every frame's compressed and plain size.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("frame_start", pa.int64()),
                    ("frame_bytes", pa.int64()), ("start", pa.int64()), ("bytes", pa.int64())])
_RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long, payload string")


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 1000, frame_bytes: int = 1 << 20,
                   file_bytes: int = 1 << 28, date: datetime | None = None) -> DataFrame:
    """Archive every page and return the index: page_id, file, frame, frame_start, frame_bytes, start, bytes.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored, and so are rows
    without a page_id. The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of
    ``revisit_from`` bytes or more, the one with the largest page_id is a response, the others are
    revisits that refer to it. Smaller payloads are always responses.

    Each task writes its own files under ``folder``, a URI that all machines reach. Records are grouped
    into independent frames of about ``frame_bytes``; a file ends with its seek table. The index maps
    each page to its frame and the record's place in the unpacked frame. Only files that the returned
    index names are complete; a lost task's files are in no index.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = with_small_batches(pages).where("page_id is not null").select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    large = digests.where(F.col("size") >= revisit_from)
    last = scratch.write(large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
                         .where("least < refers_to").drop("least"), "repeated")
    revisits = scratch.write(large.join(last, "digest").where("page_id <> refers_to").select("page_id", "refers_to", "digest").distinct(), "revisits")
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _written(batches, folder, when, frame_bytes, file_bytes)

    # A repeated page_id may stand for different payloads: the digest tells which one is the revisit.
    rows = pages.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")
    index = scratch.write(rows.mapInArrow(written, "page_id long, file string, frame int, frame_start long, frame_bytes long, "
                                          "start long, bytes long"), "index")
    scratch.drop(last, revisits)
    return index


def read_archives(index: DataFrame) -> DataFrame:
    """Read the indexed records: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Tasks seek to each frame and unpack nothing else. Size and digest are those of the full payload;
    a revisit's own payload is null. A response whose payload doesn't match its digest raises an error.
    """
    frames = index.groupBy("file", "frame_start", "frame_bytes").agg(F.sort_array(F.collect_list(F.struct("start", "bytes"))).alias("records"))
    return frames.mapInArrow(_read, _RECORDS)


def seek_table(stream) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame of an archive, from the table at its end."""
    size = stream.size()
    stream.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end")
    stream.seek(size - 9 - 8 * frames)
    out, start = [], 0
    for packed, _ in struct.iter_unpack("<II", stream.read(8 * frames)):
        out.append((start, packed))
        start += packed
    return out


def _record_id(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def _record(row: dict, when: str) -> bytes:
    """One WARC record: the page with its HTTP head, or a revisit with the head alone."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(row["page_id"])), ("WARC-Date", when)]
    if row["url"] is not None:
        head.append(("WARC-Target-URI", quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        head += [("WARC-Profile", REVISIT), ("WARC-Refers-To", _record_id(row["refers_to"]))]
    else:
        block += payload
    head += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def _written(batches: Iterator[pa.RecordBatch], folder: str, when: str, frame_bytes: int, file_bytes: int) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    pack = zstandard.ZstdCompressor(level=3).compress
    out = name = None
    frame, places, table, at = [], [], [], 0

    def flush() -> pa.RecordBatch:
        nonlocal at
        plain = b"".join(frame)
        packed = pack(plain)
        out.write(packed)
        rows = [{"page_id": i, "file": f"{folder}/{name}", "frame": len(table), "frame_start": at, "frame_bytes": len(packed),
                 "start": start, "bytes": size} for i, start, size in places]
        table.append((len(packed), len(plain)))
        at += len(packed)
        frame.clear()
        places.clear()
        return pa.RecordBatch.from_pylist(rows, schema=_INDEX)

    def close() -> None:
        entries = b"".join(struct.pack("<II", *x) for x in table)
        out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), 0, SEEKABLE))
        out.close()

    size = 0
    for batch in slices(batches, "payload"):
        for row in batch.to_pylist():
            if out is None:
                name, at, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0, 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
                table.clear()
            record = _record(row, when)
            places.append((row["page_id"], size, len(record)))
            frame.append(record)
            size += len(record)
            if size >= frame_bytes:
                yield flush()
                size = 0
                if at >= file_bytes:
                    close()
                    out = None
    if out is not None:
        if frame:
            yield flush()
        close()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(path) as stream:
                stream.seek(row["frame_start"])
                plain = zstandard.ZstdDecompressor().decompress(stream.read(row["frame_bytes"]))
            rows = []
            for place in row["records"]:
                head, _, block = plain[place["start"]:place["start"] + place["bytes"]].partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                response = fields["WARC-Type"] == "response"
                if response and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{row['file']}: {fields['WARC-Record-ID']} doesn't match its digest")
                page = lambda name: int(fields[name][len("<urn:x-page:"):-1]) if name in fields else None
                rows.append({"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
                             "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
                             "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
                             "payload": payload.decode() if response else None})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
