"""Web pages in WARC archives that can be read from any record on.

An archive is a row of independent Zstandard frames of about a megabyte, each
with whole records.  A seek table at its end, in a frame that plain
decompressors skip, gives the frames' sizes.  The index has, for each record,
its frame and its place in it, so one page costs one small read and many tasks
can read one archive side by side.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import bounded
from lexispark.session import materialize
from lexispark.sources.tables import bounded_broadcast

# Numbers that the seekable format fixes: a skippable frame's mark, and the seek table's own.
SKIPPABLE_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
# Frames that one task reads.
TASK_FRAMES = 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64())])
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit with the response's header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame, from the compressed and plain size of each frame."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEK_TABLE)
    return struct.pack("<II", SKIPPABLE_FRAME, len(entries)) + entries


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the seek table."""
    end = file.size()
    count, _, mark = struct.unpack("<IBI", file.read_at(9, end - 9))
    if mark != SEEK_TABLE:
        raise ValueError("the archive has no seek table")
    table, places, at = file.read_at(8 * count, end - 9 - 8 * count), [], 0
    for size, _ in struct.iter_unpack("<II", table):
        places.append((at, size))
        at += size
    return places


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a frame, as ``read_archives`` returns them; a payload that misses its digest is an error."""
    at = 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:start].decode().strip().split("\r\n")[1:])
        at = start + int(fields["Content-Length"]) + 4
        http, _, payload = data[start : at - 4].partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        kind = fields["WARC-Type"]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        ids = [fields.get(name, "None>")[:-1].rpartition(":")[2] for name in ("WARC-Record-ID", "WARC-Refers-To")]
        page_id, refers_to = (None if i == "None" else int(i) for i in ids)
        yield page_id, fields["WARC-Target-URI"], kind, refers_to, length, digest, payload if kind == "response" else None


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 1000) -> DataFrame:
    """Write ``(page_id, url, html)`` to archives in ``folder``; return the index ``(page_id, file, frame, offset)``, stored beside them.

    The payload is the page in UTF-8; null counts as empty.  Of equal payloads
    of at least ``least_revisit`` bytes, the page with the largest id is
    written as a response (rows that repeat that id are all responses), and the
    others refer to it.  Each task writes one archive under a name of its own,
    so a task that runs again leaves no half-written file in the index.
    ``folder`` must be one that all executors reach.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    repeated = materialize(
        pages.filter(F.octet_length("html") >= least_revisit).groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        packer, sizes, places, held, size = zstandard.ZstdCompressor(level=3), [], [], [], 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:

            def flush() -> None:
                frame = packer.compress(b"".join(held))
                out.write(frame)
                sizes.append((len(frame), size))

            for batch in bounded(batches, "html"):
                for page_id, url, page, digest, response_id in zip(*(c.to_pylist() for c in batch.columns)):
                    revisit = response_id is not None and page_id != response_id
                    data = record(page_id, url, page.encode(), digest, response_id, revisit, date)
                    places.append((page_id, name, len(sizes), size))
                    held.append(data)
                    size += len(data)
                    if size >= FRAME_BYTES:
                        flush()
                        held, size = [], 0
            if held:
                flush()
            out.write(seek_table(sizes))
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in places], f.type) for k, f in enumerate(_INDEX)], schema=_INDEX)

    joined = pages.join(bounded_broadcast(repeated), "digest", "left").select("page_id", "url", "html", "digest", "response_id")
    path = f"{folder.rstrip('/')}/index-{uuid.uuid4().hex}"
    joined.mapInArrow(written, "page_id long, file string, frame int, offset long").write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records of all frames that ``index`` names, each frame read on its own.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    also for revisits, whose own ``payload`` is null.
    """

    def records(batches):
        store, base = fs.FileSystem.from_uri(folder)

        @lru_cache(maxsize=8)
        def archive(name: str):
            file = store.open_input_file(f"{base}/{name}")
            return file, frame_places(file)

        for batch in batches:
            for name, frame in zip(*(c.to_pylist() for c in batch.columns)):
                file, places = archive(name)
                at, size = places[frame]
                found = list(parse_records(zstandard.ZstdDecompressor().decompress(file.read_at(size, at))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _RECORDS)], schema=_RECORDS)

    frames = materialize(index.select("file", "frame").distinct())
    frames = frames.repartitionByRange(-(-frames.count() // TASK_FRAMES) or 1, "file", "frame")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return frames.mapInArrow(records, schema)


def read_record(folder: str, file: str, frame: int, offset: int) -> tuple:
    """One record, as ``read_archives`` has it, from its place in the index; only its frame is read."""
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{base}/{file}") as archive:
        at, size = frame_places(archive)[frame]
        data = zstandard.ZstdDecompressor().decompress(archive.read_at(size, at))
    return next(parse_records(data[offset:]))
