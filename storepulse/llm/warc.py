"""Web archives as seekable Zstandard bundles.

Each task writes its pages as WARC records into a bundle.  Records are
grouped into frames that decompress on their own, and a seek table at the
end of the bundle lists the frames, so a reader can fetch one record by
reading one frame.  The index maps each record to its bundle, its frame and
the offset inside the decompressed frame; it is written only when a task has
finished, so bundles of lost or repeated tasks are never read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import new_path, stored

# Seekable format: the seek table is a skippable frame holding the compressed
# and decompressed size of each frame, closed by a 9-byte footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")

MIN_REVISIT_BYTES = 100
FRAMES_PER_TASK = 50
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload string"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    body = b"".join(struct.pack("<II", *f) for f in frames) + FOOTER.pack(len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """(position, compressed size, decompressed size) of each frame."""
    size = file.size()
    file.seek(size - FOOTER.size)
    count, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - FOOTER.size - 8 * count)
    at, frames = 0, []
    for packed, plain in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((at, packed, plain))
        at += packed
    return frames


def address_fields(url: str) -> list[str]:
    """The page's address as a valid URI: what is escaped already stays, only
    characters that a URI can't hold are escaped.  If that changes it, a
    second field keeps the address as it was given."""
    uri = quote(re.sub(r"%(?![0-9A-Fa-f]{2})", "%25", url), safe="%:/?#[]@!$&'()*+,;=~")
    return [f"WARC-Target-URI: {uri}"] + ([f"X-Page-URL: {quote(url, safe='')}"] if uri != url else [])


def warc_record(row, date: str) -> bytes:
    """One record.  A revisit has no payload; it names the record that holds
    the same payload, and keeps the payload's digest and length."""
    payload = (row.html or "").encode() if row.record_type == "response" else b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {row.record_type}",
        f"WARC-Record-ID: <urn:page:{row.page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row.payload_digest}",
        f"X-Payload-Length: {row.payload_bytes}",
    ]
    if row.url is not None:
        head += address_fields(row.url)
    if row.record_type == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{int(row.refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        block = b""
    else:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    number = lambda name: int(fields[name].rsplit(":", 1)[1].rstrip(">"))
    url = unquote(fields["X-Page-URL"]) if "X-Page-URL" in fields else fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), "revisit", number("WARC-Refers-To"), int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"][7:], url, None
    payload = block.partition(b"\r\n\r\n")[2]
    return number("WARC-Record-ID"), "response", None, len(payload), hashlib.sha256(payload).hexdigest(), url, payload.decode()


def plan_records(pages: DataFrame) -> DataFrame:
    """Record type, digest and length of each page's payload.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` is the response and the others revisit it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = stored(
        pages.select("page_id", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes")), "page-digests"
    )
    first = stored(
        sized.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("uses"))
        .filter("uses > 1"),
        "repeated-payloads",
    )
    revisits = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    return sized.join(first, F.col("payload_digest") == F.col("_digest"), "left").select(
        F.col("page_id").alias("_page_id"),
        "payload_digest",
        "payload_bytes",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first_id")).alias("refers_to"),
    ).dropDuplicates(["_page_id"])


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z", frame_bytes: int = 1 << 18) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``)
    to bundles in ``folder`` (a new shared one by default) and return the
    stored index: ``page_id``, ``bundle``, ``frame``, ``offset``, ``length``.

    A NULL ``html`` is an empty payload and a NULL ``url`` is left out.
    Rows that repeat a ``page_id`` are archived once per row.  An empty table
    writes nothing.  Every file system that Arrow can open will do.
    """
    folder = folder or new_path(pages.sparkSession, "warc")
    rows = pages.select("page_id", "url", "html").join(plan_records(pages), F.col("page_id") == F.col("_page_id")).drop("_page_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, sink, bundle, sizes = zstandard.ZstdCompressor(level=3), None, "", []
        block, entries = bytearray(), []

        def flush() -> pd.DataFrame:
            packed = packer.compress(bytes(block))
            sink.write(packed)
            sizes.append((len(packed), len(block)))
            out = pd.DataFrame(entries, columns=["page_id", "bundle", "frame", "offset", "length"])
            block.clear(), entries.clear()
            return out

        for batch in batches:
            for row in batch.itertuples(index=False):
                if sink is None:
                    fs, path = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)
                    fs.create_dir(path)
                    bundle = f"{uuid.uuid4().hex}.warc.zst"
                    sink = fs.open_output_stream(f"{path}/{bundle}", compression=None)
                record = warc_record(row, date)
                entries.append((row.page_id, bundle, len(sizes), len(block), len(record)))
                block += record
                if len(block) >= frame_bytes:
                    yield flush()
        if sink is not None:
            if block:
                yield flush()
            sink.write(seek_table(sizes))
            sink.close()

    index = stored(rows.mapInPandas(write, INDEX), "warc-index")
    return index.withColumn("bundle", F.concat(F.lit(f"{folder}/"), F.col("bundle")))


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, read from their bundles: ``page_id``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``,
    ``url`` and ``payload`` (NULL for a revisit).

    A response's length and digest are computed from the payload as read.
    Each frame is fetched and decompressed once, on its own."""
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))
    # The rows are tiny but stand for whole frames, so their number decides the tasks.
    tasks = index.select("bundle", "frame").distinct().count() // FRAMES_PER_TASK + 1
    frames = frames.repartition(tasks, "bundle", "frame")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle, wanted in batch.groupby("bundle"):
                fs, path = pafs.FileSystem.from_uri(bundle) if "://" in bundle or bundle.startswith("file:") else (pafs.LocalFileSystem(), bundle)
                with fs.open_input_file(path) as file:
                    table = read_seek_table(file)
                    for frame, records in zip(wanted["frame"], wanted["records"], strict=True):
                        at, packed, plain = table[frame]
                        file.seek(at)
                        data = unpacker.decompress(file.read(packed), max_output_size=plain)
                        out = pd.DataFrame([parse_record(data[r["offset"] : r["offset"] + r["length"]]) for r in records], columns=[c.split()[0] for c in RECORD.split(", ")])
                        yield out.astype({"refers_to": "Int64"})

    return frames.mapInPandas(read, RECORD)
