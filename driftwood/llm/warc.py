"""Web archives: WARC records in Zstandard frames, with a dictionary per archive.

An archive starts with a skippable frame that holds its dictionary; every record follows in a
frame of its own, so a reader can start at any record and holds one at a time. Records whose
payload equals that of a page with a smaller id become `revisit` records without a payload.

Archives that other tools wrote are read as well: their dictionary may be compressed, their
first record mostly describes the archive, and payload digests are optional in them.

Null payloads are empty ones, and equal to each other. A null URL becomes the page's URN.
Repeated rows of one page give a record each; a null page id never owns a payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import open_input, open_output, slices, stored
from driftwood.session import ship_package, work_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 16 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
PAGE_URN = re.compile(r"<urn:page:(-?[0-9]+)>")


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained from an archive's first records, or their plain start if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES])


def read_archive(uri: str) -> Iterator[dict]:
    """Each record of an archive as headers (lower-case names) and `payload`, checked.

    Fails where a frame is cut short, a header is missing, or a length or digest differs.
    """
    with open_input(uri) as file:
        start = file.read(8)
        if int.from_bytes(start[:4], "little") != DICTIONARY_MAGIC:
            raise ValueError(f"{uri}: no dictionary frame")
        words = file.read(int.from_bytes(start[4:], "little"))
        if words.startswith(zstandard.FRAME_HEADER):
            words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
        data = file.read(READ_BYTES)
        while data:
            frame, parts = reader.decompressobj(), []
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = file.read(READ_BYTES)
                if not data:
                    raise ValueError(f"{uri}: the last frame is cut short")
            data = frame.unused_data or file.read(READ_BYTES)
            yield parse(b"".join(parts), uri)


def header_lines(lines: list[str]) -> dict[str, str]:
    """Headers by their lower-case names."""
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(data: bytes, uri: str = "record") -> dict:
    """Headers and payload of one record.

    The payload is what follows the HTTP headers, or the whole block of a record without any.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    found = header_lines(lines)
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in found:
            raise ValueError(f"{uri}: a record lacks {name}")
    length = int(found["content-length"])
    if not version.startswith("WARC/1.") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{uri}: {found['warc-record-id']} has a wrong version or length")
    http, payload = {}, rest[:length]
    if found.get("content-type", "").startswith("application/http"):
        lines, _, payload = payload.partition(b"\r\n\r\n")
        http = header_lines(lines.decode("latin-1").split("\r\n")[1:])
    found["payload"] = payload
    found["payload-length"] = int(http.get("content-length", len(payload)))
    if found["warc-type"] == "response":
        expected = found.setdefault("warc-payload-digest", f"sha1:{digest(payload)}")
        if len(payload) != found["payload-length"] or expected.startswith("sha1:") and expected != f"sha1:{digest(payload)}":
            raise ValueError(f"{uri}: the payload of {found['warc-record-id']} differs from its headers")
    return found


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`page_id`, `url`, `payload` and `refers_to`, the smallest page id with an equal payload.

    `refers_to` is null for that page itself and for payloads under `least_bytes`.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # Only payloads of several pages are looked up; each is one row, however many pages share it.
    shared = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null")
    )
    shared = stored(shared.select("digest", "original"), "shared-payloads")
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write every page into archives; returns their URIs as `archive`.

    A task that is run again writes a new archive; only those returned count.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def task(batches):
        out = compress = None
        uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        for batch in slices(batches, "payload"):
            records = [record(**row, date=date) for row in batch.to_pylist()]
            if out is None:
                words = dictionary(records[:1000])
                compress = zstandard.ZstdCompressor(dict_data=words).compress
                out = open_output(uri)
                out.write(DICTIONARY_MAGIC.to_bytes(4, "little") + len(words).to_bytes(4, "little") + words.as_bytes())
            for data in records:
                out.write(compress(data))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [uri]})

    return stored(with_originals(pages, least_bytes).mapInArrow(task, "archive string"), "archive-list")


def read(archives: DataFrame) -> DataFrame:
    """Every page's record in the archives, without its payload.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `record_id`.
    Records that other tools wrote have no page id; those that hold no page are left out.
    """
    ship_package(archives.sparkSession)
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "record_id": pa.string()}

    def number(urn: str | None) -> int | None:
        found = PAGE_URN.fullmatch(urn or "")
        return int(found[1]) if found else None

    def task(batches):
        for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
            rows = []
            for found in read_archive(uri):
                if found["warc-type"] not in ("response", "revisit"):
                    continue
                rows.append(
                    {
                        "page_id": number(found["warc-record-id"]),
                        "payload_bytes": found["payload-length"],
                        "payload_digest": found.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "record_type": found["warc-type"],
                        "refers_to": number(found.get("warc-refers-to")),
                        "record_id": found["warc-record-id"],
                    }
                )
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string"
    return archives.repartition(max(1, archives.count())).mapInArrow(task, schema)
