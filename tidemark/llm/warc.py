"""Web archives of individually compressed records with a trained dictionary.

An archive is a ``.warc.zst`` file: a leading skippable frame holds a Zstandard
dictionary built from records of that archive, and every record follows as a
frame of its own, so any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import new_file, open_fs, stored

#: Magic number of the skippable frame that holds a dictionary in WARC files.
DICTIONARY_FRAME = 0x184D2A5D
PAGE_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def dictionary(records: list[bytes], size: int = 65_536) -> zstd.ZstdCompressionDict:
    """A dictionary trained on ``records``; of their plain bytes when they are too few to train on."""
    try:
        return zstd.train_dictionary(size, records, k=256, d=8)
    except zstd.ZstdError:
        return zstd.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstd.DICT_TYPE_RAWCONTENT)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC response, or a revisit of the page ``refers_to``, which omits the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, sample_bytes: int) -> Iterator[pa.RecordBatch]:
    """One archive for the partition; the dictionary learns from its first ``sample_bytes`` of records."""
    def records():
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                yield record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                             base64.b32encode(bytes.fromhex(digest.as_py())).decode(), refers_to.as_py(), date)

    source, sample, size = records(), [], 0
    for r in source:
        sample.append(r)
        size += len(r)
        if size >= sample_bytes:
            break
    if not sample:
        return
    learned, path, n = dictionary(sample), new_file(folder, ".warc.zst"), 0
    learned.precompute_compress(level=3)
    compressor = zstd.ZstdCompressor(level=3, dict_data=learned)
    filesystem, name = open_fs(path)
    with filesystem.open_output_stream(name, compression=None, buffer_size=1 << 20) as out:
        data = learned.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        for part in (sample, source):
            for r in part:
                out.write(compressor.compress(r))
                n += 1
    yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", sample_bytes: int = 4_000_000) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` under ``folder``; one row ``(path, records)`` per file.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest ``page_id`` is stored whole and the others refer to it. A null
    html is an empty payload. Rows without an id become revisits if their payload
    has one with an id; rows that repeat the smallest id are all stored whole.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    first = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))
    return stored(rows.mapInArrow(lambda b: _write(b, folder, date, sample_bytes), "path string, records long"),
                  "archives")


def _frames(stream: pa.NativeFile, decompressor: zstd.ZstdDecompressor) -> Iterator[bytes]:
    data = stream.read(16_384)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(16_384)
        yield b"".join(parts)
        data = data or stream.read(16_384)


def parse(data: bytes) -> dict:
    """Page id, type, reference, payload size and digest of one record; checks the digest of a payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda urn: int(n) if (n := urn[len(PAGE_URN) + 1:-1]) else None
    if fields["WARC-Type"] == "response" and (
            len(rest) != size or base64.b32encode(hashlib.sha1(rest).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
            "url": fields.get("WARC-Target-URI")}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    for batch in batches:
        for path in batch.column(0).to_pylist():
            filesystem, name = open_fs(path)
            with filesystem.open_input_stream(name, compression=None, buffer_size=1 << 20) as stream:
                magic, size = struct.unpack("<II", stream.read(8))
                if magic != DICTIONARY_FRAME:
                    raise ValueError(f"{path} does not begin with a dictionary")
                reader, rows = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(stream.read(size))), []
                for data in _frames(stream, reader):
                    rows.append(parse(data))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives named in column ``path``, payload digests checked."""
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")
