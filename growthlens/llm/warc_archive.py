"""Web archives with a compression dictionary of their own.

An archive is a ``.warc.zst`` file: first a skippable frame with a Zstandard
dictionary built from the archive's own records, then one frame per record,
so that single records can be read. Pages with the payload of an earlier page
become revisits of it and don't store the payload again.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.storage import saved, shared_folder

#: Payloads below this size are stored even if an earlier page has them too.
SMALLEST_REVISIT = 100
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
DICTIONARY_FRAME = 0x184D2A5D
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from records; their plain text where they are too few or
    too alike to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\n",
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 written: str) -> bytes:
    """One record: a stored HTTP response, or a revisit with its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {written}",
            f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to an open binary file; the first ones make the dictionary."""

    def __init__(self, file) -> None:
        self._file, self._waiting, self._size, self._compressor = file, [], 0, None

    def add(self, record: bytes) -> None:
        if self._compressor:
            self._file.write(self._compressor.compress(record))
            return
        self._waiting.append(record)
        self._size += len(record)
        if self._size >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        dictionary = build_dictionary(self._waiting)
        content = dictionary.as_bytes()
        self._file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self._compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        for record in self._waiting:
            self._file.write(self._compressor.compress(record))
        self._waiting = []

    def finish(self) -> None:
        if not self._compressor:
            self._start()


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary)
                               .stream_reader(file, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        block = stream.read(int(fields["content-length"]))
        stream.read(4)
        yield fields, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every page under ``folder``, one file per task.

    Reads ``page_id`` (unique), ``url`` and ``html``; a null html is an empty
    payload, other columns are ignored. Of pages with equal payloads of at
    least ``SMALLEST_REVISIT`` bytes the smallest page_id is stored. Returns
    ``path`` and ``records`` of each file. Only listed files count: a task
    that is lost leaves a file behind that no list names.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    digests = saved(pages.select("page_id", F.sha2(payload, 256).alias("digest"),
                                 F.octet_length(payload).alias("size")), "payload-digests")
    first = saved(digests.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
                  .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1"),
                  "repeated-payloads")
    origins = saved(digests.join(first, "digest", "left").select(
        "page_id", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")),
        "payload-origins")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
        with system.open_output_stream(path, compression=None) as file:
            archive = ArchiveWriter(file)
            while batch is not None:
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    archive.add(record_bytes(page_id, url, (html or "").encode(), digest, refers_to, written))
                records += batch.num_rows
                batch = next(batches, None)
            archive.finish()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return saved(pages.select("page_id", "url", "html").join(origins, "page_id")
                 .select("page_id", "url", "html", "digest", "refers_to")
                 .mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives under ``folder``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; those
    of stored responses are computed from what was read, and a mismatch with
    the record's header is an error. ``payload`` is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(folder)
        for path in (p for b in batches for p in b["path"].to_pylist()):
            with system.open_input_stream(path, compression=None) as file:
                rows, size = [], 0
                for fields, block in read_records(file):
                    rows.append(_page(fields, block))
                    size += len(block)
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _PAGE)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _PAGE)

    files = archives.select("path").repartitionByRange(max(1, archives.count()), "path")
    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string,"
                                  " record_type string, refers_to long, payload binary")


_PAGE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _page(fields: dict[str, str], block: bytes) -> dict:
    def page_of(field: str) -> int | None:
        return int(fields[field].strip("<>").rpartition(":")[2]) if field in fields else None

    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    stored = fields["warc-type"] == "response"
    if stored and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"record {fields['warc-record-id']} is damaged")
    return {"page_id": page_of("warc-record-id"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": page_of("warc-refers-to"),
            "payload": payload if stored else None}


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in the shared folder and list the records read back."""
    folder = shared_folder(pages.sparkSession, "warc")
    if ":" not in folder.partition("/")[0]:
        folder = f"file://{folder}"
    return read_archives(write_archives(pages, folder), folder)
