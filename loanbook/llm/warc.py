"""Web archives as seekable Zstandard bundles.

A bundle is a WARC 1.1 file compressed in independent Zstandard frames of about
a megabyte of records each.  The public seekable format's table at its end
lists the frames' sizes, so any frame can be read without those before it, while
ordinary tools decompress the whole file.  An index maps each record to its frame
and its offset within that frame.  Of pages with equal payloads one is stored; the others
become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import files
from loanbook.llm.tables import documents, stored
from loanbook.workspace import shared_work_dir

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "{id} {id_type}, bundle string, frame int, frame_offset bigint, record_offset bigint, record_bytes bigint"


class BundleWriter:
    """Writes records into frames and ends the file with the seek table."""

    def __init__(self, uri: str):
        self.uri, self.out = uri, files.create(uri)
        self.pending, self.pending_bytes, self.frames, self.size = [], 0, [], 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """(frame number, frame's offset in the file, record's offset in the frame)."""
        if self.pending_bytes >= FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.size, self.pending_bytes
        self.pending.append(record)
        self.pending_bytes += len(record)
        return place

    def _end_frame(self) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
        self.out.write(frame)
        self.frames.append((len(frame), self.pending_bytes))
        self.size += len(frame)
        self.pending, self.pending_bytes = [], 0

    def close(self) -> None:
        if self.pending:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def frame_sizes(bundle) -> list[tuple[int, int]]:
    """(compressed, plain) size of every frame, from the table at the end of an open bundle."""
    size = bundle.size()
    bundle.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    bundle.seek(size - 9 - 8 * count)
    return list(struct.iter_unpack("<II", bundle.read(8 * count)))


def read_record(uri: str, frame_offset: int, record_offset: int, record_bytes: int) -> bytes:
    """One record, by its index row; only its frame is read and decompressed."""
    with files.read(uri) as bundle:
        offset = 0
        for compressed, _ in frame_sizes(bundle):
            if offset == frame_offset:
                bundle.seek(offset)
                return zstandard.ZstdDecompressor().decompress(bundle.read(compressed))[record_offset : record_offset + record_bytes]
            offset += compressed
    raise ValueError("no frame starts there")


def record(page: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names another page."""
    address = urllib.parse.quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}", f"WARC-Target-URI: {address}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, data[data.index(b"\r\n\r\n", end + 4) + 4 : at]
        at += 4


def write_bundles(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write every page as a record in bundles under ``folder`` and return the stored index.

    NULL payloads are empty.  Among equal payloads of ``least_bytes`` or more
    the largest id is the response that the others revisit.  Rows that share
    that id are all responses."""
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    source = source.withColumn("sha1", F.sha1("payload"))
    equal = source.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    repeated = stored(equal.where("n > 1").select("sha1", "first"), "payloads")
    id_type, date = dict(source.dtypes)["id"], datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        rows: list[tuple] = []
        for batch in batches:
            arrow_type = batch.column("id").type
            for page, url, payload, sha1, first in zip(*(batch.column(c) for c in ("id", "url", "payload", "sha1", "first"))):
                out = out or BundleWriter(files.new_file(folder, ".warc.zst"))
                page, first = page.as_py(), first.as_py()
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                text = record(page, url.as_py(), payload.as_buffer().to_pybytes(), digest, None if first == page else first, date)
                rows.append((page, out.uri, *out.add(text), len(text)))
                if out.size >= BUNDLE_BYTES:
                    out.close()
                    yield _index_rows(rows, arrow_type)
                    out, rows = None, []
        if out:
            out.close()
            yield _index_rows(rows, arrow_type)

    def _index_rows(rows: list[tuple], arrow_type: pa.DataType) -> pa.RecordBatch:
        types = (arrow_type, pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[id_col, "bundle", "frame", "frame_offset", "record_offset", "record_bytes"])

    joined = source.join(repeated, "sha1", "left")
    return stored(joined.select("id", "url", "payload", "sha1", "first").mapInArrow(write, INDEX.format(id=id_col, id_type=id_type)), "index")


def _page_id(urn: str | None) -> str | None:
    return (re.fullmatch("<urn:page:(.*)>", urn)[1] or None) if urn else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column("bundle").to_pylist():
            with files.read(uri) as bundle:
                sizes = frame_sizes(bundle)
                bundle.seek(0)
                for compressed, _ in sizes:
                    rows = []
                    for fields, payload in records(zstandard.ZstdDecompressor().decompress(bundle.read(compressed))):
                        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']} in {uri}")
                        rows.append((_page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(fields["Payload-Length"]), digest, kind, _page_id(fields.get("WARC-Refers-To")), payload if kind == "response" else None))
                    types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary())
                    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_bundles(index: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Every record of the bundles that ``index`` lists, checked against its digest.

    ``payload`` is NULL for revisits; ``payload_bytes`` is always the full payload's size."""
    id_type = dict(index.dtypes)[id_col]
    bundles = stored(index.select("bundle").distinct(), "bundles")
    spread = bundles.repartition(max(1, min(bundles.count(), 100_000)), "bundle")
    schema = "id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary"
    found = spread.mapInArrow(_read, schema)
    return found.select(F.col("id").cast(id_type).alias(id_col), "url", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type).alias("refers_to"), "payload")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe the records as read back from the bundles."""
    index = write_bundles(documents(spark, tables_dir, "pages"), shared_work_dir(spark, "warc"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
