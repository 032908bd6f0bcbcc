"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` plans one partition per archive file,
takes filters on the record type and on header fields, parses each record's
headers first, and neither inflates nor decodes the payloads of records that
the filters turn down.  ``df.write.format("warc").save(folder)`` writes them.

Each written record is a gzip member of its own whose extra field ``sl`` holds
its compressed and plain sizes, so a reader can step over it.  Archives of other
tools, packed or plain, are read as well: from a folder without a manifest, all
``.warc.gz`` and ``.warc`` files are taken.  Their payloads come as archived,
with any transfer or content encoding that the server used.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from amity.llm.tables import file_system, load, stored
from amity.session import work_path

_ROWS = 500  # in a batch read from an archive


class Field(NamedTuple):
    column: str
    header: str


#: Columns that are header fields of a record.
HEADERS = [Field("record_type", "WARC-Type"), Field("record_id", "WARC-Record-ID"), Field("url", "WARC-Target-URI"),
           Field("payload_digest", "WARC-Payload-Digest"), Field("refers_to", "WARC-Refers-To")]
SCHEMA = ("record_type string, record_id string, url string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + b"\0" * 5 + b"\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def record(row: dict) -> bytes:
    """One record.  A revisit has the HTTP headers of its page, but not the payload."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http if row["record_type"] == "revisit" else http + payload
    head = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response"]
    if row["record_type"] == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    for column, header in HEADERS:
        if row[column] is not None:
            # A line break would end the field; URLs carry it escaped.
            head.append(f"{header}: " + row[column].replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Archive(InputPartition):
    def __init__(self, url: str):
        self.url = url


class Written(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Each task writes archives of its own; those of successful attempts are listed in a manifest."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = file_system(self.folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):  # one payload at a time
                    out.write(gzip_member(record(batch.slice(i, 1).to_pylist()[0])))
        return Written([name])

    def commit(self, messages: list[Written | None]) -> None:
        system, path = file_system(self.folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/manifest.json") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """The manifest stays empty, so nothing that was written counts."""


class WarcReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list) -> Iterator:
        names = {f.column for f in HEADERS}
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in names and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f  # left to Spark

    def partitions(self) -> list[Archive]:
        system, path = file_system(self.folder)
        if system.get_file_info(path).type == fs.FileType.File:
            return [Archive(self.folder)]
        if system.get_file_info(f"{path}/manifest.json").type == fs.FileType.File:
            with system.open_input_stream(f"{path}/manifest.json") as f:
                names = json.loads(f.read())
        else:
            names = sorted(f.base_name for f in system.get_file_info(fs.FileSelector(path)) if f.base_name.endswith((".warc.gz", ".warc")))
        return [Archive(f"{self.folder}/{name}") for name in names]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        rows, size = [], 0
        for row in read_archive(partition.url, self.wanted):
            rows.append(row)
            size += len(row["payload"])
            if len(rows) == _ROWS or size > 8_000_000:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    texts = {c: pa.array([r[c] for r in rows], pa.string()) for c, _ in HEADERS}
    return pa.record_batch(texts | {"payload_bytes": pa.array([r["payload_bytes"] for r in rows], pa.int64()),
                                    "payload": pa.array([r["payload"] for r in rows], pa.binary())})


def read_archive(url: str, wanted: dict[str, set]) -> Iterator[dict]:
    """The records whose header columns have one of the ``wanted`` values."""
    system, path = file_system(url)
    with system.open_input_stream(path, compression=None) as f:
        start = f.read(14)
    sized = start[:4] == b"\x1f\x8b\x08\x04" and start[12:] == b"sl"
    with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as f:
        if sized:
            yield from _sized_records(f, wanted)
        else:
            yield from _other_records(io.BufferedReader(gzip.GzipFile(fileobj=f, mode="rb") if start[:2] == b"\x1f\x8b" else f, 1 << 20), wanted)


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; of repeated ones, the first."""
    pairs = [line.decode("utf-8", "replace").partition(":") for line in lines]
    return {name.strip().lower(): value.strip() for name, _, value in reversed(pairs)}


def _columns(fields: dict[str, str], wanted: dict[str, set]) -> dict | None:
    """The header columns of a record, or None if it isn't wanted."""
    row = {c: fields.get(h.lower()) for c, h in HEADERS}
    return None if any(row[c] not in values for c, values in wanted.items()) else row


def _with_payload(row: dict, fields: dict[str, str], block: bytes) -> dict:
    """``row`` with the payload in ``block``: what follows the HTTP headers, if it has any.

    A revisit has the size that its HTTP headers state, null if they don't.
    """
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    size = len(payload)
    if row["record_type"] == "revisit":
        stated = _fields(http.split(b"\r\n")[1:]).get("content-length", "")
        size = int(stated) if stated.isdecimal() else None
    return row | {"payload_bytes": size, "payload": payload}


def _sized_records(f: BinaryIO, wanted: dict[str, set]) -> Iterator[dict]:
    """Records in gzip members that state their size: unwanted payloads stay packed."""
    while start := f.read(24):
        size = struct.unpack_from("<I", start, 16)[0]
        body = f.read(size - 24)
        unpacker = zlib.decompressobj(-15)
        data = unpacker.decompress(body, 4096)
        while b"\r\n\r\n" not in data:
            data += unpacker.decompress(unpacker.unconsumed_tail, 4096)
        head, _, data = data.partition(b"\r\n\r\n")
        fields = _fields(head.split(b"\r\n")[1:])
        row = _columns(fields, wanted)
        if row is not None:
            data += unpacker.decompress(unpacker.unconsumed_tail)
            yield _with_payload(row, fields, data[:int(fields["content-length"])])


def _other_records(f: BinaryIO, wanted: dict[str, set]) -> Iterator[dict]:
    """Records one after another in a plain stream: unwanted payloads are passed over in pieces."""
    while line := f.readline():
        if not line.strip():
            continue  # between records
        lines = []
        while (line := f.readline()).strip():
            lines.append(line)
        fields = _fields(lines)
        left = int(fields["content-length"])
        row = _columns(fields, wanted)
        if row is not None:
            yield _with_payload(row, fields, f.read(left))
            continue
        while left and (piece := f.read(min(left, 1 << 20))):
            left -= len(piece)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        out = WarcWriter(self.options["path"])
        out.commit([])  # until all tasks are done, the folder holds no archives
        return out


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filter pushdown."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) to new archives in ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes, that with
    the largest ``page_id`` is a response and the others revisit it.  A null
    page has an empty payload; a null URL leaves the field out; rows that repeat
    a ``page_id`` each get a record with their own payload.  Other columns are ignored.
    """
    register(pages.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            html = [x or b"" for x in b["html"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"page_id": b["page_id"], "sha1": pa.array([hashlib.sha1(x).hexdigest() for x in html], pa.string()),
                                   "payload_digest": pa.array([digest(x) for x in html], pa.string()),
                                   "payload_bytes": pa.array([len(x) for x in html], pa.int64())})
    own = stored(pages.select("page_id", "html").mapInArrow(
        digests, "page_id long, sha1 string, payload_digest string, payload_bytes long").distinct(), "payload-digests")
    first = stored(own.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                   .agg(F.max("page_id").alias("first"), F.min("page_id").alias("other"))
                   .where("first > other").drop("other"), "repeated-payloads")
    plan = stored(own.join(first, "payload_digest", "left"), "warc-records")
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("first") != F.col("page_id")
    (pages.select("page_id", "url", "html", F.sha1(F.coalesce(F.col("html").cast("binary"), F.lit(b""))).alias("sha1"))
     .join(plan.hint("shuffle_hash"), ["page_id", "sha1"])
     .select(F.when(revisit, "revisit").otherwise("response").alias("record_type"), uri("page_id").alias("record_id"),
             "url", F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
             F.when(revisit, uri("first")).alias("refers_to"), "payload_bytes",
             F.when(revisit, F.lit(b"")).otherwise(F.coalesce(F.col("html").cast("binary"), F.lit(b""))).alias("payload"))
     .write.format("warc").mode("append").save(folder))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each record."""
    archives = work_path(spark, "warc")
    archive_pages(load(spark, folder, "pages"), archives)
    records = spark.read.format("warc").load(archives)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes",
                          F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                          F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
