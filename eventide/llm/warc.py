"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Rows are records with the columns of ``SCHEMA``.  Every record is a gzip member of its own whose header
states the member's length, so a reader can jump over it; plain records and members of any number of
records from other writers work as well.  Reading looks at a record's header first.  Conditions on its columns are tested there, and
payloads of unwanted records are neither unpacked nor decoded.  ``payload=false`` leaves out all payloads.

Options: ``path``; ``payload`` (default true); ``split_mb``, how much one task reads at least (default 32).
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage,
)

#: Columns and their header fields.
FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "content_type": "Content-Type", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile", "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload binary"
_MANIFEST = re.compile(r"_committed-[0-9a-f]{32}\.json")
_OWN = re.compile(r"part-[0-9a-f]{32}\.warc\.gz")
#: Says that a revisit's payload is that of the record it refers to.
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16
_GZIP, _VERSION = b"\x1f\x8b", b"WARC/"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def encode_record(values: dict[str, str | None], payload: bytes | None) -> bytes:
    """One record as a gzip member; its extra field ``sl`` holds the member's length and the record's."""
    body = payload or b""
    lines = [f"{FIELDS[c]}: {' '.join(str(v).split())}" for c, v in values.items() if v is not None]
    record = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    start = struct.pack("<4B L 2B", 31, 139, 8, 4, 0, 4, 255)
    total = len(start) + 14 + len(packed) + 8
    extra = struct.pack("<H 2s H Q", 12, b"sl", 8, total)
    return start + extra + packed + struct.pack("<L L", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _header(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if k.strip()}


class _Source:
    """Unpacked bytes from a place in the file on: those of a gzip member, or plain ones.

    Either may hold any number of records.  ``data`` from ``at`` on is unpacked but not used yet.
    """

    def __init__(self, file, start: int, size: int):
        self.file, self.size, self.end, self.data, self.at, self.packed = file, size, None, b"", 0, None
        file.seek(start)
        head = file.read(24)
        if head[:2] == _GZIP:
            self.packed = zlib.decompressobj(31)
            if len(head) == 24 and head[3] & 4 and head[12:14] == b"sl" and head[14:16] == b"\x08\0":
                end = start + struct.unpack("<Q", head[16:24])[0]
                # other writers may put other numbers there
                self.end = end if start < end <= size else None
        file.seek(start)

    def more(self) -> bool:
        if self.packed and self.packed.eof:
            return False
        chunk = self.file.read(_CHUNK)
        if self.packed and not chunk:
            raise ValueError("the archive ends inside a gzip member")
        self.data = self.data[self.at:] + (self.packed.decompress(chunk) if self.packed else chunk)
        self.at = 0
        return bool(chunk)

    def header(self) -> dict[str, str] | None:
        """Header of the next record; None where the member, or the plain part of the file, ends."""
        while True:
            while self.at < len(self.data) and self.data[self.at] in b"\r\n\0":
                self.at += 1
            if self.at < len(self.data):
                break
            if not self.more():
                return None
        while len(self.data) - self.at < len(_VERSION) and self.more():
            pass
        if not self.packed and self.data.startswith(_GZIP, self.at):
            return None
        if not self.data.startswith(_VERSION, self.at):
            raise ValueError(f"no WARC record starts with {self.data[self.at:self.at + 40]!r}")
        seen = 0
        while (end := self.data.find(b"\r\n\r\n", self.at + seen)) < 0:
            seen = max(0, len(self.data) - self.at - 3)
            if not self.more():
                raise ValueError("the archive ends inside a record's header")
        fields = _header(self.data[self.at:end])
        if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
            raise ValueError(f"a record's header states no length: {self.data[self.at:end][:400]!r}")
        self.at = end + 4
        return fields

    def take(self, size: int, keep: bool = True) -> bytes:
        """The next ``size`` bytes, or none if they are only to be passed over."""
        parts = []
        while size > (have := len(self.data) - self.at):
            if keep:
                parts.append(self.data[self.at:])
            size -= have
            self.data, self.at = b"", 0
            if not keep and not self.packed and self.file.tell() + size <= self.size:
                self.file.seek(self.file.tell() + size)
                return b""
            if not self.more():
                raise ValueError("the archive ends inside a record")
        self.at += size
        return b"".join([*parts, self.data[self.at - size:self.at]]) if keep else b""

    def after(self) -> int:
        """Where the file goes on after this member or plain part."""
        if self.end:
            return self.end
        return self.file.tell() - (len(self.packed.unused_data) if self.packed else len(self.data) - self.at)


def read_records(file, wanted=lambda values: True, payload: bool = True) -> Iterator[dict]:
    """Records of an open archive whose header columns ``wanted`` accepts.

    Gzip members without a record are passed over.  A broken header or an incomplete record is an error.
    """
    at, size = 0, file.size()
    while at < size:
        source = _Source(file, at, size)
        while (header := source.header()) is not None:
            length = int(header["content-length"])
            values = {c: header.get(name.lower()) for c, name in FIELDS.items()}
            keep = wanted(values)
            if keep and payload:
                yield values | {"payload": source.take(length)}
            elif keep:
                yield values | {"payload": None}
            if source.end:
                break
            if not (keep and payload):
                source.take(length, keep=False)
        at = source.after()


def _archives(store: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """The folder's archives by name, without those of unfinished writes and replaced ones."""
    files = [i for i in store.get_file_info(fs.FileSelector(path)) if i.is_file]
    written, replaced = set(), set()
    for i in files:
        if _MANIFEST.fullmatch(i.base_name):
            with store.open_input_stream(i.path) as f:
                manifest = json.loads(f.read())
            written.update(manifest["files"])
            replaced.update(manifest["replaces"])
    found = [i for i in files if i.base_name.endswith((".warc", ".warc.gz")) and i.base_name not in replaced]
    return sorted((i for i in found if i.base_name in written or not _OWN.fullmatch(i.base_name)), key=lambda i: i.path)


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payload = options["path"], str(options.get("payload", "true")).lower() == "true"
        self.least = float(options.get("split_mb", 32)) * 1e6
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                self.tests.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = _place(self.path)
        if store.get_file_info(path).type == fs.FileType.File:
            return [Files([path])]
        parts, held, size = [], [], 0
        for i in _archives(store, path):
            held.append(i.path)
            size += i.size
            if size >= self.least:
                parts.append(Files(held))
                held, size = [], 0
        return [*parts, Files(held)] if held or not parts else parts

    def _wanted(self, values: dict) -> bool:
        for f in self.tests:
            v = values[f.attribute[0]]
            if v is None or not (v == f.value if isinstance(f, EqualTo) else v in f.value if isinstance(f, In) else v.startswith(f.value)):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*[(c, pa.string()) for c in FIELDS], ("payload", pa.binary())])
        store, _ = _place(self.path)
        held, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for record in read_records(file, self._wanted, self.payload):
                    held.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > 8e6:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a new name; it counts once the write as a whole has left its manifest.

    A write that overwrites lists the archives it replaces there.  No file is ever removed.
    """

    def __init__(self, path: str, overwrite: bool = False):
        self.path, self.overwrite = path, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = _place(self.path)
        store.create_dir(path, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in iterator:
                for record in batch.to_pylist():
                    out.write(encode_record({c: record.get(c) for c in FIELDS}, record.get("payload")))
        return Written([name])

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _place(self.path)
        store.create_dir(path, recursive=True)
        replaces = [i.base_name for i in _archives(store, path)] if self.overwrite else []
        manifest = {"files": sorted(f for m in messages if m for f in m.files), "replaces": replaces}
        with store.open_output_stream(f"{path}/_committed-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(manifest).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let conditions reach its reader."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def capture(pages: DataFrame, record_id: str, uri: str, body: str, least_bytes: int = 1000) -> DataFrame:
    """Records for ``df.write.format("warc")``, one per page; equal payloads are stored once.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest ``record_id`` is a
    ``response``; the others are ``revisit`` records that refer to it and have no payload.  Smaller
    payloads are always stored.  Null bodies are empty.  Only digests are compared across pages.

    Record ids are URIs made from the page's id (see :func:`page_id`), all dated now.
    """
    def uri_of(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(record_id).alias("id"), F.col(uri).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    size = F.octet_length("payload")
    first = rows.where(size >= least_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    return joined.select(
        uri_of("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("uri").alias("target_uri"), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.lit("text/html").alias("content_type"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), F.when(revisit, uri_of("first")).alias("refers_to"), F.when(revisit, IDENTICAL).alias("profile"),
        size.cast("string").alias("payload_length"), F.when(~revisit, F.col("payload")).alias("payload"))


def page_id(uri: Column) -> Column:
    """The page's id in a record id that :func:`capture` made."""
    return F.regexp_extract(uri, "^<urn:page:(.*)>$", 1)


def read_back(records: DataFrame) -> DataFrame:
    """Pages of ``records`` that :func:`capture` made: id, size and digest of the payload, type and what it refers to."""
    # a revisit has no payload of its own; its header states what the payload was
    stored = F.col("record_type") == "response"
    return records.select(
        page_id(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", F.when(~stored, page_id(F.col("refers_to"))).alias("refers_to"))
