"""Web archives (WARC) as a Spark data source, written and read in parallel.

``write_archives`` stores records as ``.warc.gz`` files with one gzip member per
record, and ``read_archives`` reads them and other writers' ``.warc`` and
``.warc.gz`` files. A read plans its partitions from the files' sizes. It parses
a record's headers first and tests the pushed-down predicates on them; the rest
of an unwanted record is skipped. Members written here carry their compressed
length in gzip's extra field, so a skip is a seek and inflates nothing.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string,"
    " payload_digest string, payload_length long, payload binary"
)
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
END = b"\r\n\r\n"
FILE_BYTES = 256 << 20  # a task begins another file beyond this
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
FIRST_READ = 4096


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def member(record: bytes, level: int = 6) -> bytes:
    """A gzip member whose extra field "sl" holds its whole and its inflated length."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    extra = b"sl" + struct.pack("<HII", 8, 24 + len(body) + 8, len(record))
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record))


def record_bytes(row: dict) -> bytes:
    """A response or revisit record. A revisit keeps the HTTP headers, and so the payload's length, without the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    lines = [f"{header}: {row[name]}" for name, header in HEADERS.items() if row[name] is not None]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + http + payload + END


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files of its own; only those of the tasks that count are listed at the end."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = filesystem(self.folder)
        files, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size >= FILE_BYTES:
                    if out:
                        out.close()
                    system.create_dir(folder, recursive=True)
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                own = member(record_bytes(row))
                out.write(own)
                size += len(own)
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = filesystem(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/_written-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


@dataclass
class Files(InputPartition):
    paths: list[str]


class Block:
    """The bytes of a record, inflated no further than asked for."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at = file, at
        file.seek(at)
        first = file.read(FIRST_READ)
        self.inflate = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        self.length = struct.unpack("<I", first[16:20])[0] if self.inflate and first[3] & 4 and first[12:14] == b"sl" else None
        self.data = bytearray(self.inflate.decompress(first) if self.inflate else first)
        self.read = len(first)

    def more(self) -> bool:
        if self.inflate and self.inflate.eof:
            return False
        raw = self.file.read(max(FIRST_READ, min(self.read, 1 << 20)))
        self.read += len(raw)
        self.data += self.inflate.decompress(raw) if self.inflate else raw
        return bool(raw)

    def until(self, mark: bytes, start: int) -> int:
        """Where ``mark`` ends after ``start``."""
        while (found := self.data.find(mark, start)) < 0:
            if not self.more():
                raise ValueError(f"a record at byte {self.at} breaks off")
        return found + len(mark)

    def upto(self, end: int) -> None:
        while len(self.data) < end and self.more():
            pass

    def next(self, end: int) -> int:
        """Where the next record begins; this one's bytes end at ``end``."""
        if not self.inflate:
            return self.at + end + len(END)
        if self.length:
            return self.at + self.length
        while not self.inflate.eof and self.more():
            self.data.clear()
        return self.at + self.read - len(self.inflate.unused_data)


def fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]) if v}


def records(file: pa.NativeFile, wanted: list[tuple[str, frozenset]], payloads: bool) -> Iterator[dict]:
    """The records of a file whose header columns have one of the ``wanted`` values."""
    at, size = 0, file.size()
    while at < size:
        block = Block(file, at)
        body = block.until(END, 0)
        header = fields(bytes(block.data[:body]))
        end = body + int(header["content-length"])
        row = {name: header.get(key.lower()) for name, key in HEADERS.items()} | {"payload_length": end - body, "payload": None}
        if all(row[name] in values for name, values in wanted):
            start = body
            if header.get("content-type", "").startswith("application/http") and end > body:
                start = block.until(END, body)
                row["payload_length"] = int(fields(bytes(block.data[body:start])).get("content-length", end - start))
            if payloads and row["record_type"] != "revisit":
                block.upto(end)
                row["payload"] = bytes(block.data[start:end])
            yield row
        at = block.next(end)


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality on columns that headers hold; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS and len(f.attribute) == 1:
                values = f.value if isinstance(f, In) else [f.value]
                self.wanted.append((f.attribute[0], frozenset(values) - {None}))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Whole files, small ones together. Files that a finished write lists count; without a list, all do."""
        system, folder = filesystem(self.folder)
        found = {f.base_name: f for f in system.get_file_info(fs.FileSelector(folder, recursive=False)) if f.is_file}
        lists = [f for name, f in found.items() if name.startswith("_written-")]
        names = [n for f in lists for n in json.loads(system.open_input_stream(f.path).read())] if lists else list(found)
        parts, room = [], 0
        for name in sorted(n for n in names if n.endswith((".warc", ".warc.gz"))):
            if not parts or room < found[name].size:
                parts.append(Files([]))
                room = PARTITION_BYTES
            parts[-1].paths.append(name)
            room -= found[name].size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, folder = filesystem(self.folder)
        names = self.schema.names
        types = {"payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, types.get(n, pa.string())) for n in names])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(f"{folder}/{path}") as file:
                for row in records(file, self.wanted, "payload" in names):
                    rows.append({n: row[n] for n in names})
                    size += 200 + len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def base32(hexadecimal: Column) -> Column:
    """The 40 digits of a SHA-1 in base 32: five hexadecimal digits are four of these."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def as_records(pages: DataFrame, least: int = 0, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC records for pages: a payload of at least ``least`` bytes is stored once.

    The page with the smallest id becomes the response, and the others revisit
    it. Record ids are ``<urn:page:ID>``. NULL html is an empty payload. Pages
    without an id revisit one that has one; rows that repeat the smallest id are
    all responses.
    """
    own = pages.select(
        F.col(page_id).alias("page_id"), F.regexp_replace(F.col(url), r"[\r\n]", "").alias("target_uri"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8").alias("payload"),
    ).withColumn("_sha1", F.sha1("payload"))
    first = own.groupBy("_sha1").agg(F.min("page_id").alias("first")).select(base32(F.col("_sha1")).alias("digest"), "first")
    joined = own.withColumn("digest", base32(F.col("_sha1"))).join(first, "digest", "left")
    length = F.octet_length("payload").cast("long")
    revisit = F.col("first").isNotNull() & (length >= least) & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name(F.col("page_id")).alias("record_id"), "target_uri",
        F.lit(date).alias("date"), F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), length.alias("payload_length"), F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records with the columns of ``SCHEMA`` to a folder that executors share."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """Read a folder's archives. Leave ``payload`` out of ``columns`` to read headers only."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(folder)


def page_of(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
