"""WARC archives as a Spark data source that reads and writes.

Archives written here hold one gzip member per record. Each member states its
own length in the gzip header (the skip-length field ``sl`` of the WARC format),
so the reader inflates only a record's header lines, tests the pushed predicates
on them, and jumps over the payload of records that nobody asked for. Large
files are read in byte ranges.

Other archives, ``.warc.gz`` without that field and plain ``.warc``, are read
from start to end, one file per task.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage)

from tessera.session import run_folder

RANGE_BYTES = 128 << 20
LEAST_REVISIT_BYTES = 1000
HEAD = b"\x1f\x8b\x08\x04"
SKIP = struct.pack("<H2sH", 12, b"sl", 8)
SCHEMA = ("record_id string, record_type string, target_uri string, warc_date string, refers_to string, "
          "payload_sha1 string, payload_length long, payload binary")
# column of the schema: header field of the record
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "warc_date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_sha1": "WARC-Payload-Digest",
          "payload_length": "WARC-Payload-Length"}


IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def located(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI that Python workers can open themselves."""
    try:
        return pafs.FileSystem.from_uri(path)
    except (ValueError, pa.ArrowInvalid) as e:
        raise ValueError(f"archives cannot be read or written at {path}: use a local path or a file, hdfs, s3, gs or abfs URI") from e


def gzip_member(block: bytes, level: int = 4) -> bytes:
    """One gzip member that names its compressed and plain length in the header."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(block) + packer.flush()
    total = len(HEAD) + 6 + len(SKIP) + 8 + len(body) + 8
    return (HEAD + bytes(4) + b"\x00\xff" + SKIP + struct.pack("<II", total, len(block) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(block), len(block) & 0xFFFFFFFF))


def record_bytes(row: dict) -> bytes:
    """A WARC 1.1 record; a value that is None leaves its field out."""
    lines = ["WARC/1.1"]
    for column, field in FIELDS.items():
        value = row[column]
        if value is not None:
            if column == "payload_sha1":
                value = "sha1:" + base64.b32encode(bytes.fromhex(value)).decode()
            lines.append(f"{field}: {re.sub(r'[\r\n]+', ' ', str(value))}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {IDENTICAL}")
    payload = row["payload"] or b""
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_head(head: bytes) -> dict:
    """Schema columns, but for the payload, from a record's header lines."""
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    row = {column: fields.get(field.lower()) for column, field in FIELDS.items()}
    if row["payload_sha1"]:
        row["payload_sha1"] = base64.b32decode(row["payload_sha1"].partition(":")[2]).hex()
    if row["payload_length"]:
        row["payload_length"] = int(row["payload_length"])
    return row | {"content_length": int(fields.get("content-length") or 0)}


@dataclass
class FileRange(InputPartition):
    path: str
    start: int
    end: int

    def __init__(self, path: str, start: int, end: int):
        super().__init__((path, start, end))
        self.path, self.start, self.end = path, start, end


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and IN tests on header fields; Spark applies the rest."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in FIELDS and name not in self.wanted:
                self.wanted[name] = set(f.value if isinstance(f, In) else [f.value])
            else:
                yield f

    def partitions(self) -> list[FileRange]:
        fs, top = located(self.path)
        found = fs.get_file_info(pafs.FileSelector(top, recursive=True)) if fs.get_file_info(top).type == pafs.FileType.Directory else [fs.get_file_info(top)]
        found = [f for f in found if f.type == pafs.FileType.File and f.path.endswith((".warc.gz", ".warc")) and f.size]
        return [FileRange(f.path, at, min(at + step, f.size))
                for f in found for step in [RANGE_BYTES if self._has_lengths(fs, f.path) else f.size] for at in range(0, f.size, step)]

    @staticmethod
    def _has_lengths(fs: pafs.FileSystem, path: str) -> bool:
        with fs.open_input_file(path) as f:
            lead = f.read(16)
        return lead[:4] == HEAD and lead[10:16] == SKIP

    def read(self, part: FileRange | None) -> Iterator[pa.RecordBatch]:
        if part is None:  # what Spark passes where there is no file
            return
        fs, _ = located(self.path)
        schema = pa.schema([(c, pa.int64() if c == "payload_length" else pa.string()) for c in FIELDS] + [("payload", pa.binary())])
        rows, held = [], 0
        with fs.open_input_file(part.path) as f:
            for row in self._records(f, part.start, part.end) if self._has_lengths(fs, part.path) else self._in_sequence(f, part.path):
                rows.append(row)
                held += len(row["payload"] or b"") + 200
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def _in_sequence(self, f, path: str) -> Iterator[dict]:
        """Records of an archive that does not say where its members end."""
        stream = io.BufferedReader(f)
        if path.endswith(".gz"):
            stream = gzip.GzipFile(fileobj=stream)
        while line := stream.readline():
            if not line.strip():
                continue
            head = line
            while (line := stream.readline()).strip():
                head += line
            row = parse_head(head.rstrip(b"\r\n"))
            length = row.pop("content_length")
            wanted = all(row[c] in values for c, values in self.wanted.items())
            payload, left = [], length
            while left and (block := stream.read(min(left, 1 << 20))):
                left -= len(block)
                if wanted and self.with_payload:
                    payload.append(block)
            if left:
                raise ValueError(f"{path}: a record ends before its payload")
            if wanted:
                yield row | {"payload": b"".join(payload) if self.with_payload else None}

    def _records(self, f, start: int, end: int) -> Iterator[dict]:
        at = self._first_member(f, start, end)
        while at is not None and at < end:
            f.seek(at)
            lead = f.read(4096)
            if not lead:
                return
            if lead[:4] != HEAD or lead[10:16] != SKIP:
                raise ValueError(f"{at}: a gzip member without its skip length")
            total, plain = struct.unpack_from("<II", lead, 16)
            inflate = zlib.decompressobj(-15)
            text = inflate.decompress(lead[24:])
            while b"\r\n\r\n" not in text and not inflate.eof:
                text += inflate.decompress(f.read(4096))
            head, _, rest = text.partition(b"\r\n\r\n")
            row = parse_head(head)
            if all(row[c] in values for c, values in self.wanted.items()):
                length = row.pop("content_length")
                if self.with_payload:
                    rest += inflate.decompress(f.read(max(0, at + total - f.tell())))
                    if len(rest) < length:
                        raise ValueError(f"{at}: the record ends before its payload")
                yield row | {"payload": rest[:length] if self.with_payload else None}
            at += total

    @staticmethod
    def _first_member(f, start: int, end: int) -> int | None:
        """Offset of the first record that starts in [start, end)."""
        if start == 0:
            return 0
        pattern = re.compile(re.escape(HEAD) + b".{6}" + re.escape(SKIP), re.DOTALL)
        at, tail = start, b""
        while at - len(tail) < end:
            f.seek(at)
            block = f.read(1 << 20)
            if not block:
                return None
            if m := pattern.search(tail + block):
                found = at - len(tail) + m.start()
                return found if found < end else None
            tail = (tail + block)[-15:]
            at += len(block)
        return None


@dataclass
class Written(WriterCommitMessage):
    part: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a temporary name; the commit gives it its final one."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        fs, top = located(self.path)
        name, out = f"{top}/{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if out is None:
                        fs.create_dir(top, recursive=True)
                        out = fs.open_output_stream(f"{name}.part", compression=None)
                    out.write(gzip_member(record_bytes(row)))
        finally:
            if out is not None:
                out.close()
        return Written(name if out is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        fs, top = located(self.path)
        fs.create_dir(top, recursive=True)
        for m in messages:
            if m is not None and m.part:
                fs.move(f"{m.part}.part", m.part)

    def abort(self, messages: list[Written | None]) -> None:
        fs, _ = located(self.path)
        for m in messages:
            if m is not None and m.part:
                fs.delete_file(f"{m.part}.part")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``.

    The option ``payload`` set to ``false`` reads header fields only.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html), with repeated payloads as revisits.

    A null page counts as empty. Of equal payloads of at least 1000 bytes, the
    one with the largest page_id is a response; the others refer to it and
    carry no payload. An empty table gives an empty archive.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("body"))
    slim = rows.select("page_id", F.sha1("body").alias("sha1"), F.octet_length("body").alias("n")).where(
        F.col("n") >= LEAST_REVISIT_BYTES)
    first = slim.groupBy("sha1").agg(F.max("page_id").alias("first_id"), F.count("*").alias("rows")).where("rows > 1")
    revisits = slim.join(first, "sha1").where("page_id != first_id").select("page_id", "first_id").distinct()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return rows.join(revisits, "page_id", "left").select(
        F.coalesce(urn("page_id"), F.lit("<urn:page:>")).alias("record_id"),
        F.when(F.col("first_id").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").cast("string").alias("target_uri"), F.lit("2026-01-01T00:00:00Z").alias("warc_date"),
        urn("first_id").alias("refers_to"), F.sha1("body").alias("payload_sha1"),
        F.octet_length("body").cast("long").alias("payload_length"),
        F.when(F.col("first_id").isNull(), F.col("body")).alias("payload"))


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list what each record holds.

    Length and digest of a response are computed from the payload read;
    those of a revisit come from its header.
    """
    register(spark)
    folder = run_folder(spark, "archives")
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    archive_records(pages).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    own = F.col("record_type") == "response"
    return read.select(
        F.expr("try_cast(regexp_extract(record_id, 'urn:page:(-?[0-9]+)', 1) as bigint)").alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha1("payload")).otherwise(F.col("payload_sha1")).alias("payload_digest"), "record_type",
        F.expr("try_cast(regexp_extract(refers_to, 'urn:page:(-?[0-9]+)', 1) as bigint)").alias("refers_to"))
