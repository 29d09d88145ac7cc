"""WARC archives as a Spark data source, and archiving web pages without storing a page twice.

Each file is one partition.  The reader parses a record's headers first; records that
the pushed filters exclude are skipped by their length and never decoded.  Writers
put finished files in place only when the whole job has succeeded.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from jobmart.sources.tables import read_table
from jobmart.storage import TableStore, released_shuffles

#: Payloads from this size on are stored once; later copies refer to the stored one.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SCHEMA = (
    "record_type string, record_id string, target_uri string, warc_date string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
#: Columns that come from a record's own headers, which filters can test before the payload is read.
HEADER_OF = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "warc_date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
_ARROW = pa.schema([
    *((name, pa.string()) for name in HEADER_OF), ("payload_length", pa.int64()), ("payload", pa.binary()),
])
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2000


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found: dict[str, str] = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream: io.BufferedIOBase, size: int) -> None:
    if stream.seekable() and not isinstance(stream, gzip.GzipFile):
        stream.seek(size, io.SEEK_CUR)
        return
    while size > 0 and (got := len(stream.read(min(size, 1 << 20)))):
        size -= got


def read_records(stream: io.BufferedIOBase, wanted: dict[str, set]) -> Iterator[dict]:
    """The records whose header columns have one of the `wanted` values."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _headers(stream)
        length = int(headers.get("content-length", 0))
        row = {name: headers.get(header) for name, header in HEADER_OF.items()}
        if any(row[name] not in values for name, values in wanted.items()):
            _skip(stream, length)
            continue
        block = stream.read(length)
        declared = None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            declared = _headers(io.BytesIO(head.partition(b"\r\n")[2] + b"\r\n\r\n")).get("content-length")
        revisit = row["record_type"] == "revisit"
        row["payload"] = None if revisit else block
        # Crawled headers may hold anything; only a plain number counts.
        plain = declared is not None and declared.isascii() and declared.isdigit()
        row["payload_length"] = int(declared) if plain else None if revisit else len(block)
        yield row


@dataclass
class ArchiveFile(InputPartition):
    uri: str
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, uri: str):
        self.uri = uri
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = ".".join(f.attribute) if isinstance(f, (EqualTo, In)) else None
            if name not in HEADER_OF:
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            values.discard(None)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[ArchiveFile]:
        system, path = fs.FileSystem.from_uri(self.uri)
        if system.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(self.uri, path)]
        files = system.get_file_info(fs.FileSelector(path, recursive=True))
        found = [f.path for f in files if f.type == fs.FileType.File and f.path.endswith((".warc", ".warc.gz"))]
        # Unfinished writes stand in folders that begin with an underscore, as usual.
        return [ArchiveFile(self.uri, f) for f in found if "/_" not in f[len(path) :]]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None or not hasattr(partition, "path"):  # a folder without archives
            return
        system, _ = fs.FileSystem.from_uri(partition.uri)
        with system.open_input_file(partition.path) as file:
            stream = gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else io.BufferedReader(file, 1 << 20)
            rows, size = [], 0
            for row in read_records(stream, self.wanted):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)


def record_bytes(row: dict, date: str) -> bytes:
    """One record: an HTTP response with its payload, or a revisit without."""
    payload = row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block += b"" if row["record_type"] == "revisit" else payload
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["warc_date"] or date,
        "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": REVISIT_PROFILE if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    temporary: str
    final: str


class WarcWriter(DataSourceWriter):
    def __init__(self, uri: str):
        self.uri = uri
        self.run = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator) -> Written:
        system, path = fs.FileSystem.from_uri(self.uri)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        folder = posixpath.join(path, self.run)
        system.create_dir(folder, recursive=True)
        date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with system.open_output_stream(posixpath.join(folder, name), compression=None) as out:
            for row in iterator:
                out.write(gzip.compress(record_bytes(row.asDict(), date), 4))  # a member for each record
        return Written(posixpath.join(folder, name), posixpath.join(path, name))

    def commit(self, messages: list[Written | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.uri)
        for m in messages:
            if m is not None:
                system.move(m.temporary, m.final)
        self._clear(system, path)

    def abort(self, messages: list[Written | None]) -> None:
        self._clear(*fs.FileSystem.from_uri(self.uri))

    def _clear(self, system: fs.FileSystem, path: str) -> None:
        folder = posixpath.join(path, self.run)  # made by this job's own tasks
        if system.get_file_info(folder).type == fs.FileType.Directory:
            system.delete_dir(folder)


class WarcDataSource(DataSource):
    """`spark.read.format("warc").load(uri)` and `df.write.format("warc").save(uri)`.

    The path is a file or a folder of .warc and .warc.gz files, local or in a store that
    pyarrow reaches.  Written rows have the same columns as read ones.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Makes the format known to a session and lets Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _page_name(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def _page_id(column: str) -> Column:
    return F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("long")


def page_records(pages: DataFrame) -> DataFrame:
    """The record of each row of `pages` (`page_id`, `url`, `html`).

    Of rows with equal payloads of at least REVISIT_BYTES, the one with the largest
    `page_id` is the response and the others revisit it.  A null html is an empty
    payload.  Rows without an id are responses, as nothing can tell them apart.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_length": F.length("payload").cast("long")}
    )
    large = rows.filter(F.col("payload_length") >= REVISIT_BYTES)
    stored = large.groupBy("sha1", "payload_length").agg(F.max("page_id").alias("stored"))
    copies = (
        large.select("page_id", "sha1", "payload_length").join(stored, ["sha1", "payload_length"])
        .filter("page_id < stored").select("page_id", "sha1", "stored").distinct()
    )
    return rows.join(copies, ["page_id", "sha1"], "left").select(
        F.when(F.col("stored").isNull(), "response").otherwise("revisit").alias("record_type"),
        _page_name("page_id").alias("record_id"),
        F.regexp_replace(F.trim("url"), r"[\x00-\x20\x7F]+", "%20").alias("target_uri"),
        F.lit(None).cast("string").alias("warc_date"),
        F.concat(F.lit("sha1:"), F.col("sha1")).alias("payload_digest"),
        F.when(F.col("stored").isNotNull(), _page_name("stored")).alias("refers_to"),
        "payload_length",
        F.when(F.col("stored").isNull(), F.col("payload")).alias("payload"),
    )


def archive_pages(pages: DataFrame, uri: str) -> None:
    """Writes WARC files of `pages` to the folder `uri`."""
    spark = pages.sparkSession
    register_warc(spark)
    with released_shuffles(spark):
        page_records(pages).write.format("warc").mode("append").save(uri)


def archived_pages(spark: SparkSession, uri: str) -> DataFrame:
    """One row for each page in the archives of a folder: `page_id`, `payload_bytes`,
    `payload_digest`, `record_type`, and for a revisit the page it `refers_to`.

    Size and digest of a response are taken from the payload that was read back, those
    of a revisit from its headers.
    """
    register_warc(spark)
    records = spark.read.format("warc").load(uri).filter(F.col("record_type").isin("response", "revisit"))
    there = F.col("payload").isNotNull()
    return records.select(
        _page_id("record_id").alias("page_id"),
        F.when(there, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(there, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the `pages` table and lists what the archives hold."""
    uri = TableStore.for_job(spark, "page_archive").path("warc")
    archive_pages(read_table(spark, tables_dir, "pages"), uri)
    return archived_pages(spark, uri)
