"""Read and write WARC archives as a Spark data source.

``spark.dataSource.register(WarcSource)``, then ``df.write.format("warc").mode("append").save(folder)``
and ``spark.read.format("warc").load(folder)``. Every ``.warc`` or ``.warc.gz`` file of a folder is read,
whoever wrote it, as one partition. Filters on record type, id, URI and digest are answered from the record's
headers: other records are jumped over, and so are all payloads with the option ``payload=false``. Reading
needs ``spark.sql.python.filterPushdown.enabled``. Folders can be paths or URIs of any store that Arrow knows.

Archives are written as one gzip member per record with its length in front (the field ``sl`` of the WARC
standard), so skipping a record takes no decompression. They get their names when the job commits; what
failed attempts wrote is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, InputPartition,
                                    WriterCommitMessage)

from testpulse.llm.tables import stored

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary, intact boolean")
_FIELDS = pa.schema([*((name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
# Record ids are URIs; those written here say no more than the row's own id.
_OWN_ID, _DIGEST = "urn:record:", "sha1:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
# A gzip member that begins with the lengths of its record, packed and unpacked.
_MEMBER = struct.Struct("<4sI2sH2sHII")
_MEMBER_START = b"\x1f\x8b\x08\x04"
ARCHIVE_BYTES = 256 << 20
_BATCH_BYTES = 32 << 20
_FRONT_BYTES = 1 << 14


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = _MEMBER.pack(_MEMBER_START, 0, b"\x00\xff", 12, b"sl", 8, _MEMBER.size + len(body) + 8, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record))


def _record(row: dict, date: str) -> bytes:
    """A record that holds the payload as an HTTP response; a revisit has the response's headers only."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + _END + payload
    lines = [f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_OWN_ID}{quote(row['record_id'] or str(uuid.uuid4()))}>", f"WARC-Date: {date}"]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["target_uri"], safe="/:?#[]@!$&'()*+,;=~%"))
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{_OWN_ID}{quote(row['refers_to'])}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    lines += [f"WARC-Payload-Digest: {_DIGEST}{row['payload_digest'] or payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _END + block + _END


@dataclass
class Archives(WriterCommitMessage):
    """Files that one task has finished."""

    names: list[str]


@dataclass
class Archive(InputPartition):
    """One file to read."""

    path: str


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's records to new archives of about ``ARCHIVE_BYTES``."""

    def __init__(self, folder: str) -> None:
        self.folder, self.unfinished = folder, f"_unfinished-{uuid.uuid4().hex}"
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Archives:
        store, root = fs.FileSystem.from_uri(self.folder)
        names, out = [], None
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    store.create_dir(f"{root}/{self.unfinished}")
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{self.unfinished}/{names[-1]}", compression=None)
                out.write(_member(_record({name: batch[name][at].as_py() for name in _FIELDS.names}, self.date)))
        if out:
            out.close()
        return Archives(names)

    def commit(self, messages: list[Archives | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root)
        for name in (name for message in messages if message for name in message.names):
            store.move(f"{root}/{self.unfinished}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Archives | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        if store.get_file_info(f"{root}/{self.unfinished}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.unfinished}")


def _headers(file) -> dict[str, str]:
    """Lower-cased header names with their values, up to the blank line that ends them."""
    found, name = {}, ""
    while line := file.readline().rstrip(b"\r\n"):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:  # the value goes on
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            found[name] = value.strip()
    return found


def _plain_records(file, wanted: Callable[[dict], bool], payload: bool) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of each wanted record; without ``payload``, only the front of the block."""
    while line := file.readline():
        if line.strip():  # the version; blank lines end the record before
            headers = _headers(file)
            length = int(headers["content-length"])
            if wanted(headers):
                block = file.read(length if payload else min(length, _FRONT_BYTES))
                length -= len(block)
                yield headers, block
            file.seek(length, io.SEEK_CUR)


def read_records(file, wanted: Callable[[dict], bool], payload: bool = True) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of each wanted record of an open archive, plain or in gzip members."""
    start = file.tell()
    while head := file.read(_MEMBER.size):
        file.seek(start)
        if head[:2] != _MEMBER_START[:2]:
            yield from _plain_records(file, wanted, payload)
            return
        if len(head) < _MEMBER.size or head[3] != _MEMBER_START[3] or head[12:14] != b"sl":  # lengths unknown: unpack all
            yield from _plain_records(io.BufferedReader(gzip.GzipFile(fileobj=file)), wanted, payload)
            return
        size = _MEMBER.unpack(head)[6]
        file.seek(start + _MEMBER.size)
        unpacker, text = zlib.decompressobj(-15), b""
        while _END not in text and not unpacker.eof:
            text += unpacker.decompress(file.read(_FRONT_BYTES))
        front = io.BytesIO(text)
        front.readline()
        if wanted(_headers(front)):
            if payload and not unpacker.eof:
                text += unpacker.decompress(file.read(start + size - file.tell()))
            yield from _plain_records(io.BytesIO(text), lambda headers: True, payload)
        start += size
        file.seek(start)


def _field(headers: dict[str, str], name: str) -> str | None:
    value = headers.get(_HEADERS[name].lower())
    if value is None or name == "record_type":
        return value
    if name == "payload_digest":
        return value.removeprefix(_DIGEST)
    value = value.removeprefix("<").removesuffix(">")
    return unquote(value.removeprefix(_OWN_ID)) if value.startswith(_OWN_ID) else value


def _row(headers: dict[str, str], block: bytes, payload: bool) -> dict:
    row: dict = {name: _field(headers, name) for name in _HEADERS}
    body, size = block, int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        front, _, body = block.partition(_END)
        size -= len(front) + len(_END)
        if row["record_type"] == "revisit":
            length = _headers(io.BytesIO(front + _END)).get("content-length", "")
            size = int(length) if length.isdigit() else None
    row |= {"payload_bytes": size, "payload": None, "intact": None}
    if payload and row["record_type"] != "revisit":
        digest = payload_digest(body)
        stated = headers.get(_HEADERS["payload_digest"].lower(), "")
        row |= {"payload": body, "payload_digest": digest, "intact": stated.upper() == (_DIGEST + digest).upper() if stated.lower().startswith(_DIGEST) else None}
    return row


class WarcReader(DataSourceReader):
    """Reads headers first, and only the payloads that are asked for."""

    def __init__(self, folder: str, payload: bool) -> None:
        self.folder, self.payload, self.wanted = folder, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS and f.attribute[0] not in self.wanted:
                self.wanted[f.attribute[0]] = str(f.value)
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, root = fs.FileSystem.from_uri(self.folder)
        return [Archive(x.path) for x in store.get_file_info(fs.FileSelector(root)) if x.is_file and x.base_name.endswith((".warc", ".warc.gz"))]

    def _wants(self, headers: dict[str, str]) -> bool:
        return all(_field(headers, name) == value for name, value in self.wanted.items())

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            # Buffered, so that lines are cheap and skipped records are jumped over.
            for headers, block in read_records(io.BufferedReader(raw, 1 << 16), self._wants, self.payload):
                rows.append(_row(headers, block, self.payload))
                size += len(block)
                if size > _BATCH_BYTES or len(rows) == 5000:
                    yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FIELDS)


class WarcSource(DataSource):
    """The data source ``warc``.

    ``payload_digest`` is computed from the payload where that is read, and ``intact`` tells whether the
    record states the same. Revisits have no payload; their size is that of the response they saw.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added: use mode('append')")
        return WarcWriter(self.options["path"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the payload, the last column, by its digest."""
    for batch in batches:
        digests = pa.array([payload_digest(x.as_py()) for x in batch.columns[-1]], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], digests], [*batch.schema.names[:-1], "payload_digest"])


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("payload_digest", pa.array([payload_digest(x.as_py()) for x in batch.columns[-1]], pa.string()))


def records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """One archive record per page. Of equal payloads only that of the smallest id is stored.

    The others are ``revisit`` records that refer to it. A null payload is empty. Rows that share the
    smallest id, or that have no id to refer to, are responses. No pages give no records, and payloads may
    be as long as Spark's own values. Other columns are ignored.

    Equal payloads are found by digests alone. Only the digests that occur again are joined to the pages,
    so payloads stay where they are unless that list is too long to send to every task.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload")
    kind = pages.schema[id_column].dataType.simpleString()
    digests = pages.select(F.col(id_column).alias("id"), payload).mapInArrow(_digests, f"id {kind}, payload_digest string")
    repeated = stored(digests.groupBy("payload_digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    again = F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    return pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload).mapInArrow(
        _with_digests, f"id {kind}, target_uri string, payload binary, payload_digest string").join(repeated, "payload_digest", "left").select(
        F.col("id").cast("string").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(again, F.col("first").cast("string")).alias("refers_to"), "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"), F.lit(None).cast("boolean").alias("intact"))


def archived(pages: DataFrame, folder: str) -> DataFrame:
    """Write an archive of ``pages`` to ``folder`` and describe its records as they are read back."""
    spark = pages.sparkSession
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    records(pages).write.format("warc").mode("append").save(folder)
    kind = pages.schema["page_id"].dataType
    return spark.read.format("warc").load(folder).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "intact")
