"""Web archives (WARC files): a writer that stores equal payloads once, and a Spark data source.

``spark.read.format("warc")`` plans a partition per file. It parses a record's headers first and
passes over the block of records that the pushed filters on header columns rule out. It reads a
payload only if the schema asks for it, so ``.schema("record_id string, type string")`` is a
scan of headers. Files that end in .gz are read as well.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtide.llm.common import SharedFile, open_fs
from adtide.session import materialize

#: Equal payloads of at least this many bytes are stored once.
SHARED_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The columns that WARC headers give.
HEADERS = {"record_id": "warc-record-id", "type": "warc-type", "uri": "warc-target-uri", "date": "warc-date",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
BATCH_BYTES = 8_000_000


def _lines(first: str, headers: dict[str, str | int | None]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None), "\r\n"]).encode()


def record(record_id: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One archived HTTP response; with ``refers_to``, a revisit record that leaves the payload out."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    return _lines("WARC/1.1", {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": refers_to, "WARC-Profile": PROFILE if refers_to else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, folder: str, date: str | None = None) -> int:
    """Writes a record per row of ``pages`` (``page_id, url, html``) to new files in ``folder``; returns their number.

    Of equal payloads of at least ``SHARED_BYTES`` bytes, the one with the smallest page id is stored, and the others
    refer to it. Null html is an empty payload, and a null page id has the record id ``<urn:page:>``. Repeated rows
    are records of their own. ``folder`` lies on storage that all executors share.
    """
    system, path = open_fs(folder)
    system.create_dir(path, recursive=True)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    equal = rows.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id")
    equal = materialize(equal.select("digest", "first_id"), "equal-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, n = None, 0
        for batch in batches:
            for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                file = file or SharedFile(f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc")
                refers_to = None if first is None or page is None or page == first else f"<urn:page:{first}>"
                name = f"<urn:page:{'' if page is None else page}>"
                file.write(record(name, url, date, html.encode(), digest, refers_to))
                n += 1
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array([n])], names=["n"])

    joined = rows.join(equal, "digest", "left").select("page_id", "url", "html", "digest", "first_id")
    return joined.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


class WarcReader(DataSourceReader):
    """Reads the records of one file per partition."""

    def __init__(self, schema: StructType, path: str):
        self.schema, self.path = schema, path
        self.wanted: dict[str, list[tuple[str, object]]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in HEADERS and len(f.attribute) == 1:
                test = ("in", set(f.value)) if isinstance(f, In) else ("in", {f.value}) if isinstance(f, EqualTo) else ("starts", f.value)
                self.wanted.setdefault(HEADERS[f.attribute[0]], []).append(test)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = open_fs(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [InputPartition(self.path)]
        found = sorted(i.base_name for i in system.get_file_info(fs.FileSelector(path)))
        return [InputPartition(f"{self.path.rstrip('/')}/{name}") for name in found if re.search(r"^[^._].*\.warc(\.gz)?$", name)]

    def admits(self, headers: dict[str, str]) -> bool:
        """Whether the headers pass every pushed filter."""
        return all((value := headers.get(name)) is not None and (value in x if kind == "in" else value.startswith(x))
                   for name, tests in self.wanted.items() for kind, x in tests)

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # without any file, Spark still runs one task
            return
        system, path = open_fs(partition.value)
        raw = io.BufferedReader(system.open_input_file(path), 1 << 20)
        schema, columns = to_arrow_schema(self.schema), self.schema.names
        rows, size = [], 0
        with gzip.open(raw) if path.endswith(".gz") else raw as file:
            while (line := file.readline()):
                if not line.startswith(b"WARC/"):
                    continue
                headers = _headers(file)
                length = int(headers.get("content-length", 0))
                if not self.admits(headers):
                    file.seek(length, io.SEEK_CUR)
                    continue
                row = {c: headers.get(h) for c, h in HEADERS.items()}
                stop = file.tell() + length
                if "payload_bytes" in columns or "payload" in columns:
                    http = headers.get("content-type", "").startswith("application/http")
                    inner = _headers(file) if http and file.readline() else {}
                    rest = stop - file.tell()
                    row["payload_bytes"] = int(inner.get("content-length", rest))
                    if "payload" in columns and headers.get("warc-type") != "revisit":
                        row["payload"] = file.read(rest)
                        size += rest
                file.seek(stop)
                rows.append(row)
                if size > BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name."""
    found = {}
    while (line := file.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcSource(DataSource):
    """The data source ``warc``; ``load`` takes a file or a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to the session and lets its filters be pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
