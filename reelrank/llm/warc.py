"""Web archives as a Spark data source: `spark.read.format("warc")` and `df.write.format("warc")`.

Reading plans one task per group of files, parses each record's headers first,
and unpacks payloads only of records that the query's conditions on headers
let through.  Writing gives each task files of its own, which appear in the
folder only when all tasks are done.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql import functions as F

from reelrank.llm.warc_records import Record, digest_hex, digest_text, written_record, zipped
from reelrank.session import ship_package

#: Bytes of archives per reading task, and bytes per written file before packing.
TASK_BYTES, FILE_BYTES = 8 << 20, 128 << 20
#: Bytes of payloads sent to Spark at once.
BATCH_BYTES = 8 << 20
#: Columns that are header values, and their headers.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}
COLUMNS = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class _Reader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In, StringStartsWith)) and condition.attribute[0] in HEADERS:
                self.wanted.append((HEADERS[condition.attribute[0]], type(condition), condition.value))
            else:
                yield condition

    def partitions(self) -> list[_Files]:
        system, path = file_system(self.path)
        info = system.get_file_info(path)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(path))
        tasks, size = [_Files([])], 0
        for file in sorted(found, key=lambda f: f.path):
            if not file.is_file or not file.path.endswith((".warc", ".warc.gz")):
                continue
            if size and size + file.size > TASK_BYTES:
                tasks.append(_Files([]))
                size = 0
            tasks[-1].paths.append(file.path)
            size += file.size
        return tasks

    def _passes(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.wanted:
            found = headers.get(name)
            if found is None or not (found.startswith(value) if kind is StringStartsWith else found in value if kind is In else found == value):
                return False
        return True

    def _row(self, record: Record) -> tuple:
        known = record.headers
        http = record.http_headers() if known.get("content-type", "").startswith("application/http") else None
        body = record.length - (record.taken - record.block_at)
        # A revisit keeps the HTTP headers of the whole response.
        size = int(http["content-length"]) if http and known.get("warc-type") == "revisit" and "content-length" in http else body
        row = (*[known.get(name) for name in HEADERS.values()], digest_hex(known.get("warc-payload-digest")), size)
        return (*row, record.payload()) if self.payloads else row

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        kinds = [pa.string()] * 5 + [pa.int64()] + [pa.binary()] * self.payloads
        names = [column.split()[0] for column in COLUMNS.split(", ")] + ["payload"] * self.payloads
        rows, held = [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                at, size = 0, file.size()
                while at < size:
                    record = Record(file, at)
                    if self._passes(record.headers):
                        rows.append(self._row(record))
                        held += 512 + (len(rows[-1][-1]) if self.payloads else 0)
                    at = record.end()
                    if held > BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()


@dataclass
class _Written(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, level: int):
        self.path, self.level = path, level
        self.unfinished = f"_unfinished-{uuid.uuid4().hex}"
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _record(self, row: dict) -> bytes:
        payload, size = row["payload"] or b"", row["payload_bytes"]
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        revisit = row["record_type"] == "revisit"
        return written_record({
            "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": self.date,
            "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": digest_text(row["payload_digest"]),
            "WARC-Refers-To": row["refers_to"], "WARC-Profile": PROFILE if revisit else None,
            "Content-Type": "application/http; msgtype=response",
        }, http if revisit else http + payload)

    def _packed(self, record: bytes) -> bytes:
        return zipped(record, self.level) if self.level else record

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = file_system(self.path)
        system.create_dir(posixpath.join(folder, self.unfinished))
        done, file, size = _Written(), None, 0
        about = written_record({
            "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self.date,
            "Content-Type": "application/warc-fields",
        }, b"software: reelrank\r\nformat: WARC File Format 1.1\r\n")
        for batch in batches:
            for row in batch.to_pylist():
                if file is None or size > FILE_BYTES:
                    if file:
                        file.close()
                    done.names.append(f"{uuid.uuid4().hex}.warc" + (".gz" if self.level else ""))
                    file, size = system.open_output_stream(posixpath.join(folder, self.unfinished, done.names[-1]), compression=None), 0
                    file.write(self._packed(about))
                record = self._record(row)
                file.write(self._packed(record))
                size += len(record)
        if file:
            file.close()
        return done

    def commit(self, messages: list[_Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in [name for message in messages if message for name in message.names]:
            system.move(posixpath.join(folder, self.unfinished, name), posixpath.join(folder, name))

    def abort(self, messages: list[_Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in [name for message in messages if message for name in message.names]:
            system.delete_file(posixpath.join(folder, self.unfinished, name))


class WarcSource(DataSource):
    """Options: path; payloads ("false" leaves out the column payload); level of compression when writing (0: none)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _payloads(self) -> bool:
        return self.options.get("payloads", "true").lower() != "false"

    def schema(self) -> str:
        return COLUMNS + (", payload binary" if self._payloads() else "")

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], self._payloads())

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only added to a folder: use mode('append')")
        return _Writer(self.options["path"], int(self.options.get("level", "6")))


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session, with conditions pushed down to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least: int = 1000) -> DataFrame:
    """A record for every page: the whole html, or a reference if another page has the same.

    Of pages with equal html of at least `least` bytes, the one with the largest
    page_id is a response and the others are revisits of it.  All smaller pages
    are responses, and so are pages without page_id if no equal page has one.
    Null html is empty; a row that repeats id and html of a response is a
    response as well; other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    equal = rows.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
    # Only digests that occur more than once are joined, so the smaller side grows with the repeated pages.
    originals = equal.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(originals, "payload_digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    return marked.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"), F.when(revisit, name("original")).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
    )


def page_number(column: str) -> Column:
    """The page_id in a record id written by `page_records`; null if the page has none."""
    return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def read_page_index(spark: SparkSession, path: str) -> DataFrame:
    """What the archives in a folder hold of each page, read from headers alone."""
    register_warc(spark)
    records = spark.read.format("warc").option("payloads", "false").load(path)
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_number("refers_to").alias("refers_to"),
    )


def archive_pages(pages: DataFrame, path: str) -> None:
    """Add archives of all pages to a folder."""
    register_warc(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(path)
