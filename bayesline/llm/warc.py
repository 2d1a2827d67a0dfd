"""Web archives (WARC 1.1): a writer that stores repeated payloads once, and
a Spark data source that reads headers first."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith

from bayesline.llm.common import open_file, write_file
from bayesline.session import work_path
from bayesline.sources.tables import read_table

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
FILE_BYTES = 32 << 20
SPLIT_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes bigint, payload binary"
)
#: Column of the data source: header that it is read from.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "payload_bytes": "warc-payload-length",
}


def plan_records(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """What to store for each page (``page_id, url, html``): the payload's
    length and digest, and ``refers_to`` where another record holds it.

    Of equal payloads of ``least`` bytes or more, the row with the largest
    ``page_id`` is the response. Copies are counted before the shuffle. A
    null page is an empty payload; rows without a ``page_id`` revisit any
    that has one, and rows that repeat the largest are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload"), "same": F.sha2("payload", 256)}
    )
    kept = (
        rows.where(F.col("payload_bytes") >= least).groupBy("same")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return rows.join(kept, "same", "left").withColumn("refers_to", refers).drop("same", "holder")


def record(page_id, url, payload: bytes, length: int, digest: str, refers_to, date: str) -> bytes:
    """One archive record. The payload is compressed on its own, so a reader
    can pass over it without unpacking anything."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {length}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {url}".replace("\r", "%0D").replace("\n", "%0A"))
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        block += b"Content-Encoding: gzip\r\n\r\n" + gzip.compress(payload, 5, mtime=0)
    else:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
        block += b"\r\n"
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least: int = REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` to archives under ``folder``.

    Tasks write files of bounded size and report them; the list is stored in
    ``folder/files`` and names what counts, so files of failed attempts are
    never read. Returns that list (``file, bytes, records``).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n = io.BytesIO(), 0

        def flush() -> pa.RecordBatch:
            name = write_file(folder, "pages-*.warc", buffer.getvalue())
            return pa.RecordBatch.from_pydict({"file": [name.rpartition("/")[2]], "bytes": [buffer.tell()], "records": [n]})

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to")]
            for i in range(len(batch)):
                buffer.write(record(*(c[i].as_py() for c in columns), date))
                n += 1
                if buffer.tell() >= FILE_BYTES:
                    yield flush()
                    buffer, n = io.BytesIO(), 0
        if n:
            yield flush()

    files = plan_records(pages, least).mapInArrow(write, "file string, bytes bigint, records bigint")
    files.write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


class Files(InputPartition):
    """Archives that one task reads."""

    def __init__(self, files: list[str]):
        super().__init__(0)
        self.files = files


class ArchiveReader(DataSourceReader):
    """Plans tasks by file size, tests pushed predicates on the headers, and
    unpacks payloads only of records that pass."""

    def __init__(self, options: dict):
        self.folder = options["path"].rstrip("/")
        self.payloads = str(options.get("payloads", "true")).lower() == "true"
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        """Take equality, membership and prefix tests of header columns."""
        for f in filters:
            kind = {EqualTo: "in", In: "in", StringStartsWith: "prefix"}.get(type(f))
            if kind and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                wanted = f.value if kind == "prefix" or isinstance(f, In) else [f.value]
                self.tests.append((f.attribute[0], kind, wanted))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Groups of files of about equal size, from the list the writer left
        or else from the folder."""
        uri = "://" in self.folder or self.folder.startswith("file:")
        store, root = fs.FileSystem.from_uri(self.folder) if uri else (fs.LocalFileSystem(), self.folder)
        if store.get_file_info(f"{root}/files").type == fs.FileType.Directory:
            known = ds.dataset(f"{root}/files", filesystem=store, format="parquet").to_table().to_pydict()
            found = list(zip(known["file"], known["bytes"], strict=True))
        else:
            found = [(x.base_name, x.size) for x in store.get_file_info(fs.FileSelector(root)) if x.base_name.endswith(".warc")]
        out, room = [], 0
        for name, size in sorted(found):
            if size > room or not out:
                out.append(Files([]))
                room = SPLIT_BYTES
            out[-1].files.append(f"{self.folder}/{name}")
            room -= size
        return out

    def passes(self, row: dict) -> bool:
        return all(
            row[column] is not None and (row[column].startswith(wanted) if kind == "prefix" else row[column] in wanted)
            for column, kind, wanted in self.tests
        )

    def records(self, stream) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"no record begins at {stream.tell() - len(line)}")
                continue
            head = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                key, _, value = line.decode().partition(":")
                head[key.lower()] = value.strip()
            row = {column: head.get(name) for column, name in HEADERS.items()}
            row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            row["payload"] = None
            length = int(head["content-length"])
            if not self.passes(row):
                stream.seek(length, io.SEEK_CUR)
                continue
            if self.payloads and row["record_type"] == "response":
                http, _, body = stream.read(length).partition(b"\r\n\r\n")
                row["payload"] = gzip.decompress(body) if b"content-encoding: gzip" in http.lower() else body
            else:
                stream.seek(length, io.SEEK_CUR)
            yield row

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(c, pa.string()) for c in list(HEADERS)[:5]] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        for name in partition.files if partition else []:
            with open_file(name) as raw, io.BufferedReader(raw, 1 << 20) as stream:
                for row in self.records(stream):
                    rows.append(row)
                    size += 200 + len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(folder)``; the option ``payloads``
    set to false reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the archives under ``folder``; filters on header columns
    are tested before payloads are read."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All pages written to archives and read back: length and digest come
    from the payload itself, or for revisits from their headers."""
    folder = folder or work_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
