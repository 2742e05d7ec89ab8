"""WARC archives of web pages in which equal payloads are stored once.

Record headers are grouped by payload digest. In each group one page keeps its payload
as a response record; the others become revisit records that refer to it. Archives are
WARC/1.1 files in which each record is a gzip member of its own, so that tools can seek to
it. They can be read back and resolved again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taxaflow.session import scratch_path

#: A reader holds one archive file in memory, so a file ends with the record that brings it to
#: this many bytes before compression.
FILE_BYTES = 64 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def resolve_payloads(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add payload_digest (hex SHA-1 of the UTF-8 html) and original_id to `pages`.

    original_id is the largest page_id among pages with an equal payload, for the
    pages other than that one; it is null for payloads under `least_bytes`. A null
    html is an empty payload. Pages without a page_id refer to one that has it.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("payload_digest", F.sha1(payload))
    originals = (pages.where(F.octet_length(payload) >= least_bytes).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original_id"), F.count("*").alias("pages"))
                 .where("pages > 1").drop("pages"))
    # As a written table its size is known, so Spark can join it without moving pages.
    originals.write.parquet(path := scratch_path(pages.sparkSession, "originals"))
    originals = pages.sparkSession.read.parquet(path)
    return pages.join(originals, "payload_digest", "left").withColumn(
        "original_id", F.when(F.col("page_id").eqNullSafe(F.col("original_id")), None).otherwise(F.col("original_id")))


def _record_id(page_id: Column) -> Column:
    """The same payload of the same page always has the same record id."""
    digest = F.md5(F.concat(F.lit("page "), page_id.cast("string"), F.lit(" "), F.col("payload_digest")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _members(file_bytes: int):
    """Compress each record by itself and join the results to files of about `file_bytes`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = bytearray(), 0

        def file():
            # The text writer ends each row with a zero byte. So does a gzip member of less than
            # 16 MB; after a longer one comes an empty one.
            if held[-1]:
                held.extend(gzip.compress(b"", mtime=0))
            return pa.RecordBatch.from_arrays([pa.array([bytes(held[:-1])], pa.binary())], ["value"])

        for batch in batches:
            for record in batch.column("value"):
                content = record.as_buffer()
                held.extend(gzip.compress(content, 6, mtime=0))
                size += content.size
                if size >= file_bytes:
                    yield file()
                    held, size = bytearray(), 0
        if held:
            yield file()
    return run


def write_archive(pages: DataFrame, path: str, least_bytes: int = 1000, file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) below `path`.

    Files hold gzip members, one per record, whatever their names end in; a file ends with the
    record that brings it to `file_bytes` before compression.

    Headers are fresh: ids follow from page_id and payload, the date is that of writing in UTC.
    White space and control characters in urls are percent-encoded; a null url or
    page_id leaves its header out. Other columns are ignored.
    """
    pages = resolve_payloads(pages.select("page_id", "url", "html"), least_bytes)
    revisit = F.col("original_id").isNotNull()
    payload = F.when(revisit, "").otherwise(F.coalesce("html", F.lit("")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.date_format(
            F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, line("WARC-Refers-To", _record_id(F.col("original_id")))),
        F.when(revisit, line("WARC-Profile", F.lit(_PROFILE))),
        line("Page-ID", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http;msgtype=response"),
        line("Content-Length", (F.octet_length(payload) + len(_HTTP)).cast("string")))
    record = F.concat(headers, F.lit("\r\n\r\n" + _HTTP), payload, F.lit("\r\n\r\n"))
    pages.select(record.cast("binary").alias("value")).mapInArrow(_members(file_bytes), "value binary").select(
        F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _records(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Headers, with lower-case names, and block of each record of an archive."""
    source = io.BytesIO(content)
    # Read as a stream: decompressing all members at once copies the rest of the file for each.
    with gzip.GzipFile(fileobj=source) if content.startswith(b"\x1f\x8b") else source as file:
        while file.readline():
            headers = {}
            while line := file.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, file.read(int(headers["content-length"]))
            file.read(4)


_FIELDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                     ("url", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _parsed(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = {name: [] for name in _FIELDS.names}
                for headers, block in _records(content.as_py()):
                    revisit = headers["warc-type"] == "revisit"
                    body = block.partition(b"\r\n\r\n")[2]
                    page = headers.get("page-id")
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    for name, value in zip(_FIELDS.names, (
                            headers["warc-record-id"], headers["warc-type"], None if page is None else int(page),
                            headers.get("warc-target-uri"), headers.get("warc-refers-to"),
                            digest if revisit else hashlib.sha1(body).hexdigest(),
                            None if revisit else len(body), body if payloads and not revisit else None)):
                        rows[name].append(value)
                yield pa.RecordBatch.from_pydict(rows, _FIELDS)
    return run


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the archives below `path`, one row each.

    Files may be gzipped or plain. Digest and size of a response are taken from its payload as read. Without
    `payloads`, that column stays null. Each file must be smaller than 2 GB.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _parsed(payloads), "record_id string, record_type string, page_id long, url string, "
        "refers_to string, payload_digest string, payload_bytes long, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit record the payload, its size and the page of the response it
    refers to, as original_page. A revisit of a missing response keeps nulls."""
    responses = records.where("record_type = 'response' and page_id is not null").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original_page"),
        F.col("payload_bytes").alias("_bytes"), F.col("payload").alias("_payload")).dropDuplicates(["refers_to"])
    return records.join(responses, "refers_to", "left").withColumns({
        "payload_bytes": F.coalesce("payload_bytes", "_bytes"),
        "payload": F.coalesce("payload", "_payload")}).drop("_bytes", "_payload")
