"""Deduplicated WARC archives: equal payloads are stored once and referred to by revisit records."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.session import stored

MIN_REVISIT_BYTES = 100  # smaller payloads are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def resolved(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages(page_id, url, html)`` with payload digest and size, and the page that stored an equal payload first.

    Repeats are found among page ids and digests alone; what refers to an earlier page is then joined to
    the pages by id. Of equal payloads the smallest page id keeps the payload; its ``original`` is null,
    as is that of payloads under ``min_bytes`` and of pages without an id. Rows that repeat with their id
    are treated alike.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha2(payload, 256).alias("digest"), F.length(payload).cast("long").alias("bytes")
    )
    headers = stored(pages.filter(F.col("bytes") >= min_bytes).select("page_id", "digest"), "payload-digests")
    repeated = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
    repeated = stored(repeated.filter("original < last").drop("last"), "repeated-payloads")
    revisits = headers.join(repeated, "digest").filter("original < page_id").distinct()
    return pages.join(stored(revisits, "revisits"), ["page_id", "digest"], "left")


def record(date: Column) -> Column:
    """The WARC record of a row of ``resolved``, without its last line feed."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit("\r\n"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    again = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes")), F.lit("\r\n")
    )
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", name(F.col("original"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.length(http) + F.when(again, F.lit(0)).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
        http,
        F.when(again, F.lit("")).otherwise(F.col("html")),
        F.lit("\r\n\r"),
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page to gzipped archives in the new folder ``path``, one archive per task."""
    resolved(pages, min_bytes).select(record(F.current_timestamp()).alias("value")).write.option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: sizes and digests are of the full payload, also for revisits.

    ``html`` is null for revisits. Payloads are hashed as they are read; one that does not match its
    header fails the job.
    """

    def number(name: str) -> int | None:
        value = name.removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    def headers(lines: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while (line := lines.readline().rstrip(b"\r\n")) != b"":
            key, _, value = line.decode().partition(": ")
            found[key] = value
        return found

    def records(archive: io.BufferedIOBase) -> Iterator[tuple]:
        while archive.readline():
            head = headers(archive)
            block = io.BytesIO(archive.read(int(head["Content-Length"])))
            archive.read(4)
            size = int(headers(block)["Content-Length"])
            digest, payload = head["WARC-Payload-Digest"].removeprefix("sha256:"), None
            if head["WARC-Type"] == "response":
                payload = block.read()
                if hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            refers_to = number(head.get("WARC-Refers-To", ""))
            yield number(head["WARC-Record-ID"]), head["WARC-Target-URI"], size, digest, head["WARC-Type"], refers_to, payload

    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in records(gzip.open(io.BytesIO(content.as_buffer()))):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > 1 << 23:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORDS)
