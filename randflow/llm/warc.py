"""WARC archives of captured pages: writing, reading, and assembling transactions.

A capture is three records: the request, the response (or a revisit, when an
earlier capture has the same payload) and metadata. The request and the
metadata name the capture they belong to in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.session import new_work_dir

CRLF = "\r\n"
# Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, target_uri string, page_id string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _lines(fields: dict[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields.items()]
    return F.concat_ws(CRLF, *lines)


def _record(kind: str | Column, fields: dict[str, Column | str], block: Column) -> Column:
    """One record without the two line ends that close it."""
    head = _lines({"WARC-Type": kind, **fields, "Content-Length": F.octet_length(block).cast("string")})
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), head, F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", compression: str = "gzip", records_per_file: int = 30_000) -> None:
    """Write a request, response or revisit, and metadata record for every page.

    The payload is the page's UTF-8 text (null: empty). Of pages with equal
    payloads of at least 100 bytes the one with the smallest id is the response
    and the others revisit it. The text writer's line separator is the pair of
    line ends that closes a record, so files are plain WARC; with gzip a file is
    one compressed stream. A null URL has no target field.

    Readers take a file as a whole, so pages are first spread evenly by bytes:
    a file holds about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of
    pages, however large each is, and at most ``records_per_file`` records.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    digest = F.sha2(F.encode("html", "UTF-8"), 256)
    folder = f"{new_work_dir(spark, 'payloads')}/repeated"
    (rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("id", digest.alias("digest"))
     .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
     .write.parquet(folder))
    repeated = spark.read.parquet(folder)  # a table of known size: Spark broadcasts it only if it is small
    rows = rows.withColumn("digest", digest).join(repeated, "digest", "left")

    revisit = F.col("first").isNotNull() & (F.col("id") > F.col("first"))
    text = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}")
    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    place = F.regexp_extract(uri, r"^[^:]*://([^/?#]*)([^#]*)", 2)
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    own = F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(">"))
    named = {kind: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")) for kind in ("request", "metadata")}
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        {"WARC-Record-ID": own, **common, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
         "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
         "Content-Type": "application/http;msgtype=response"},
        F.concat(text, F.when(revisit, "").otherwise(F.col("html"))))
    request = _record(
        "request", {"WARC-Record-ID": named["request"], **common, "WARC-Concurrent-To": own,
                    "Content-Type": "application/http;msgtype=request"},
        F.concat(F.lit("GET "), F.coalesce(F.when(place != "", place), F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")))
    metadata = _record(
        "metadata", {"WARC-Record-ID": named["metadata"], **common, "WARC-Concurrent-To": own,
                     "Content-Type": "application/warc-fields"},
        F.concat(F.lit("page-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(CRLF),
                 F.lit("payload-bytes: "), F.octet_length("html").cast("string"), F.lit(CRLF)))
    records = rows.hint("rebalance").withColumn("capture", F.uuid()).select(F.explode(F.array(request, response, metadata)).alias("value"))
    (records.write.option("lineSep", CRLF * 2).option("compression", compression)
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, by their stated lengths."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield {"fields": fields, "block": stream.read(int(fields.get("content-length", 0)))}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows), strict=True)], names)

    for batch in batches:
        for content in batch.column("content"):
            held = content.as_buffer()  # read in place, not copied
            raw = pa.BufferReader(held)
            packed = held[:2].to_pybytes() == b"\x1f\x8b"
            rows, size = [], 0
            for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw)):
                fields, block = record["fields"], record["block"]
                payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
                kind = fields.get("warc-type")
                page, stated = None, len(payload) if kind == "response" else None
                if kind == "metadata" and (own := re.match(rb"page-id: (.*)\r\npayload-bytes: (\d+)\r\n", block)):
                    page, stated = own[1].decode() or None, int(own[2])
                rows.append((fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-target-uri"),
                             page, fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, stated, payload))
                size += len(payload)
                if size > 1 << 23:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, plain or gzip, with their payloads.

    ``payload_bytes`` is a response's length, and in metadata the stated length
    of the capture's payload, which a revisit does not hold.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture``, ``request``, ``metadata`` and ``refers_to``.

    Requests and metadata join the capture they are concurrent to; a capture
    that lacks one has null there, of several the one with the smallest record
    id counts, and records that belong to no capture are left out.
    ``refers_to`` is the page id of the response that a revisit repeats. All
    columns of ``records`` are kept, but payloads best stay out of the join.
    """
    whole = F.struct(*records.columns)
    main = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "record_type", F.col("payload_digest").alias("digest"), whole.alias("capture"))
    sides = records.where(F.col("record_type").isin("request", "metadata")).groupBy(
        F.col("concurrent_to").alias("record_id")).agg(*[
            F.min_by(F.when(F.col("record_type") == kind, whole), F.when(F.col("record_type") == kind, F.col("record_id")))
            .alias(kind) for kind in ("request", "metadata")])
    captures = main.join(sides, "record_id", "left")
    originals = captures.where("record_type = 'response'").join(
        main.where("record_type = 'revisit'").select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(
        F.min(F.col("metadata.page_id").cast("long")).alias("original"))
    return captures.join(originals, "digest", "left").select(
        "capture", "request", "metadata", F.when(F.col("record_type") == "revisit", F.col("original")).alias("refers_to"))
