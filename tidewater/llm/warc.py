"""Web archives: write pages as WARC files, read them back and put each capture's records together.

A capture is up to three records: the response (or a revisit, which refers to an earlier response with the
same payload instead of repeating it), the request and metadata.  Request and metadata name the response
they belong to in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_path
from tidewater.sources.tables import read_table

#: Shorter payloads are always stored, because a revisit record would save nothing.
REVISIT_FROM_BYTES = 1000
#: Records in one archive file at most.
FILE_RECORDS = 30_000
_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, otherwise: Column, kind: str = "response") -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.concat(F.lit("unnumbered-"), otherwise)), F.lit(f":{kind}>"))


def _record(kind: Column, record_id: Column, fields: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """One record's header and block; a header field whose value is null is left out."""
    head = [F.concat(F.lit(f"{name}: "), value) for name, value in [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields]]
    size = F.concat(F.lit(f"Content-Type: {content_type}{_END}Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *head, size), F.lit(_END * 2), block)


def write_archives(pages: DataFrame, path: str, revisit_from: int = REVISIT_FROM_BYTES) -> None:
    """Write a response or revisit, a request and a metadata record for every row of ``pages``.

    ``pages`` has page_id, url and html; other columns are ignored and a null html is an empty payload.
    Of equal payloads of ``revisit_from`` bytes or more, the row with the largest page_id is stored and
    the others revisit it.  Copies of that row are all stored, and so are payloads whose rows all lack an id.
    """
    pages = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A").alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    large = pages.where(F.octet_length("html") >= revisit_from)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1 and stored is not null").drop("n")
    pages = pages.join(shared.hint("shuffle_hash"), "digest", "left")

    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    own = F.md5(F.concat_ws(" ", "url", "digest"))
    response_id, uri = _record_id(F.col("page_id"), own), ("WARC-Target-URI", F.col("url"))
    date = ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.octet_length("html").cast("string"), F.lit(_END * 2))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        response_id,
        [date, uri, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Profile", F.when(revisit, _REVISIT)),
         ("WARC-Refers-To", F.when(revisit, _record_id(F.col("stored"), own)))],
        "application/http; msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, "html")),
    )
    together = ("WARC-Concurrent-To", response_id)
    request = _record(F.lit("request"), _record_id(F.col("page_id"), own, "request"), [date, uri, together], "application/http; msgtype=request",
                      F.concat(F.lit("GET "), "url", F.lit(f" HTTP/1.1{_END * 2}")))
    about = F.concat_ws(_END, F.lit("via: page table"), F.concat(F.lit("page-id: "), F.col("page_id").cast("string")))
    metadata = _record(F.lit("metadata"), _record_id(F.col("page_id"), own, "metadata"), [date, uri, together], "application/warc-fields", about)
    # Every record ends with two line breaks, which is what the text writer puts after each row.
    records = pages.select(F.explode(F.array(response, request, metadata)).alias("value"))
    records.write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:60]!r}")
            continue
        fields = {}
        while (line := stream.readline().strip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise EOFError("the archive ends within a record")
        yield fields, block


_ROW = "record_id string, type string, target_uri string, concurrent_to string, refers_to string, payload_bytes long, payload_digest string, payload binary, fields map<string,string>"
_ARROW = pa.schema([(n, pa.string()) for n in ("record_id", "type", "target_uri", "concurrent_to", "refers_to")] + [
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in a folder, compressed or not.

    Sizes and SHA-1 digests of responses are taken from the stored payload, those of revisits from
    their headers.  ``fields`` are the lines of a metadata record.  Without ``payloads`` the payload
    column is null, so that later steps move only the small columns.
    """

    def row(head: dict[str, str], block: bytes) -> tuple:
        kind, payload, size, digest, fields = head.get("warc-type"), None, None, head.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        if kind in ("response", "revisit") and "application/http" in head.get("content-type", ""):
            http, _, payload = block.partition(b"\r\n\r\n")
            stated = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size = int(stated[0]) if kind == "revisit" and stated else len(payload)
        if kind == "response":
            digest = hashlib.sha1(payload if payload is not None else block).hexdigest()
        if kind == "metadata":
            fields = [(n.strip(), v.strip()) for n, found, v in (x.partition(":") for x in block.decode("utf-8", "replace").splitlines()) if found]
            fields = list(dict(fields).items())
        return (head.get("warc-record-id"), kind, head.get("warc-target-uri"), head.get("warc-concurrent-to"), head.get("warc-refers-to"),
                size, digest, payload if payloads else None, fields)

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                stream = io.BytesIO(content.as_buffer())
                packed = bytes(content.as_buffer()[:2]) == b"\x1f\x8b"
                rows, held = [], 0
                for record in parse_records(gzip.GzipFile(fileobj=stream) if packed else stream):
                    rows.append(row(*record))
                    held += len(record[1])
                    if held > 8_000_000 or len(rows) == 5_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _ROW)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with the request and metadata concurrent to it.

    Requests and metadata whose response is missing are left out.  If a record was written more than
    once, each copy of a response is a row, with one of the copies of the others.
    """
    answer = F.col("type").isin("response", "revisit")
    part = lambda kind, *names: F.first(F.when(F.col("type") == kind, F.struct(*names)), ignorenulls=True).alias(kind)
    response = F.struct("record_id", "type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload")
    together = records.groupBy(F.when(answer, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id")).agg(
        F.collect_list(F.when(answer, response)).alias("responses"), part("request", "record_id", "target_uri"), part("metadata", "record_id", "fields")
    )
    return together.select("capture_id", F.explode("responses").alias("response"), "request", "metadata")


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives, read them back, and return what each page was stored as."""
    path = fresh_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    captures = assemble_captures(read_records(spark, path, payloads=False))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"^<urn:page:(\d+):", 1).try_cast("long").alias("refers_to"),
    )
