"""Web archives: write pages as WARC records and assemble captures from them.

A capture is a transaction of three records: the request, the response (or a
revisit, where another capture holds the same payload) and metadata. Request and
metadata name the response in WARC-Concurrent-To; readers join them on it.

Archives are gzip files written by Spark's own writer, so they can lie wherever
Spark writes. Each file holds a bounded number of captures, and one task reads
one file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlake.config import run_folder
from fleetlake.llm.joins import small_side
from fleetlake.llm.text_arrays import limit_batches

#: Captures in one archive file at most, and bytes of a payload from which a capture has a file of its own.
#: A file is read as one value, which holds 2 GB at most.
CAPTURES_PER_FILE, LARGE_PAYLOAD = 4000, 256 << 10
CRLF = "\r\n"


@F.arrow_udf(StringType())
def _base32(digests: pa.Array) -> pa.Array:
    return pa.array([None if d is None else base64.b32encode(d).decode() for d in digests.to_pylist()], pa.string())


def _record_id(*parts: Column) -> Column:
    """A UUID made from the parts, so that a repeated task writes the same one."""
    name = F.md5(F.concat_ws("/", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: str | Column, headers: dict[str, Column], block: Column) -> Column:
    """One record as text; headers with null values are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block, F.lit(CRLF))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write three records per page to gzip archives in the new ``folder``.

    Of pages with equal payloads, the one with the largest identifier stores it
    and the others revisit it. A null payload is empty, a null URL has no target.
    Rows without an identifier always store their payload. Rows that repeat an
    identifier are written again under the same record identifiers.
    """
    limit_batches(pages.sparkSession)
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"),
        F.regexp_replace(url_col, r"\s+", "%20").alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1(F.col("payload").cast("binary"))))
    shared = rows.groupBy("digest").agg(F.max("id").cast("string").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared.write.parquet(f"{folder}-shared")
    rows = rows.join(small_side(pages.sparkSession.read.parquet(f"{folder}-shared")), "digest", "left")
    revisit = F.coalesce(F.col("page") != F.col("first"), F.lit(False))
    name = F.coalesce("page", F.concat_ws("/", F.lit("none"), "url", F.hex("digest")))
    own, date = _record_id(name), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    linked = {"WARC-Target-URI": F.col("url"), "WARC-Date": date, "WARC-Concurrent-To": own}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(CRLF * 2),
    )
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        {
            "WARC-Record-ID": own, "WARC-Target-URI": F.col("url"), "WARC-Date": date,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("digest"))),
            "WARC-Refers-To": F.when(revisit, _record_id(F.col("first"))),
            "WARC-Profile": F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))),
    )
    target = F.coalesce(F.regexp_extract("url", "://[^/?#]*([^#]*)", 1), F.lit(""))
    request = _record(
        "request",
        {"WARC-Record-ID": _record_id(name, F.lit("request")), **linked, "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{CRLF * 2}")),
    )
    fields = [F.concat(F.lit(f"{k}: "), v, F.lit(CRLF)) for k, v in {"page": F.col("page"), "same-payload-as": F.when(revisit, F.col("first"))}.items()]
    metadata = _record(
        "metadata",
        {"WARC-Record-ID": _record_id(name, F.lit("metadata")), **linked, "Content-Type": F.lit("application/warc-fields")},
        F.concat_ws("", *fields),
    )
    # The writer ends each row with the second of the two line ends that close a record.
    large = F.octet_length("payload") >= LARGE_PAYLOAD
    for part, captures_per_file in ((~large, CAPTURES_PER_FILE), (large, 1)):
        text = rows.where(part).select(F.concat(request, F.lit(CRLF), response, F.lit(CRLF), metadata).alias("value"))
        text.write.mode("append").option("lineSep", CRLF).option("compression", "gzip").option("maxRecordsPerFile", captures_per_file).text(folder)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed archive, by their stated lengths."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        row = {k: head.get(f"warc-{k.replace('_', '-')}") for k in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "date")}
        digest = head.get("warc-payload-digest", "").rpartition(":")[2] or None
        if head.get("content-type", "").startswith("application/http"):
            http = io.BytesIO(block)
            http.readline()
            stated = _headers(http)
            payload = http.read()
            if row["type"] == "revisit":
                row |= {"payload_bytes": int(stated.get("content-length", 0)), "payload_digest": digest}
            else:
                row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
        else:
            row |= {"payload": block, "payload_bytes": len(block)}
        yield row


_RECORD = pa.schema(
    [(k, pa.string()) for k in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "date", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            held, size = [], 0
            raw = io.BytesIO(content.as_py())
            packed = raw.getvalue()[:2] == b"\x1f\x8b"
            for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if packed else raw):
                held.append(record)
                size += len(record.get("payload") or b"")
                if size >= 8 << 20 or len(held) >= 5000:
                    yield pa.RecordBatch.from_pylist(held, _RECORD)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, _RECORD)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, gzip or plain. Digests of stored payloads are computed anew."""
    limit_batches(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc,txt}").load(folder).select("content")
    schema = ", ".join(f"{f.name} {({'int64': 'long'}).get(str(f.type), str(f.type))}" for f in _RECORD)
    return files.mapInArrow(_read, schema)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata``.

    Records with equal identifiers are one record. A response without request or
    metadata has null there; a request without its response belongs to no capture.
    """
    response = records.where("type in ('response', 'revisit')").dropDuplicates(["record_id"])
    out = response.select("record_id", F.struct(*response.columns).alias("response"))
    for kind in ("request", "metadata"):
        other = records.where(F.col("type") == kind).dropDuplicates(["concurrent_to"])
        out = out.join(other.select(F.col("concurrent_to").alias("record_id"), F.struct(*other.columns).alias(kind)), "record_id", "left")
    return out.drop("record_id")


def archived_field(metadata: Column, name: str) -> Column:
    """A field of a metadata record's block; null if absent."""
    text = F.regexp_extract(metadata["payload"].cast("string"), rf"(?m)^{name}: (.*?)\r?$", 1)
    return F.when(text != "", text)


def archive_folder(spark: SparkSession) -> str:
    return run_folder(spark, "warc")
