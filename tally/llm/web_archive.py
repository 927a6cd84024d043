"""Write pages to WARC archives in which repeated payloads are stored once, and read them back.

Pages are described by narrow headers: id, payload digest and length.  Headers
meet by digest; the page with the smallest id keeps its payload as a response
record and the others become revisit records that refer to it.  Only responses
carry payloads into the archives.  Every record is compressed by itself, so readers
can jump to one.  Reading parses the records of each file by
their lengths and joins revisits to their responses by digest, for whole pages
or for their lengths alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir

FILE_BYTES = 16_000_000
_END = "\r\n\r\n"
_EMPTY = gzip.compress(b"", mtime=0)[:-1]
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hex digits at a time are four base32 digits."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """A URN that holds the page's id; random for a page without one."""
    digits = F.lower(F.lpad(F.hex(page_id), 16, "0"))
    held = F.concat(F.substring(digits, 1, 8), F.lit("-"), F.substring(digits, 9, 4), F.lit("-8000-8000-00000000"), F.substring(digits, 13, 4))
    return F.concat(F.lit("<urn:uuid:"), F.coalesce(held, F.uuid()), F.lit(">"))


def _page_of(urn: str) -> int | None:
    digits = urn.removeprefix("<urn:uuid:").removesuffix(">").replace("-", "")
    if digits[12:28] != "8000800000000000":
        return None
    return int.from_bytes(bytes.fromhex(digits[:12] + digits[28:]), "big", signed=True)


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in a new ``folder``, one gzip member a record.

    ``date`` goes into every record.  Payloads shorter than ``min_bytes`` are
    always responses.  A NULL html is an empty payload.  Pages without an id are
    responses; rows that repeat the id and payload of a response are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    described = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload.cast("binary")).alias("digest"),
                             F.octet_length(payload).alias("length"))
    headers = described.where(F.col("length") >= min_bytes).select("page_id", "digest")
    first = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = headers.join(first, "digest").where("page_id != original").select("page_id", "digest", "original").distinct()
    total = pages.agg(F.sum(F.octet_length("html") + F.lit(500))).first()[0] or 0
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "length", F.lit(_END))
    again = F.col("original").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(again, record_id(F.col("original")))), line("WARC-Profile", F.when(again, _PROFILE)),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [gzip.compress(each.as_buffer(), 1, mtime=0) for each in batch.column(0)]
            # The writer ends each line with a zero byte, which is how a member of under 16 MB ends anyway.
            yield pa.RecordBatch.from_arrays([pa.array([each[:-1] if each[-1] == 0 else each + _EMPTY for each in packed], pa.binary())], names=["value"])

    (described.repartition(total // FILE_BYTES + 1, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
     .select(F.concat(record, F.lit(_END)).cast("binary").alias("value")).mapInArrow(pack, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0").text(folder))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields, lower-cased names, and block of each record of an uncompressed archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(row.split(": ", 1) for row in data[at:end].decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, view[start:at]
        at += 4


def _records(spark: SparkSession, folder: str, whole: bool) -> DataFrame:
    """The records as they stand in the archives; if ``whole``, with url and payload."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["url", "payload"] * whole]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                rows = []
                for fields, block in parse_records(gzip.decompress(packed.as_buffer())):
                    digest, length, refers, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None, None, None
                    if fields["warc-type"] == "response":
                        payload = block[bytes(block[:400]).index(b"\r\n\r\n") + 4:]
                        digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                    else:
                        refers = _page_of(fields["warc-refers-to"])
                    page = (fields.get("warc-target-uri"), payload) if whole else ()
                    rows.append((_page_of(fields["warc-record-id"]), length, digest, fields["warc-type"], refers, *page))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), *(pa.string(), pa.binary()) * whole)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds],
                                                 names=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _RECORD + ", url string, payload binary" * whole)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of :func:`list_archive` with url, as it was archived, and payload (the page's bytes).

    Revisits have the payload of the response with their digest, or NULL where it is missing.
    """
    records = _records(spark, folder, whole=True)
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type != 'response'")
    # Only payloads that revisits refer to are joined, one for each digest.
    held = (responses.join(revisits.select("payload_digest").distinct(), "payload_digest", "left_semi").dropDuplicates(["payload_digest"])
            .select("payload_digest", F.col("payload_bytes").alias("length"), F.col("payload").alias("held")))
    again = revisits.drop("payload_bytes", "payload").join(held, "payload_digest", "left").withColumnsRenamed({"length": "payload_bytes", "held": "payload"})
    return responses.unionByName(again)


def list_archive(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Digest and length of responses are taken from the payloads themselves; those
    of revisits come from the response they refer to, and the length is NULL where it is missing.
    """
    ensure_checkpoint_dir(spark)
    records = _records(spark, folder, whole=False).checkpoint()
    lengths = (records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("held")))
    return (records.join(lengths, "payload_digest", "left")
            .select("page_id", F.coalesce("payload_bytes", "held").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
