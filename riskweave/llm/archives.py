"""Web pages written to WARC archives, each distinct payload once.

Pages meet the others with their payload's digest. The page with the largest
key keeps the payload in a response record; the rest become revisit records
that name it. All headers are written afresh. Spark's text writer makes the
archives (gzip streams of whole records), so a lost executor leaves no part
of one behind. Reading goes by each record's Content-Length and joins
revisits to the responses they refer to.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
BYTES_AT_ONCE = 16_000_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    sha1 = F.sha1(payload)
    letters = []
    for start in range(1, 41, 5):  # five hexadecimal digits are four letters
        bits = F.conv(F.substring(sha1, start, 5), 16, 10).cast("int")
        letters += [
            F.substring(F.lit(BASE32), F.shiftright(bits, n).bitwiseAND(31) + 1, F.lit(1)) for n in (15, 10, 5, 0)
        ]
    return F.concat(*letters)


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(F.url_encode(key.cast("string")), F.lit("")), F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> None:
    """Writes one record per row of ``pages`` to gzipped WARC files in ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the row with the
    largest key is the response (each of them, if several rows have it) and
    the others revisit it. A null payload is empty. A null key is stored as
    none and is a response only if no equal payload has a key. Other columns
    are not read.
    """
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(payload, F.lit("")).alias("body")
    ).withColumns({"digest": payload_digest(F.col("body")), "bytes": F.octet_length("body")})
    kept = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("key").alias("original"))
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("key"))
    # A line break in an address would end its header.
    address = F.coalesce(F.regexp_replace("url", r"[\p{Cntrl}\s]", "%20"), F.lit("urn:unknown"))
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("body")))
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("key"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    refers = F.when(
        revisit,
        F.concat(
            F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), _record_id(F.col("original")), F.lit("\r\n")
        ),
    ).otherwise("")
    # The writer ends each row with a line break, the second of the two that end a record.
    record = F.concat(F.lit("WARC/1.1\r\n"), *lines, refers, F.lit("\r\n"), block, F.lit("\r\n"))
    rows.join(kept, "digest", "left").select(record.alias("value")).write.options(
        lineSep="\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """(record id, type, address, digest, refers to, payload) of each record of a gzipped archive."""

    def named(value: str | None) -> str | None:
        return unquote_plus(value.removeprefix("<urn:record:").removesuffix(">")) or None if value else None

    with gzip.open(io.BytesIO(data)) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            head = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            block = archive.read(int(head["content-length"]))
            kind = head["warc-type"]
            payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
            yield (
                named(head["warc-record-id"]), kind, head["warc-target-uri"],
                head["warc-payload-digest"].removeprefix("sha1:"), named(head.get("warc-refers-to")), payload,
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, url, payload_digest, refers_to, payload) of every record; a revisit has no payload."""
    names = ["record_id", "record_type", "url", "payload_digest", "refers_to", "payload"]
    kinds = [pa.string()] * 5 + [pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(records: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)

        for batch in batches:
            for content in batch.column("content"):
                waiting, held = [], 0
                for record in parse_archive(content.as_py()):
                    waiting.append(record)
                    held += len(record[5] or b"") + 200
                    if held >= BYTES_AT_ONCE:
                        yield batch_of(waiting)
                        waiting, held = [], 0
                if waiting:
                    yield batch_of(waiting)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(
        parse, "record_id string, record_type string, url string, payload_digest string, refers_to string, payload binary"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, record_type, refers_to, payload_bytes, payload_digest): both taken from the payload itself.

    A revisit gets them from the response it refers to; payloads are not moved.
    """
    heads = records.select(
        "record_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    responses = heads.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest")
    )
    revisits = heads.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    return responses.unionByName(revisits.join(originals, "refers_to", "left"))
