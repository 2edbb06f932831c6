"""WARC archives whose repeated payloads are stored once and revisited.

Headers are grouped by payload digest, the record with the smallest id becomes
the response, and the others become revisit records that refer to it. A record
ends in two line breaks, so Spark's text writer produces valid archives with that
as its separator; they are read back by their length headers.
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

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2000
END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    groups = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*(F.substring(F.lit(BASE32), F.shiftright(g, 15 - 5 * j).bitwiseAND(31) + 1, F.lit(1))
                      for g in groups for j in range(4)))


def resolve_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` (id, url, payload) with ``digest`` and ``refers_to``, the id of the response a revisit repeats.

    Of records with equal payloads the one with the smallest id has a null
    ``refers_to``; so has every payload below ``least_bytes``. A null payload counts
    as empty. Only digests held more than once are joined back. ``payload_bytes`` is
    the payload's length.
    """
    digested = (records.withColumn("payload", F.coalesce("payload", F.lit("")))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                .withColumn("digest", base32_sha1(F.col("payload"))))
    repeated = (digested.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.min("id").alias("refers_to"), F.count("*").alias("held")).where("held > 1").drop("held"))
    return (digested.join(repeated, "digest", "left")
            .withColumn("refers_to", F.when(F.col("refers_to") != F.col("id"), F.col("refers_to"))))


def _name(of: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(of.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(resolved: DataFrame, path: str, date: str) -> None:
    """Write records of :func:`resolve_revisits` as gzipped WARC files in a new folder.

    A revisit keeps the HTTP headers and leaves out the payload. Line breaks in a url
    are dropped; a null url has no header.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.coalesce(F.col("payload_bytes").cast("string"), F.lit("0")), F.lit(END + END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = lambda name, value: F.concat(F.lit(f"{END}{name}: "), value)
    head = F.concat(
        F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _name(F.col("id"))), header("WARC-Date", F.lit(date)),
        F.coalesce(header("WARC-Target-URI", F.translate("url", "\r\n", "")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(header("WARC-Refers-To", _name(F.col("refers_to"))),
                                 header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")))
    sized = resolved.select(head.alias("head"), block.alias("block"))
    (sized.select(F.concat("head", header("Content-Length", F.octet_length("block").cast("string")), F.lit(END + END), "block"))
     .write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record of an open archive."""
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while line := archive.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


_READ = ("id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
         "payload string")


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """(id, url, record_type, refers_to, payload_digest, payload_bytes, payload) of the records of a folder.

    A response's digest and length are taken from its payload, and the digest must
    equal that in its header; those of a revisit describe the payload it stands for.
    ``payloads=False`` leaves the last column null. One file is held in memory at a time.
    Archives of other writers may hold records of other types, such as ``warcinfo`` or
    ``request``, which are passed over, and names that are not numbers, whose ``id`` is null.
    """
    def number(name: str | None) -> int | None:
        found = (name or "").removeprefix("<urn:record:").rstrip(">")
        return int(found) if found.lstrip("-").isdigit() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.string())])
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, block in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                    if headers["warc-type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = headers.get("warc-payload-digest", "")
                    digest = stated.removeprefix("sha1:") or None
                    size = len(payload)
                    if headers["warc-type"] == "revisit":
                        size = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n")
                                     if x.lower().startswith(b"content-length:")), None)
                    else:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if stated.startswith("sha1:") and stated[5:].upper() != digest:
                            raise ValueError(f"damaged payload in {headers['warc-record-id']}")
                    rows.append((number(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
                                 number(headers.get("warc-refers-to")), digest, size, payload.decode() if payloads else None))
                    held += len(payload) if payloads else 0
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _READ)


def deduplicate_archive(spark: SparkSession, source: str, target: str, date: str, least_bytes: int = 0) -> None:
    """Rewrite the responses of an archive folder with repeated payloads as revisits, under fresh headers.

    Revisit records already in the source are joined to their responses first, so
    that they may end up referring to an earlier one. Those whose response lies outside
    the folder stay revisits, with their old digest, length and reference.
    """
    records = read_archive(spark, source)
    stored = records.where("record_type = 'response'").select("id", "url", "payload")
    revisits = (records.where("record_type = 'revisit'").drop("payload", "record_type")
                .join(stored.select(F.col("id").alias("refers_to"), "payload"), "refers_to", "left"))
    resolved = resolve_revisits(stored.unionByName(
        revisits.where("payload is not null").select("id", "url", "payload")), least_bytes)
    outside = revisits.where("payload is null").withColumnRenamed("payload_digest", "digest")
    write_archive(resolved.unionByName(outside), target, date)
