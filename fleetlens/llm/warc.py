"""Web archives whose repeated payloads are stored once, as WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import join_side, stored
from fleetlens.workspace import run_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = "\r\n\r\n"
#: Records in one archive file at most; a task reads whole files.
FILE_RECORDS = 2000
BASE32_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a string in base 32 without padding, five hex digits making four."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), BASE32_DIGITS, BASE32)


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``digest``, ``payload`` and ``refers_to``: the page that holds an equal payload, null if this one does.

    Of equal payloads that of the largest ``page_id`` is the response. Only
    headers (id, digest, length) are shuffled; the payloads stay where they
    are as long as the repeated digests are few enough to broadcast.
    """
    payload = F.coalesce("html", F.lit(""))
    heads = pages.select("page_id", sha1_base32(payload).alias("_digest"), F.octet_length(payload).alias("_bytes"))
    repeated = heads.groupBy("_digest", "_bytes").agg(F.max("page_id").alias("_first"), F.count("*").alias("n"))
    repeated = join_side(stored(repeated.where("n > 1").drop("n"), "repeated_payloads"))
    rows = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload).alias("digest"))
    same = (F.col("digest") == F.col("_digest")) & (F.octet_length("payload") == F.col("_bytes"))
    other = F.when(F.col("_first").eqNullSafe(F.col("page_id")), None).otherwise(F.col("_first"))
    return rows.join(repeated, same, "left").select("page_id", "url", "payload", "digest", other.alias("refers_to"))


def write_archives(resolved: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row as gzip-compressed WARC files; a revisit names its response and has no payload.

    The text writer's line separator is the blank line pair that ends a WARC record.
    """
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20")
    record = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), one_line),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    text = F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)
    writer = resolved.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def records(data: bytes):
    """Headers (names in lower case) and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at)
        lines = data[at:start].decode("utf-8").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start += 4
        end = start + int(headers["content-length"])
        yield headers, data[start:end]
        at = end + 4


def unzipped(data: bytes) -> bytes:
    """All members of a gzip file; other data as it is."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) or data


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``digest``, ``payload_bytes``, ``html``.

    Digest and length are taken from the payload itself where the record has
    one; a revisit has the digest its header states and neither length nor html.
    """

    def parsed(batches):
        for rows in batches:
            for content in rows["content"]:
                out = []
                for headers, block in records(unzipped(content)):
                    own = headers["warc-type"] == "response"
                    payload = block.partition(b"\r\n\r\n")[2] if own else None
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if own else None
                    out.append((
                        headers["warc-record-id"], headers["warc-type"], headers["warc-target-uri"],
                        headers.get("warc-refers-to"), digest or headers["warc-payload-digest"].removeprefix("sha1:"),
                        len(payload) if own else None, payload.decode("utf-8") if own else None,
                    ))
                frame = pd.DataFrame(out, columns=names)
                yield frame.astype({"payload_bytes": "Int64"})

    names = ["record_id", "record_type", "uri", "refers_to", "digest", "payload_bytes", "html"]
    schema = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parsed, schema)


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back and return one row per record.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` (both of the full
    payload), ``record_type`` and ``refers_to`` (the page whose response a
    revisit repeats). Null html is an empty payload; rows that repeat a
    page are records of their own; a page without an id is a response only
    where no equal payload has one.
    """
    spark = pages.sparkSession
    path = run_dir(spark, "archives")
    write_archives(resolve_revisits(pages), path)
    found = stored(read_archives(spark, path).drop("html", "uri"), "archive_records")
    lengths = found.where("record_type = 'response'").groupBy("record_id", "digest").agg(F.max("payload_bytes").alias("full"))
    number = lambda urn: F.nullif(F.regexp_extract(urn, "<urn:page:(.*)>", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    joined = found.join(lengths.withColumnRenamed("record_id", "refers_to"), ["refers_to", "digest"], "left")
    return joined.select(
        number("record_id").alias("page_id"),
        F.coalesce("payload_bytes", "full").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
