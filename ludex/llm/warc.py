"""A content-addressed web archive.

``write_archive`` stores every distinct payload once, under its SHA-256, and
the exact WARC and HTTP headers of every record in a second table.
``read_archive`` joins the two back into whole records and checks each payload
against its address.  Of the records that share a payload of at least
``min_bytes``, the one with the largest page id is the response; the others
are revisits that refer to it.

A null body is an empty payload.  Null ids and URLs are written as empty
values and read back as null.  Rows that repeat a response's id and payload
are responses too.  An empty table makes an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_of_hex(digest: Column) -> Column:
    """Base32 of a hexadecimal digest whose length is a multiple of five."""
    def letters(part: Column) -> Column:
        bits = F.conv(part, 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)])
    # The digest is split outside the function, which would work it out anew for every part.
    return F.array_join(F.transform(F.regexp_extract_all(digest, F.lit("[0-9a-f]{5}"), F.lit(0)), letters), "")


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) below ``path`` as ``payloads`` and ``records``."""
    body = F.coalesce(pages.html, F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("address"))
    pages.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")
    records = pages.select("page_id", "url", "address", F.octet_length("payload").cast("long").alias("bytes"),
                           base32_of_hex(F.sha1("payload")).alias("digest"))
    latest = records.groupBy("address").agg(F.max("page_id").alias("response_id"))
    records = records.join(latest, "address")
    revisit = (F.col("bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id"))

    def line(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record_id(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id("response_id")), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", length.cast("string")), F.lit("\r\n"))
    records.select("address", header.alias("warc_header"), http.alias("http_header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its headers and full payload.

    ``record`` is the record as a WARC file holds it; a revisit's has no
    payload of its own.  A payload that does not match its address fails the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    payloads = payloads.withColumn("payload", _verified())
    end = F.lit("\r\n\r\n").cast("binary")
    joined = spark.read.parquet(f"{path}/records").join(payloads, "address")
    own = F.when(F.col("warc_header").contains("\r\nWARC-Type: revisit\r\n"), F.lit("").cast("binary")).otherwise(F.col("payload"))
    return joined.withColumn("record", F.concat(F.col("warc_header").cast("binary"), F.col("http_header").cast("binary"), own, end))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, from the headers, with size and digest taken anew from the stored payload.

    Each distinct payload is read and checked once, and only its figures are joined to the records.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload", _verified()).select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_of_hex(F.sha1("payload")).alias("payload_digest"))

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("warc_header", rf"\r\n{pattern}\r\n", 1), F.lit(""))
    return spark.read.parquet(f"{path}/records").join(payloads, "address").select(
        field("WARC-Record-ID: <urn:page:([^>]*)>").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        field("WARC-Type: (.*)").alias("record_type"), field("WARC-Refers-To: <urn:page:([^>]*)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI: (.*)").alias("url"))


def _verified() -> Column:
    return F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary"))
