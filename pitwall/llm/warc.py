"""Content-addressed web archive: payloads once by digest, exact record headers apart.

An archive folder holds two tables. ``payloads`` keeps each distinct payload under its
SHA-256. ``records`` keeps, for every captured page, the exact WARC and HTTP header bytes
and the payload's digest. Original records come back by joining the two, and each
payload is verified against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads shorter than this are archived as responses of their own.
REVISIT_BYTES = 1000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new folder ``path``.

    One record per row, repeated rows included; null html is an empty payload. Of equal
    payloads of at least ``REVISIT_BYTES`` the largest ``page_id`` is the response and
    the others are revisits of it (rows that repeat that id are responses too). Rows
    without a ``page_id`` refer to the response if their payload has one. ``captured`` is
    the date written to the headers.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    captures.groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.first("payload").alias("payload"),
        F.first(F.octet_length("payload")).alias("payload_bytes"), F.first(F.sha1("payload")).alias("payload_sha1"),
    ).write.parquet(f"{path}/payloads")
    known = spark.read.parquet(f"{path}/payloads").drop("payload")

    revisit = (F.col("payload_bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("none")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_sha1"))),
        F.when(revisit, line("WARC-Refers-To", urn("response_id"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.when(revisit, 0).otherwise(F.col("payload_bytes")) + len(_HTTP)).cast("string")),
        F.lit(""), F.lit(_HTTP),
    )
    captures.select("page_id", "url", "digest").join(known, "digest").select(
        "page_id", "digest", head.alias("head")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ``page_id``, ``head``, ``record`` and the full ``payload``.

    ``record`` is the original WARC record byte for byte; a revisit's has no payload of
    its own, but ``payload`` is resolved for it too. A payload that no longer matches its
    digest stops the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.col("digest").alias("key"),
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))
    block = F.when(F.col("head").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return spark.read.parquet(f"{path}/records").join(payloads, F.col("digest") == F.col("key")).select(
        "page_id", "head", F.concat(F.col("head").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"), "payload")


def header_field(name: str) -> Column:
    """The value of one WARC header of ``head``, null if the record lacks it."""
    value = F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)
