"""Readers for one delivery of a feed.

Two kinds of input are supported:

* delivery folders as the feeds are sent: ``<raw_root>/<file_date>/<file or folder>``,
  read as CSV or JSON against the declared schema (never inferred);
* landed tables that already hold every delivery with a ``file_date`` column
  (and ``source_file`` for folder feeds), read as Parquet with the delivery
  filter pushed into the scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.feeds import Feed, feed as feed_by_name

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def validate_delivery_date(file_date: str) -> str:
    """Return ``file_date`` if it is an ISO ``yyyy-MM-dd`` calendar date, else raise."""
    if not isinstance(file_date, str) or not _ISO_DATE.match(file_date):
        raise ValueError(f"delivery date must be yyyy-MM-dd, got {file_date!r}")
    try:
        dt.date.fromisoformat(file_date)
    except ValueError as exc:
        raise ValueError(f"delivery date {file_date!r} is not a calendar date") from exc
    return file_date


def _typed(df: DataFrame, f: Feed, extra: list[str]) -> DataFrame:
    cols = [F.col(fld.name).cast(fld.dataType).alias(fld.name) for fld in f.schema.fields]
    return df.select(*cols, *[F.col(c) for c in extra])


def read_landed(spark: SparkSession, path: str, feed: str | Feed,
                file_date: str | None = None) -> DataFrame:
    """Read a landed feed table (Parquet with ``file_date``), optionally one delivery.

    The delivery filter is a plain column predicate, so it reaches the Parquet
    scan as a pushed filter and skips row groups of other deliveries.
    """
    f = feed if isinstance(feed, Feed) else feed_by_name(feed)
    df = spark.read.parquet(path)
    if file_date is not None:
        df = df.where(F.col("file_date") == F.lit(validate_delivery_date(file_date)))
    extra = ["file_date"] + (["source_file"] if f.has_source_file else [])
    return _typed(df, f, extra)


def read_delivery_files(spark: SparkSession, raw_root: str, feed: str | Feed, file_date: str,
                        file_pattern: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Read one delivery of a feed from its files, against the declared schema.

    CSV binds columns by position (the header line is skipped, not matched).
    Unparseable values become NULL and a broken JSON line becomes an all-NULL
    row (Spark's PERMISSIVE default); ``options`` may override that. For folder
    feeds, ``file_pattern`` is a Hadoop glob on file names (``*`` and ``?``),
    and the file name of every row is kept as ``source_file``.
    """
    f = feed if isinstance(feed, Feed) else feed_by_name(feed)
    validate_delivery_date(file_date)
    path = f"{raw_root.rstrip('/')}/{file_date}/{f.location}"
    if f.has_source_file:
        path = f"{path}/{file_pattern or '*'}"
    reader = spark.read.schema(f.schema).options(**f.options).options(**(options or {}))
    df = reader.csv(path) if f.file_format == "csv" else reader.json(path)
    extra: list[Column] = [F.lit(file_date).alias("file_date")]
    if f.has_source_file:
        extra.append(F.col("_metadata.file_name").alias("source_file"))
    return df.select(*[F.col(c) for c in f.columns], *extra)


def delivery_dates(df: DataFrame) -> list[str]:
    """Distinct delivery dates of a feed, ascending (one value per delivery)."""
    rows = df.select("file_date").where(F.col("file_date").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def latest_delivery(df: DataFrame) -> str | None:
    """The most recent ``file_date`` of a feed (a single aggregated value)."""
    return df.agg(F.max("file_date")).first()[0]
