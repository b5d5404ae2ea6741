"""Delivery loads: conform one delivery of a feed into the processed layer.

Dimensions are replaced in full (races one folder per season); facts replace
only the races the delivery brings (one folder per ``race_id``), so a race
sent again later overwrites its earlier rows and every other race keeps its
rows. Loads are idempotent: running a delivery twice gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.conform import conform
from pitwall.plans.tables import FeedTables
from pitwall.sources.feeds import FEED_ORDER, feed as feed_by_name
from pitwall.sources.readers import read_delivery_files, validate_delivery_date
from pitwall.warehouse import Warehouse, overwrite_table, replace_deliveries


class DeliverySource(Protocol):
    """Where deliveries come from."""

    def read(self, feed: str, file_date: str) -> DataFrame: ...


class LandedSource:
    """Deliveries held in landed feed tables (all deliveries, with ``file_date``)."""

    def __init__(self, feeds: FeedTables):
        self.feeds = feeds

    def read(self, feed: str, file_date: str) -> DataFrame:
        return self.feeds.raw(feed, file_date)


class FileSource:
    """Deliveries as sent: ``<raw_root>/<file_date>/<feed file or folder>``."""

    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark = spark
        self.raw_root = raw_root

    def read(self, feed: str, file_date: str) -> DataFrame:
        return read_delivery_files(self.spark, self.raw_root, feed, file_date)


def has_rows(df: DataFrame) -> bool:
    """Whether a delivery holds any row (reads at most one)."""
    return len(df.limit(1).collect()) > 0


def load_feed(wh: Warehouse, feed: str, rows: DataFrame, file_date: str, data_source: str,
              loaded_at: dt.datetime | None = None) -> int:
    """Write one delivery's feed rows to the processed layer; returns the rows now stored for it."""
    spec = feed_by_name(feed)
    processed = conform(feed, rows, data_source=data_source, file_date=file_date,
                        loaded_at=loaded_at)
    table = wh.table("processed", feed)
    if spec.kind == "dimension":
        overwrite_table(processed, table, partition_by=spec.partition_column)
        return wh.read("processed", feed).count()
    replace_deliveries(processed, table, [file_date])
    return wh.read_delivery("processed", feed, file_date).count()


def ingest_feed(wh: Warehouse, source: DeliverySource, feed: str, file_date: str,
                data_source: str, loaded_at: dt.datetime | None = None) -> int:
    """Load one feed of one delivery. Fails, writing nothing, if the delivery has no such rows."""
    validate_delivery_date(file_date)
    rows = source.read(feed, file_date)
    if not has_rows(rows):
        raise ValueError(f"delivery {file_date} has no {feed} rows")
    return load_feed(wh, feed, rows, file_date, data_source, loaded_at)


def ingest_batch(wh: Warehouse, source: DeliverySource, file_date: str, data_source: str,
                 start_at: str | None = None, loaded_at: dt.datetime | None = None
                 ) -> list[tuple[str, int]]:
    """Load the eight feeds of one delivery in order; stop at the first failure.

    A feed with no rows in the delivery loads nothing and reports 0. The
    delivery must hold rows in at least one feed. ``start_at`` resumes a failed
    batch from that feed, skipping the feeds already loaded.
    """
    validate_delivery_date(file_date)
    order = list(FEED_ORDER)
    if start_at is not None:
        if start_at not in order:
            raise ValueError(f"unknown feed {start_at!r}")
        order = order[order.index(start_at):]
    frames = {name: source.read(name, file_date) for name in order}
    present = {name: has_rows(df) for name, df in frames.items()}
    if start_at is None and not any(present.values()):
        raise ValueError(f"delivery {file_date} holds no feed rows")
    report = []
    for name in order:
        loaded = 0
        if present[name]:
            loaded = load_feed(wh, name, frames[name], file_date, data_source, loaded_at)
        report.append((name, loaded))
    return report


def report_frame(spark: SparkSession, report: Iterable[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(report), "feed string, rows_loaded bigint")
