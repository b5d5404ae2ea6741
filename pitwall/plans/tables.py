"""Access to a data set's landed feeds: one table per feed holding every delivery."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.conform import conform
from pitwall.sources.readers import read_landed


class FeedTables:
    """The eight landed feeds under ``root`` (``<root>/<feed>.parquet``).

    ``raw`` gives feed rows with their delivery columns; ``conformed`` gives the
    same rows in processed-layer shape. ``up_to`` limits either to deliveries
    on or before a date, which is the state after processing them in order.
    """

    def __init__(self, spark: SparkSession, root: str, without: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.left_out = without

    def without(self, file_date: str) -> FeedTables:
        """The same feeds as if one delivery had never arrived."""
        return FeedTables(self.spark, self.root, without=file_date)

    def path(self, feed: str) -> str:
        return f"{self.root}/{feed}.parquet"

    def raw(self, feed: str, file_date: str | None = None, up_to: str | None = None) -> DataFrame:
        df = read_landed(self.spark, self.path(feed), feed, file_date)
        if up_to is not None:
            df = df.where(F.col("file_date") <= F.lit(up_to))
        if self.left_out is not None:
            df = df.where(F.col("file_date") != F.lit(self.left_out))
        return df

    def conformed(self, feed: str, file_date: str | None = None, up_to: str | None = None,
                  data_source: str | None = None) -> DataFrame:
        return conform(feed, self.raw(feed, file_date, up_to), data_source=data_source)

    def deliveries(self, up_to: str | None = None) -> list[str]:
        """Every delivery date found in any feed, ascending (one value per delivery)."""
        from pitwall.sources.feeds import FEED_ORDER
        dates = None
        for name in FEED_ORDER:
            part = self.raw(name, up_to=up_to).select("file_date")
            dates = part if dates is None else dates.unionByName(part)
        rows = dates.where(F.col("file_date").isNotNull()).distinct().collect()
        return sorted(r[0] for r in rows)

    def copy_dates(self, feed: str) -> list[str]:
        """Delivery dates of one feed, ascending (one value per delivery)."""
        rows = self.raw(feed).select("file_date").where(F.col("file_date").isNotNull()).distinct().collect()
        return sorted(row.file_date for row in rows)

    def copies_in_force(self, fact: str, dimensions: Sequence[str]) -> dict[str, dict[str, str]]:
        """For each dimension, which copy was the latest when each delivery of ``fact`` came in."""
        parts = [self.raw(name).select(F.lit(name).alias("feed"), "file_date") for name in (fact, *dimensions)]
        found = reduce(DataFrame.unionByName, parts).where(F.col("file_date").isNotNull()).distinct().collect()  # one row per feed and delivery
        dates = {name: sorted(row.file_date for row in found if row.feed == name) for name in (fact, *dimensions)}
        return {name: {date: dates[name][at - 1] for date in dates[fact] if (at := bisect_right(dates[name], date))} for name in dimensions}

    def latest(self, feed: str) -> str | None:
        """Newest delivery date of one feed."""
        return self.raw(feed).agg(F.max("file_date")).first()[0]
