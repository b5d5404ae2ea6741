"""Upkeep of stored tables: compaction, withdrawn deliveries and deliveries that come late.

After a delivery is withdrawn, or one that was missed is processed, every table holds what
processing the remaining deliveries in order would have given. Only races that the
delivery brought, or whose dimension copies came from it, are worked out again. Each step
can be run again after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_copy, latest_per_key
from pitwall.operators.joins import semi_join_null_safe
from pitwall.plans import marts, refresh
from pitwall.plans.ingest import has_rows, load_feed
from pitwall.plans.tables import FeedTables
from pitwall.sources.feeds import FEED_ORDER, FEEDS
from pitwall.sources.readers import validate_delivery_date
from pitwall.warehouse import ALL_TABLES, Warehouse, drop_partition, overwrite_table, replace_partitions


def compact_tables(wh: Warehouse) -> DataFrame:
    """Compact all tables; returns the rows that readers see and the rows in all files of each."""
    rows = []
    for layer, name in ALL_TABLES:
        wh.compact(layer, name)
        rows.append((name, wh.count(layer, name), wh.stored_rows(layer, name)))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, stored_rows bigint")


def _feeds_of(feeds: FeedTables, file_date: str) -> list[str]:
    validate_delivery_date(file_date)
    found = [name for name in FEED_ORDER if has_rows(feeds.raw(name, file_date))]
    if not found:
        raise ValueError(f"delivery {file_date} holds no feed rows")
    return found


def _races_of(feeds: FeedTables, feed: str, deliveries: list[str]) -> DataFrame:
    """Ids of the races that ``deliveries`` brought.

    They are broadcast: a race is one id here and up to a thousand rows in the history that
    meets it, which so need no shuffle.
    """
    brought = feeds.raw(feed).where(F.col("file_date").isin(deliveries))
    return F.broadcast(brought.select(F.col("raceId").alias("race_id")).distinct())


def _restate_presentation(wh: Warehouse, feeds: FeedTables, after: FeedTables, file_date: str, created_at: dt.datetime | None) -> None:
    """Bring the presentation tables in line with ``after``, which differs from ``feeds`` by one delivery at most."""
    dates = feeds.copy_dates("results")
    touched = {file_date} & set(dates)
    for dimension in ("races", "circuits", "drivers", "constructors"):
        # Until the next copy arrived, later deliveries were joined to this one's.
        following = min((date for date in feeds.copy_dates(dimension) if date > file_date), default=None)
        touched |= {date for date in dates if date > file_date and (following is None or date < following)}
    if touched:
        races = _races_of(feeds, "results", sorted(touched))
        rows = marts.current_race_results(after, created_at=created_at, races=races)
        if wh.exists("presentation", "race_results"):
            wh.restate("presentation", "race_results", races, rows, sorted(touched))
        else:
            refresh.store_race_results(wh, rows)
    _rebuild_driver_standings(wh)
    refresh.refresh_constructor_standings(wh)
    refresh.refresh_scored_results(wh)


def _rebuild_driver_standings(wh: Warehouse) -> None:
    """All seasons anew; those without any race left are dropped."""
    table = wh.table("presentation", "driver_standings")
    seasons = lambda: {row.race_year for row in wh.read("presentation", "driver_standings").select("race_year").distinct().collect()}
    before = seasons() if wh.exists("presentation", "driver_standings") else set()
    current = wh.read("presentation", "race_results")
    replace_partitions(marts.driver_standings(current), table, "race_year")
    for season in before - {row.race_year for row in current.select("race_year").distinct().collect()}:
        drop_partition(wh.spark, table, "race_year", season)


def withdraw_delivery(wh: Warehouse, feeds: FeedTables, file_date: str, data_source: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Leave every table as if ``file_date`` had never arrived; returns the race results then.

    ``feeds`` holds every delivery processed so far, the withdrawn one too. Fails before
    any write if that one has no rows.
    """
    remaining = feeds.without(file_date)
    for name in _feeds_of(feeds, file_date):
        history = remaining.conformed(name, data_source=data_source)
        if loaded_at is not None:
            history = history.withColumn("ingestion_date", F.lit(loaded_at).cast("timestamp"))
        if FEEDS[name].kind == "dimension":
            if wh.read("processed", name).agg(F.max("file_date")).first()[0] in (file_date, None):
                overwrite_table(latest_copy(history), wh.table("processed", name), partition_by=FEEDS[name].partition_column)
        else:
            races = _races_of(feeds, name, [file_date])
            rows = latest_per_key(semi_join_null_safe(history, races, ["race_id"]), ["race_id"])
            wh.restate("processed", name, races, rows, [file_date], as_delivered=True)
    _restate_presentation(wh, feeds, remaining, file_date, loaded_at)
    return wh.read("presentation", "race_results")


def process_missed_delivery(wh: Warehouse, feeds: FeedTables, file_date: str, data_source: str,
                            loaded_at: dt.datetime | None = None) -> DataFrame:
    """Process a delivery after newer ones, as if all had come in order; returns the race results then.

    Newer deliveries keep their races, and newer dimension copies stay. ``feeds`` holds
    every delivery processed so far and the missed one. Fails before any write if that one
    has no rows.
    """
    for name in _feeds_of(feeds, file_date):
        newest = wh.read("processed", name).agg(F.max("file_date")).first()[0] if wh.exists("processed", name) else None
        if FEEDS[name].kind == "fact" or newest is None or newest <= file_date:
            load_feed(wh, name, feeds.raw(name, file_date), file_date, data_source, loaded_at)
    _restate_presentation(wh, feeds, feeds, file_date, loaded_at)
    return wh.read("presentation", "race_results")
