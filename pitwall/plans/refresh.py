"""Presentation refresh after a delivery, the end-to-end delivery run, and backfills.

``refresh_presentation`` applies one loaded delivery to the four presentation
tables: race results replace the delivery's races, driver standings are
recomputed only for the seasons the delivery touches, constructor standings
and the scored top-ten table are rebuilt in full. ``process_delivery`` loads a
delivery and then refreshes; it validates the date before writing anything
and refreshes nothing if a load fails, so rerunning it after a stop is safe.

``backfill`` brings an empty warehouse to the state of having processed every
delivery up to a date, in one distributed pass per table instead of replaying
each delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_copy
from pitwall.operators.joins import race_results_join
from pitwall.plans import marts
from pitwall.plans.ingest import DeliverySource, ingest_batch
from pitwall.plans.tables import FeedTables
from pitwall.sources.feeds import FEED_ORDER, FEEDS
from pitwall.sources.readers import validate_delivery_date
from pitwall.warehouse import (
    ALL_TABLES, FILE_ORDER, PRESENTATION_TABLES, Warehouse, drop_partition, overwrite_table, recreate_table, replace_deliveries,
    replace_partitions, table_counts,
)


def refresh_race_results(wh: Warehouse, file_date: str,
                         created_at: dt.datetime | None = None) -> None:
    """Join the delivery's processed results to the current dimensions; replace those races."""
    results = wh.read_delivery("processed", "results", file_date)
    rows = race_results_join(
        results, wh.read("processed", "races"), wh.read("processed", "circuits"),
        wh.read("processed", "drivers"), wh.read("processed", "constructors"),
        created_at=created_at)
    if wh.exists("presentation", "race_results") and wh.read_delivery("presentation", "race_results", file_date).head(1):
        # Of an earlier refresh nothing must stay, even if no row joins any more.
        drop_partition(wh.spark, wh.table("presentation", "race_results"), "file_date", file_date)
    store_race_results(wh, rows)


def store_race_results(wh: Warehouse, rows: DataFrame) -> None:
    """Store the delivery's race results; they supersede earlier rows of the same races."""
    replace_partitions(rows, wh.table("presentation", "race_results"), "file_date", FILE_ORDER["race_results"])


def touched_seasons(wh: Warehouse, file_date: str) -> DataFrame:
    """Seasons of the race results rows made from one delivery."""
    return wh.read_delivery("presentation", "race_results", file_date).select("race_year").distinct()


def results_of_touched_seasons(wh: Warehouse, file_date: str) -> DataFrame:
    """Current race results of the seasons that one delivery touched.

    The seasons are a filter of the scan, and the stored files are sorted by season, so
    other seasons' results are skipped.
    """
    seasons = [row.race_year for row in touched_seasons(wh, file_date).collect()]  # at most one row per season
    touched = F.col("race_year").isin([season for season in seasons if season is not None])
    return wh.read("presentation", "race_results").where(touched | F.col("race_year").isNull() if None in seasons else touched)


def refresh_driver_standings(wh: Warehouse, file_date: str) -> None:
    """Recompute driver standings for the touched seasons only; other seasons keep their rows."""
    replace_partitions(marts.driver_standings(results_of_touched_seasons(wh, file_date)),
                       wh.table("presentation", "driver_standings"), "race_year")


def refresh_constructor_standings(wh: Warehouse) -> None:
    """Rebuild constructor standings in full over the current race results."""
    overwrite_table(marts.constructor_standings(wh.read("presentation", "race_results")),
                    wh.table("presentation", "constructor_standings"))


def refresh_scored_results(wh: Warehouse) -> None:
    """Drop and re-create the scored top-ten table from the processed layer."""
    scored = marts.scored_results(
        wh.read("processed", "results"), wh.read("processed", "races"),
        wh.read("processed", "drivers"), wh.read("processed", "constructors"))
    recreate_table(scored, wh.table("presentation", "calculated_race_results"))


def refresh_presentation(wh: Warehouse, file_date: str,
                         created_at: dt.datetime | None = None) -> DataFrame:
    """Apply one loaded delivery to the presentation layer; returns its four row counts."""
    validate_delivery_date(file_date)
    refresh_race_results(wh, file_date, created_at)
    refresh_driver_standings(wh, file_date)
    refresh_constructor_standings(wh)
    refresh_scored_results(wh)
    return table_counts(wh, [("presentation", t) for t in PRESENTATION_TABLES])


def process_delivery(wh: Warehouse, source: DeliverySource, file_date: str, data_source: str,
                     start_at: str | None = None,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load one delivery's eight feeds, then refresh; returns every table's row count.

    ``start_at`` resumes after a failed load from that feed. Nothing is
    refreshed unless every load succeeded (an exception stops the run).
    """
    validate_delivery_date(file_date)
    ingest_batch(wh, source, file_date, data_source, start_at=start_at, loaded_at=loaded_at)
    refresh_presentation(wh, file_date, created_at=loaded_at)
    return table_counts(wh, ALL_TABLES)


def backfill_processed(wh: Warehouse, feeds: FeedTables, up_to: str, data_source: str,
                       tables: tuple[str, ...] = FEED_ORDER,
                       loaded_at: dt.datetime | None = None) -> None:
    """Write the processed tables as they stand after loading every delivery up to ``up_to``.

    Dimensions take their latest copy; facts keep every delivery's rows. Each
    table is written once, instead of once per delivery.
    """
    validate_delivery_date(up_to)
    for name in tables:
        spec = FEEDS[name]
        history = feeds.conformed(name, up_to=up_to, data_source=data_source)
        if loaded_at is not None:
            history = history.withColumn("ingestion_date", F.lit(loaded_at).cast("timestamp"))
        table = wh.table("processed", name)
        if spec.kind == "dimension":
            overwrite_table(latest_copy(history), table, partition_by=spec.partition_column)
        else:
            replace_deliveries(history, table, [date for date in feeds.copy_dates(name) if date <= up_to])


def backfill_presentation(wh: Warehouse, feeds: FeedTables, up_to: str,
                          created_at: dt.datetime | None = None) -> None:
    """Write the presentation tables as they stand after refreshing every delivery up to ``up_to``."""
    validate_delivery_date(up_to)
    current = marts.current_race_results(feeds, up_to=up_to, created_at=created_at)
    store_race_results(wh, current)
    stored = wh.read("presentation", "race_results")
    replace_partitions(marts.driver_standings(stored),
                       wh.table("presentation", "driver_standings"), "race_year")
    overwrite_table(marts.constructor_standings(stored),
                    wh.table("presentation", "constructor_standings"))
    recreate_table(marts.scored_results_from_history(feeds, up_to=up_to),
                   wh.table("presentation", "calculated_race_results"))


def backfill(wh: Warehouse, feeds: FeedTables, up_to: str, data_source: str,
             loaded_at: dt.datetime | None = None) -> None:
    """Bring a warehouse to the state of having processed every delivery up to ``up_to``."""
    backfill_processed(wh, feeds, up_to, data_source, loaded_at=loaded_at)
    backfill_presentation(wh, feeds, up_to, created_at=loaded_at)


def replay_standings(wh: Warehouse, feeds: FeedTables, deliveries: list[str]) -> None:
    """Maintain race results and driver standings delivery by delivery, as the refresh does."""
    for file_date in sorted(deliveries):
        store_race_results(wh, marts.race_results_for_delivery(feeds, file_date))
        refresh_driver_standings(wh, file_date)


def replay(wh: Warehouse, source: DeliverySource, deliveries: list[str], data_source: str,
           refresh: bool = True, loaded_at: dt.datetime | None = None) -> None:
    """Process deliveries one after another, in ascending date order."""
    for file_date in sorted(deliveries):
        ingest_batch(wh, source, file_date, data_source, loaded_at=loaded_at)
        if refresh:
            refresh_presentation(wh, file_date, created_at=loaded_at)
