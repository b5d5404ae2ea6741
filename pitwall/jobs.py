"""Ready-to-run jobs over a data set folder holding the landed feeds.

Every function takes ``(spark, data_dir)``, reads the feed tables under
``data_dir`` (``<data_dir>/<feed>.parquet``) and returns a DataFrame. Jobs
with a delivery parameter run for the newest delivery of the data set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_copy, of_delivery
from pitwall.operators.joins import semi_join_null_safe
from pitwall.plans import (
    analysis, battles, effects, forecast, form, ingest, laps, maintenance, marts, phases, quality, reconciliation, refresh,
    reports, scales, stints, strength, title,
)
from pitwall.plans.tables import FeedTables
from pitwall.sources.feeds import FEED_ORDER
from pitwall.warehouse import Warehouse, overwrite_table, recreate_table, replace_partitions

# Lineage label written to ``data_source`` by the loads these jobs run.
DATA_SOURCE = "landed"


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.scored_results_from_history(FeedTables(spark, data_dir))


# -- analyses over scored top-ten finishes ---------------------------------------------------

def dominant_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes, by mean score."""
    return analysis.dominance(_scored(spark, data_dir), "driver_name", 50)


def dominant_drivers_2011_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes within 2011-2020, by mean score."""
    return analysis.dominance(_scored(spark, data_dir), "driver_name", 50, 2011, 2020)


def dominant_drivers_2001_2010(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes within 2001-2010, by mean score."""
    return analysis.dominance(_scored(spark, data_dir), "driver_name", 50, 2001, 2010)


def dominant_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes, by mean score."""
    return analysis.dominance(_scored(spark, data_dir), "team_name", 100)


def dominant_teams_2011_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes within 2011-2020, by mean score."""
    return analysis.dominance(_scored(spark, data_dir), "team_name", 100, 2011, 2020)


def dominant_teams_2001_2011(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes within 2001-2011 (an eleven-season window), by mean."""
    return analysis.dominance(_scored(spark, data_dir), "team_name", 100, 2001, 2011)


def ranked_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time driver dominance with ``driver_rank``."""
    return analysis.ranked_dominance(_scored(spark, data_dir), "driver_name", 50, "driver_rank")


def ranked_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time team dominance with ``team_rank``."""
    return analysis.ranked_dominance(_scored(spark, data_dir), "team_name", 100, "team_rank")


def season_trend_drivers_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season figures for the all-time top 10 drivers."""
    return analysis.season_trend(_scored(spark, data_dir), "driver_name", 50, 10)


def season_trend_teams_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season figures for the all-time top 5 teams."""
    return analysis.season_trend(_scored(spark, data_dir), "team_name", 100, 5)


def season_trend_teams_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season figures for the all-time top 10 teams."""
    return analysis.season_trend(_scored(spark, data_dir), "team_name", 100, 10)


# -- presentation tables from the full history ----------------------------------------------

def calculated_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current top-ten finish with season, current names and ``11 - position``, stored.

    The presentation table is dropped (if present) and re-created from the query.
    """
    wh = Warehouse.fresh(spark, "scored")
    table = wh.table("presentation", "calculated_race_results")
    recreate_table(_scored(spark, data_dir), table)
    return spark.table(table)


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season driver standings over all current race results."""
    return marts.driver_standings(marts.current_race_results(FeedTables(spark, data_dir)))


def standings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest results delivery changed in the driver standings."""
    feeds = FeedTables(spark, data_dir)
    newest = feeds.latest("results")
    earlier = _previous(feeds.copy_dates("results"), newest)
    after = marts.driver_standings(marts.current_race_results(feeds, up_to=newest))
    before = after.where("false") if earlier is None else marts.driver_standings(
        marts.current_race_results(feeds, up_to=earlier))
    return reports.standings_changes(before, after)


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season team standings over all current race results, rebuilt in full and stored."""
    wh = Warehouse.fresh(spark, "constructor-standings")
    table = wh.table("presentation", "constructor_standings")
    overwrite_table(marts.constructor_standings(marts.current_race_results(FeedTables(spark, data_dir))),
                    table)
    return spark.table(table)


# -- loads into a fresh warehouse --------------------------------------------------------------

def _previous(deliveries: list[str], file_date: str) -> str | None:
    earlier = [d for d in deliveries if d < file_date]
    return earlier[-1] if earlier else None


def _load_newest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    feeds = FeedTables(spark, data_dir)
    wh = Warehouse.fresh(spark, f"ingest-{feed}")
    ingest.ingest_feed(wh, ingest.LandedSource(feeds), feed, feeds.latest(feed), DATA_SOURCE)
    return wh.read("processed", feed)


def ingest_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest circuits delivery into a fresh processed layer."""
    return _load_newest(spark, data_dir, "circuits")


def ingest_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest races delivery (start timestamps, one folder per season)."""
    return _load_newest(spark, data_dir, "races")


def ingest_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest constructors delivery."""
    return _load_newest(spark, data_dir, "constructors")


def ingest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest drivers delivery, flattening the nested name."""
    return _load_newest(spark, data_dir, "drivers")


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest results delivery, replacing the races it brings."""
    return _load_newest(spark, data_dir, "results")


def ingest_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest pit-stop delivery, replacing the races it brings."""
    return _load_newest(spark, data_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest lap-time delivery (all of its files), replacing the races it brings."""
    return _load_newest(spark, data_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest qualifying delivery (all of its files), replacing the races it brings."""
    return _load_newest(spark, data_dir, "qualifying")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight feeds of the newest delivery; rows loaded per feed."""
    feeds = FeedTables(spark, data_dir)
    newest = feeds.deliveries()[-1]
    wh = Warehouse.fresh(spark, "batch")
    report = ingest.ingest_batch(wh, ingest.LandedSource(feeds), newest, DATA_SOURCE)
    return ingest.report_frame(spark, report)


def load_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery in date order from empty layers; the processed results at the end."""
    feeds = FeedTables(spark, data_dir)
    wh = Warehouse.fresh(spark, "load-all")
    refresh.replay(wh, ingest.LandedSource(feeds), feeds.deliveries(), DATA_SOURCE, refresh=False)
    return wh.read("processed", "results")


def _seeded(spark: SparkSession, feeds: FeedTables, purpose: str,
            processed: tuple[str, ...]) -> tuple[Warehouse, str]:
    """A warehouse holding the newest results delivery loaded and every earlier one refreshed."""
    deliveries = feeds.deliveries()
    newest = feeds.latest("results")
    wh = Warehouse.fresh(spark, purpose)
    refresh.backfill_processed(wh, feeds, newest, DATA_SOURCE, tables=processed)
    earlier = _previous(deliveries, newest)
    if earlier is not None:
        refresh.backfill_presentation(wh, feeds, earlier)
    return wh, newest


_JOIN_FEEDS = ("circuits", "races", "constructors", "drivers", "results")


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh race results for the newest results delivery; the rows it made."""
    feeds = FeedTables(spark, data_dir)
    wh, newest = _seeded(spark, feeds, "race-results", _JOIN_FEEDS)
    refresh.refresh_race_results(wh, newest)
    return wh.read_delivery("presentation", "race_results", newest)


def race_results_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole race results table from every delivery in one pass."""
    feeds = FeedTables(spark, data_dir)
    wh = Warehouse.fresh(spark, "race-results-rebuild")
    overwrite_table(marts.current_race_results(feeds),
                    wh.table("presentation", "race_results"), partition_by="file_date")
    return wh.read("presentation", "race_results")


def _races_ever(feeds: FeedTables, meeting: Column, up_to: str | None = None) -> DataFrame:
    """Ids of the races that met a condition in any copy of the calendar, so that only their results are joined."""
    return feeds.raw("races", up_to=up_to).where(meeting).select(F.col("raceId").alias("race_id"))


def affected_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current race results in the seasons the newest results delivery touches."""
    feeds = FeedTables(spark, data_dir)
    newest = feeds.latest("results")
    made = marts.race_results_for_delivery(feeds, newest).select("race_year").distinct()
    seasons = [row.race_year for row in made.collect()]  # at most one value per season
    return marts.current_race_results(feeds, up_to=newest, races=_races_ever(feeds, F.col("year").isin(seasons), newest)).where(
        F.col("race_year").isin(seasons))


def driver_standings_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored driver standings for the seasons the newest results delivery touches."""
    feeds = FeedTables(spark, data_dir)
    wh, newest = _seeded(spark, feeds, "standings-incremental", _JOIN_FEEDS)
    refresh.refresh_race_results(wh, newest)
    refresh.refresh_driver_standings(wh, newest)
    return semi_join_null_safe(wh.read("presentation", "driver_standings"),
                               refresh.touched_seasons(wh, newest), ["race_year"])


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification of the most recent race (highest race id) among current race results."""
    feeds = FeedTables(spark, data_dir)
    current = marts.current_race_results(feeds)
    pick = current.agg(F.max_by(F.struct("race_year", "race_name"), "race_id").alias("r")).first()["r"]
    if pick is None:
        return current.limit(0)
    year, name = pick
    namesakes = _races_ever(feeds, (F.col("year") == year) & (F.col("name") == name))
    return marts.race_classification(marts.current_race_results(feeds, races=namesakes), year, name)


def refresh_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the presentation layer for the newest results delivery; row counts."""
    feeds = FeedTables(spark, data_dir)
    wh, newest = _seeded(spark, feeds, "refresh", _JOIN_FEEDS)
    return refresh.refresh_presentation(wh, newest)


def process_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the newest delivery end to end on top of every earlier one; row counts."""
    feeds = FeedTables(spark, data_dir)
    deliveries = feeds.deliveries()
    newest = deliveries[-1]
    wh = Warehouse.fresh(spark, "process")
    earlier = _previous(deliveries, newest)
    if earlier is not None:
        refresh.backfill(wh, feeds, earlier, DATA_SOURCE)
    return refresh.process_delivery(wh, ingest.LandedSource(feeds), newest, DATA_SOURCE)


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every delivery, then take back the newest; the race results as if it had never arrived."""
    feeds = FeedTables(spark, data_dir)
    newest = feeds.deliveries()[-1]
    wh = Warehouse.fresh(spark, "withdraw")
    refresh.backfill(wh, feeds, newest, DATA_SOURCE)
    return maintenance.withdraw_delivery(wh, feeds, newest, DATA_SOURCE)


def process_missed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every delivery but the last but one, then that one; the race results as if all had come in order."""
    feeds = FeedTables(spark, data_dir)
    deliveries = feeds.deliveries()
    missed = deliveries[-2:][0]
    wh = Warehouse.fresh(spark, "missed")
    if len(deliveries) > 1:
        refresh.backfill(wh, feeds.without(missed), deliveries[-1], DATA_SOURCE)
    return maintenance.process_missed_delivery(wh, feeds, missed, DATA_SOURCE)


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every delivery, then drop superseded rows and merge small files; rows per table."""
    feeds = FeedTables(spark, data_dir)
    wh = Warehouse.fresh(spark, "compact")
    refresh.backfill(wh, feeds, feeds.deliveries()[-1], DATA_SOURCE)
    return maintenance.compact_tables(wh)


# -- reports over current race results -------------------------------------------------------

def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading driver entries of every season."""
    return reports.season_champions(driver_standings(spark, data_dir))


def constructor_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading teams of every season."""
    return reports.constructor_champions(
        marts.constructor_standings(marts.current_race_results(FeedTables(spark, data_dir))))


def race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of every race with season, name, driver, team and points."""
    return reports.race_winners(marts.current_race_results(FeedTables(spark, data_dir)))


def driver_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per driver name."""
    return reports.driver_career_totals(marts.current_race_results(FeedTables(spark, data_dir)))


def grid_to_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained from grid to finish per driver entry and season."""
    return reports.grid_to_finish(marts.current_race_results(FeedTables(spark, data_dir)))


def standings_after_each_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver standings after every round of every season."""
    feeds = FeedTables(spark, data_dir)
    return reports.standings_after_each_round(
        marts.current_race_results(feeds), latest_copy(feeds.conformed("races")))


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races, seasons and distinct winners per circuit."""
    feeds = FeedTables(spark, data_dir)
    return reports.circuit_history(feeds.raw("circuits"), feeds.raw("races"), feeds.raw("results"))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head finishing record between team-mates per season and team."""
    feeds = FeedTables(spark, data_dir)
    return reports.teammate_head_to_head(feeds.raw("results"), feeds.raw("races"))


# -- lap, pit-stop and qualifying analytics ----------------------------------------------------

def laps_led(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps and races led per driver and season."""
    feeds = FeedTables(spark, data_dir)
    return laps.laps_led(feeds.raw("lap_times"), feeds.raw("races"))


def fastest_laps_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest lap of every race with every driver and lap that set it."""
    return laps.fastest_laps_per_race(FeedTables(spark, data_dir).raw("lap_times"))


def driver_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap count, mean and best lap per driver and race."""
    return laps.driver_race_pace(FeedTables(spark, data_dir).raw("lap_times"))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained and lost lap by lap per driver and race."""
    return laps.position_changes(FeedTables(spark, data_dir).raw("lap_times"))


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit-stop counts and times per race."""
    return laps.pit_stop_summary(FeedTables(spark, data_dir).raw("pit_stops"))


def fastest_pit_stops_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three shortest pit stops of every season, ties included."""
    feeds = FeedTables(spark, data_dir)
    return laps.fastest_pit_stops_by_season(feeds.raw("pit_stops"), feeds.raw("races"))


def lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time per race."""
    return laps.lap_time_quantiles(FeedTables(spark, data_dir).raw("lap_times"))


def qualifying_best_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best valid qualifying time per entry, parsed from the session texts."""
    return laps.qualifying_best_times(FeedTables(spark, data_dir).raw("qualifying"))


def lap_times_by_file_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap rows of the first delivery from files named like ``lap_times_split_1*.csv``."""
    feeds = FeedTables(spark, data_dir)
    lap_times = feeds.raw("lap_times")
    first = lap_times.agg(F.min("file_date")).first()[0]
    return laps.lap_times_by_file_pattern(lap_times, first, "lap_times_split_1*.csv")


# -- load checks and data quality --------------------------------------------------------------

def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows the race results joins drop, with the first missing reference."""
    feeds = FeedTables(spark, data_dir)
    return quality.orphan_results(feeds.raw("results"), feeds.raw("races"), feeds.raw("circuits"),
                                  feeds.raw("drivers"), feeds.raw("constructors"))


def unparseable_race_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races of the latest calendar without a start timestamp, and why."""
    return quality.unparseable_race_times(FeedTables(spark, data_dir).raw("races"))


def race_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races whose results arrived in more than one delivery."""
    return quality.race_redeliveries(FeedTables(spark, data_dir).raw("results"))


def duplicate_lap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps delivered more than once within a delivery."""
    return quality.duplicate_lap_rows(FeedTables(spark, data_dir).raw("lap_times"))


def repeated_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows repeated within one delivery."""
    return quality.repeated_result_rows(FeedTables(spark, data_dir).raw("results"))


def results_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the first (history) results delivery; the quarantined rows as stored."""
    feeds = FeedTables(spark, data_dir)
    results = feeds.raw("results")
    first = results.agg(F.min("file_date")).first()[0]
    wh = Warehouse.fresh(spark, "quarantine")
    _, quarantined = quality.split_results(feeds.raw("results", first))
    table = wh.table("processed", "results_quarantine")
    replace_partitions(quarantined, table, "file_date")
    return of_delivery(spark.table(table), first).select(
        "result_id", "race_id", "driver_id", "constructor_id", "points", "file_date", "rule")


def driver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver attribute changes between consecutive deliveries, and newcomers."""
    return quality.driver_changes(FeedTables(spark, data_dir).raw("drivers"))


def namesake_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full names shared by several driver ids in the latest drivers copy."""
    return quality.namesake_drivers(FeedTables(spark, data_dir).raw("drivers"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races whose facts arrived after their due delivery, per feed."""
    feeds = FeedTables(spark, data_dir)
    facts = {name: feeds.raw(name) for name in ("results", "pit_stops", "lap_times", "qualifying")}
    return quality.late_arrivals(feeds.raw("races"), facts, feeds.deliveries())


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every feed in every delivery."""
    feeds = FeedTables(spark, data_dir)
    return quality.feed_row_counts({name: feeds.raw(name) for name in FEED_ORDER})


def results_rows_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed result rows per race after every delivery, with their delivery."""
    return quality.results_rows_per_race(FeedTables(spark, data_dir).raw("results"))


def standings_rebuild_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between incrementally maintained driver standings and a full rebuild (empty)."""
    feeds = FeedTables(spark, data_dir)
    wh = Warehouse.fresh(spark, "rebuild-check")
    refresh.replay_standings(wh, feeds, feeds.deliveries())
    rebuilt = marts.driver_standings(marts.current_race_results(feeds))
    return quality.standings_differences(wh.read("presentation", "driver_standings"), rebuilt)


# -- further reports -------------------------------------------------------------------------

def constructor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and unclassified finishes per team and season."""
    feeds = FeedTables(spark, data_dir)
    return reports.constructor_reliability(feeds.raw("results"), feeds.raw("races"),
                                           feeds.raw("constructors"))


def qualifying_to_race_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained from qualifying to finish per driver and season."""
    feeds = FeedTables(spark, data_dir)
    return reports.qualifying_to_race_gain(feeds.raw("qualifying"), feeds.raw("results"),
                                           feeds.raw("races"))


def pit_stop_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing positions of cars grouped by how many stops they made, per race."""
    feeds = FeedTables(spark, data_dir)
    return laps.pit_stop_strategy(feeds.raw("pit_stops"), feeds.raw("results"))


def lap_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of every driver's lap times per race, pit laps left out."""
    feeds = FeedTables(spark, data_dir)
    return stints.lap_time_consistency(feeds.raw("lap_times"), feeds.raw("pit_stops"))


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lap time and its drift between pit stops, per car and stint."""
    feeds = FeedTables(spark, data_dir)
    return stints.stint_pace(feeds.raw("lap_times"), feeds.raw("pit_stops"))


def reconcile_race_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars on which lap times, pit stops or qualifying disagree with the results."""
    feeds = FeedTables(spark, data_dir)
    return reconciliation.reconcile_race_feeds(
        feeds.raw("results"), feeds.raw("lap_times"), feeds.raw("pit_stops"), feeds.raw("qualifying"))


def podium_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Podium chances of every start from 2010 on, learned from the seasons before."""
    feeds = FeedTables(spark, data_dir)
    return forecast.podium_forecast(feeds.raw("results"), feeds.raw("races"), 2010)


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing scores split into what is due to the driver and to the team's car of the season."""
    feeds = FeedTables(spark, data_dir)
    return effects.driver_team_effects(feeds.raw("results"), feeds.raw("races"))


def driver_form_at_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start with the driver's record as it stood on race day."""
    feeds = FeedTables(spark, data_dir)
    return form.driver_form_at_race(feeds.raw("results"), feeds.raw("races"))


def on_track_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cars within a second of each other for three laps or more."""
    return battles.on_track_battles(FeedTables(spark, data_dir).raw("lap_times"))


def champions_under_other_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champions of every season under every season's points scale."""
    feeds = FeedTables(spark, data_dir)
    return scales.champions_under_other_points(feeds.raw("results"), feeds.raw("races"))


def race_phase_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pace of a whole race changes, such as slow laps behind a safety car or rain."""
    return phases.race_phase_changes(FeedTables(spark, data_dir).raw("lap_times"))


def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of all drivers of all eras, from who finished ahead of whom."""
    return strength.driver_strength(FeedTables(spark, data_dir).raw("results"))


def title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and top-three chances in the latest season of the calendar, from the races held so far."""
    feeds = FeedTables(spark, data_dir)
    races = feeds.raw("races")
    season = latest_copy(races).agg(F.max("year")).first()[0]
    return title.title_chances(feeds.raw("results"), races, season)
