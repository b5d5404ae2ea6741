"""Presentation tables: race results, season standings and scored top-ten finishes.

Each builder is a pure DataFrame function. The ``*_from_history`` variants
derive the same table from a full history of deliveries in one pass (the end
state of loading every delivery in order); the warehouse jobs in
``pitwall.plans.refresh`` apply the same builders to stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.deliveries import latest_copy, latest_per_key
from pitwall.operators.joins import race_results_join, semi_join_null_safe
from pitwall.operators.ranking import rank_within
from pitwall.plans.tables import FeedTables

STANDINGS_ORDER = [("__points_key", True), ("wins", True)]


_DIMENSIONS = ("races", "circuits", "drivers", "constructors")


def _joined_history(feeds: FeedTables, results: DataFrame, up_to: str | None,
                    created_at: dt.datetime | None) -> DataFrame:
    """``results`` of any deliveries joined to the dimension copies in force at each one.

    A delivery that lacks a dimension meets the copy of the latest delivery before it
    that had one, which is what the processed layer holds at that time.
    """
    copies = feeds.copies_in_force("results", _DIMENSIONS)
    frames = [feeds.conformed(name, up_to=up_to) for name in _DIMENSIONS]
    return race_results_join(results, *frames, copies=copies, created_at=created_at)


def race_results_for_delivery(feeds: FeedTables, file_date: str,
                              created_at: dt.datetime | None = None) -> DataFrame:
    """Rows one delivery adds to the race results table: its results joined to the dimensions then in force."""
    return _joined_history(feeds, feeds.conformed("results", file_date), file_date, created_at)


def current_race_results(feeds: FeedTables, up_to: str | None = None, created_at: dt.datetime | None = None,
                         races: DataFrame | None = None) -> DataFrame:
    """Race results as stored after refreshing every delivery (up to ``up_to``) in order.

    With ``races``, only those whose ``race_id`` it holds are joined.

    Per race, the rows of the latest delivery that produced any joined row are current,
    so a delivery whose rows for a race all fail to join leaves the earlier rows in place.
    The latest delivery comes from a window over the race: a race has few rows, and
    results without a race never join.
    """
    results = feeds.conformed("results", up_to=up_to)
    if races is not None:
        results = semi_join_null_safe(results, races, ["race_id"])
    joined = _joined_history(feeds, results, up_to, created_at)
    newest = F.max("file_date").over(Window.partitionBy("race_id"))
    return joined.withColumn("__newest", newest).where("file_date = __newest").drop("__newest")


def _points_key(points_col: str = "points"):
    # Exact, order-independent sum: the rank compares these values for equality.
    return F.sum(F.col(points_col).try_cast("decimal(30,6)"))


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and in-season rank per (season, driver name, nationality, team)."""
    grouped = (race_results
               .groupBy("race_year", "driver_name", "driver_nationality", "team")
               .agg(_points_key().alias("__points_key"),
                    F.count_if(F.col("position") == 1).alias("wins")))
    ranked = rank_within(grouped, ["race_year"], STANDINGS_ORDER, "rank")
    return ranked.select("driver_name", "driver_nationality", "team",
                         F.col("__points_key").cast("double").alias("total_points"),
                         "wins", "rank", "race_year")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins (one per winning car) and in-season rank per (season, team)."""
    grouped = (race_results.groupBy("race_year", "team")
               .agg(_points_key().alias("__points_key"),
                    F.count_if(F.col("position") == 1).alias("wins")))
    ranked = rank_within(grouped, ["race_year"], STANDINGS_ORDER, "rank")
    return ranked.select("race_year", "team",
                         F.col("__points_key").cast("double").alias("total_points"),
                         "wins", "rank")


def scored_results(current_results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Top-ten finishes with season, current names and ``11 - position``.

    Circuits are not joined, so a race at an unknown circuit still counts.
    """
    fact = current_results.where(F.col("position") <= 10).select(
        F.col("race_id").alias("__race"), F.col("driver_id").alias("__driver"),
        F.col("constructor_id").alias("__team"), "position", "points")
    race = races.select(F.col("race_id").alias("__race_id"), "race_year")
    driver = drivers.select(F.col("driver_id").alias("__driver_id"),
                            F.col("name").alias("driver_name"))
    team = constructors.select(F.col("constructor_id").alias("__team_id"),
                               F.col("name").alias("team_name"))
    joined = (fact.join(race, F.col("__race") == F.col("__race_id"))
                  .join(driver, F.col("__driver") == F.col("__driver_id"))
                  .join(team, F.col("__team") == F.col("__team_id")))
    return joined.select("race_year", "team_name", "driver_name", "position", "points",
                         position_score(F.col("position")).alias("calculated_points"))


def current_results(results: DataFrame) -> DataFrame:
    """Processed results after loading every delivery: per race, the latest delivery's rows."""
    return latest_per_key(results, ["race_id"])


def scored_results_from_history(feeds: FeedTables, up_to: str | None = None) -> DataFrame:
    """``scored_results`` over the end state of every delivery (up to ``up_to``)."""
    results = feeds.conformed("results", up_to=up_to).where(F.col("race_id").isNotNull())
    return scored_results(
        current_results(results),
        latest_copy(feeds.conformed("races", up_to=up_to)),
        latest_copy(feeds.conformed("drivers", up_to=up_to)),
        latest_copy(feeds.conformed("constructors", up_to=up_to)))


def race_classification(race_results: DataFrame, season: int, race_name: str) -> DataFrame:
    """One race's rows (every race of that name in the season), by points descending."""
    return (race_results
            .where((F.col("race_year") == F.lit(season)) & (F.col("race_name") == F.lit(race_name)))
            .orderBy(F.col("points").desc_nulls_last()))
