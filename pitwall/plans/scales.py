"""Who would have won each season under every other season's points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_per_key
from pitwall.plans.laps import race_seasons


def classified_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Current classified results, repeats once, with their season."""
    current = latest_per_key(results, ["raceId"]).where("position is not null").distinct()
    return current.join(race_seasons(races).where("race_year is not null"), F.col("raceId") == F.col("__race")).select(
        "race_year", "driverId", "position", "points")


def points_scales(classified: DataFrame) -> DataFrame:
    """Points of every position in every season: those given most often, the higher ones of equals."""
    given = classified.where("points is not null").groupBy("race_year", "position", "points").agg(F.count("*").alias("n"))
    return given.groupBy(F.col("race_year").alias("scale_year"), "position").agg(
        F.max(F.struct("n", F.col("points").cast("double").alias("points")))["points"].alias("points"))


def champions_under_other_points(results: DataFrame, races: DataFrame) -> DataFrame:
    """The champions of every season under every season's scale, and whether they are new ones.

    Results are first counted by season, driver and position, so what meets the scales does
    not grow with the number of races.
    """
    classified = classified_results(results, races)
    finishes = classified.where("driverId is not null").groupBy("race_year", "driverId", "position").agg(F.count("*").alias("n"))
    won = F.sum(F.when(F.col("position") == 1, F.col("n")).otherwise(0)).over(Window.partitionBy("race_year", "driverId"))
    totals = (finishes.withColumn("wins", won).join(points_scales(classified), "position")
              .groupBy("race_year", "scale_year", F.col("driverId").alias("driver_id"), "wins")
              .agg(F.sum(F.col("n") * F.col("points")).alias("total_points")))
    season = ["race_year", "scale_year"]
    best = totals.where("total_points > 0").groupBy(*season).agg(F.max(F.struct("total_points", "wins")).alias("best"))
    champions = totals.join(best, season).where("total_points = best.total_points and wins = best.wins")
    own = F.max(F.col("scale_year") == F.col("race_year")).over(Window.partitionBy("race_year", "driver_id"))
    return champions.select(*season, "driver_id", "total_points", (~own).alias("changed"))
