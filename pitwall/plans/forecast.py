"""Podium chances of every starter, learned from the seasons before.

A start is described by its grid place and by the driver's record: the podium share in
the seasons before it, drawn towards the overall share while the record is short. Starts
alike in both form a cell, and its podium share is the forecast. Cells with few starts
lean on their grid place. Everything comes from whole counts, so the forecast is the same
in every run, and the learned table stays as small as the grid times ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_per_key
from pitwall.plans.laps import race_seasons

#: Parts into which drivers' records are cut.
LEVELS = 10
#: Starts that the more general share counts for, in a driver's record or grid place, and in a cell.
FEW_STARTS, FEW_IN_CELL = 10, 20


def race_starts(results: DataFrame, races: DataFrame) -> DataFrame:
    """Current starts with their season and whether they ended on the podium, repeats once."""
    rows = results.where("raceId is not null and resultId is not null").select(
        "raceId", "resultId", "driverId", "grid", "position", "file_date")
    current = latest_per_key(rows, ["raceId"]).where("driverId is not null").drop("file_date").distinct()
    seasons = race_seasons(races).where("race_year is not null")
    podium = F.coalesce(F.col("position").between(1, 3), F.lit(False))
    return current.join(seasons, F.col("raceId") == F.col("__race")).select(
        "raceId", "resultId", "driverId", "grid", "race_year", podium.alias("podium"))


def podium_forecast(results: DataFrame, races: DataFrame, first_season: int) -> DataFrame:
    """Every start from ``first_season`` on with the chance that it ends on the podium.

    Only starts before ``first_season`` teach the forecast, for drivers' records too.
    Without any, every chance is one half.
    """
    starts = race_starts(results, races).withColumn("season", F.least("race_year", F.lit(first_season)))
    past = F.col("race_year") < first_season
    overall = F.coalesce(starts.where(past).select(F.avg(F.col("podium").cast("int"))).scalar(), F.lit(0.5))
    drawn = lambda podiums, n, towards, weight: (podiums + weight * towards) / (n + weight)

    before = Window.partitionBy("driverId").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    record = (starts.groupBy("driverId", "season").agg(F.count("*").alias("n"), F.count_if("podium").alias("podiums"))
              .select("driverId", "season", so_far("n").alias("n"), so_far("podiums").alias("podiums")))
    level = F.floor(LEVELS * drawn(F.col("podiums"), F.col("n"), overall, FEW_STARTS)).cast("int")
    described = starts.join(record.select("driverId", "season", level.alias("level")), ["driverId", "season"])

    cells = described.where(past).groupBy(F.col("grid").alias("cell_grid"), F.col("level").alias("cell_level")).agg(
        F.count("*").alias("cell_n"), F.count_if("podium").alias("cell_podiums"))
    places = cells.groupBy(F.col("cell_grid").alias("place")).agg(
        F.sum("cell_n").alias("place_n"), F.sum("cell_podiums").alias("place_podiums"))
    by_place = F.coalesce(drawn(F.col("place_podiums"), F.col("place_n"), overall, FEW_STARTS), overall)
    by_cell = F.coalesce(drawn(F.col("cell_podiums"), F.col("cell_n"), by_place, FEW_IN_CELL), by_place)
    return (described.where(~past)
            .join(places, F.col("grid").eqNullSafe(F.col("place")), "left")
            .join(cells, F.col("grid").eqNullSafe(F.col("cell_grid")) & (F.col("level") == F.col("cell_level")), "left")
            .select(F.col("raceId").alias("race_id"), F.col("resultId").alias("result_id"),
                    F.col("driverId").alias("driver_id"), "podium", by_cell.alias("probability")))
