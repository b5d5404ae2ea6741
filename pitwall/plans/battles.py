"""Battles on track: two cars within a second of each other for several laps.

The cars of a race are put in order of their race time after every lap, and each looks
only at those at most a second behind it. So the pairs formed are battles in the making,
never all pairs of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import dealt_out, latest_per_key

#: Largest gap between two fighting cars, and laps that a battle lasts at least.
GAP_MS, LAPS = 1000, 3


def race_times(lap_times: DataFrame) -> DataFrame:
    """Race time of every car after every lap up to which all its laps are known."""
    current = latest_per_key(lap_times, ["raceId"]).where("raceId is not null and driverId is not null and lap >= 1")
    laps = (dealt_out(current.select("raceId", "driverId", "lap", "milliseconds"), lap_times, "raceId")
            .groupBy("raceId", "driverId", "lap").agg(F.min("milliseconds").alias("ms")).where("ms is not null"))
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed = laps.select("raceId", "driverId", "lap", F.sum("ms").over(so_far).alias("race_ms"), F.count("*").over(so_far).alias("known"))
    return timed.where("known = lap").drop("known")


def on_track_battles(lap_times: DataFrame) -> DataFrame:
    """Every battle with its laps, smallest gap and changes of the lead between the two cars."""
    order = Window.partitionBy("raceId", "lap").orderBy("race_ms")
    behind = F.collect_list(F.struct("driverId", "race_ms")).over(order.rangeBetween(0, GAP_MS))
    pairs = race_times(lap_times).withColumn("other", behind).select("raceId", "lap", "driverId", "race_ms", F.explode("other").alias("other"))
    # Cars at the same time see each other; only the one with the smaller id keeps the pair.
    pairs = pairs.where("other.race_ms > race_ms or other.driverId > driverId").select(
        F.col("raceId").alias("race_id"), F.least("driverId", "other.driverId").alias("driver_a"),
        F.greatest("driverId", "other.driverId").alias("driver_b"), "lap", (F.col("other.race_ms") - F.col("race_ms")).alias("gap"),
        (F.col("driverId") < F.col("other.driverId")).alias("a_leads"))
    cars = ["race_id", "driver_a", "driver_b"]
    by_lap = Window.partitionBy(*cars).orderBy("lap")
    swapped = (F.lag("lap").over(by_lap) == F.col("lap") - 1) & (F.lag("a_leads").over(by_lap) != F.col("a_leads"))
    runs = pairs.select("*", (F.col("lap") - F.row_number().over(by_lap)).alias("run"), swapped.alias("swapped"))
    battles = runs.groupBy(*cars, "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.min("gap").alias("min_gap_ms"), F.count_if("swapped").alias("swaps"))
    return battles.where(F.col("last_lap") - F.col("first_lap") >= LAPS - 1).drop("run")
