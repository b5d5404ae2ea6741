"""Lap times between pit stops: how even they are and how they drift.

Laps and stops are brought together by grouping on race, driver and lap. The rows are
dealt out by race first, so grouping, numbering stints and summing them up share one
shuffle. A car's laps in one race are few, whatever the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import dealt_out, latest_per_key
from pitwall.plans.laps import LAP_KEY

CAR = ["raceId", "driverId"]


def laps_and_stops(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """Every current lap once, with its time (null if unknown) and whether the car stopped on it.

    With ``races``, only laps of those whose ``raceId`` it holds.
    """
    laps = latest_per_key(lap_times, ["raceId"])
    if races is not None:
        laps = laps.join(F.broadcast(races), "raceId", "left_semi")  # a race has a thousand laps or so
    laps = laps.select(*LAP_KEY, "milliseconds", F.lit(False).alias("stopped"))
    stops = latest_per_key(pit_stops, ["raceId"]).where("lap is not null").select(
        *LAP_KEY, F.lit(None).cast("int").alias("milliseconds"), F.lit(True).alias("stopped"))
    return (dealt_out(laps.unionByName(stops), lap_times, "raceId").groupBy(*LAP_KEY)
            .agg(F.min("milliseconds").alias("milliseconds"), F.bool_or("stopped").alias("stopped")))


def lap_time_consistency(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps and sample standard deviation of their times per driver and race, pit laps left out.

    The deviation of a single lap is null. Races without any pit stop count in full.
    """
    running = laps_and_stops(lap_times, pit_stops).where("milliseconds is not null and not stopped")
    return (running.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("laps"), F.stddev_samp("milliseconds").alias("stddev_ms")))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean lap time of every stint, and the milliseconds it gains or loses per lap.

    A stint ends with the lap on which the car stops; pit laps belong to none. The drift
    is the slope of the least-squares line, null for a single lap. Races missing from
    either feed are left out, as their stops or laps are unknown.
    """
    raced = pit_stops.select("raceId").distinct()
    earlier = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stint = (1 + F.coalesce(F.count_if("stopped").over(earlier), F.lit(0))).cast("int")
    laps = laps_and_stops(lap_times, pit_stops, raced).withColumn("stint", stint)
    return (laps.where("milliseconds is not null and not stopped")
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
                 F.regr_slope("milliseconds", "lap").alias("drift_ms")))
