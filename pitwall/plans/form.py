"""The record that every driver brought to every start: experience, wins, form and the circuit.

A start only sees earlier days. Starts are first added up per driver and day, so the
windows over a driver's career hold at most one row per day, however many races a data
set has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_copy, latest_per_key

#: Days of results that make up a driver's recent form.
FORM_DAYS = 365


def dated_starts(results: DataFrame, races: DataFrame) -> DataFrame:
    """Current starts on a known date: best position and sum of points per race and driver."""
    calendar = latest_copy(races).where("date is not null").select(F.col("raceId").alias("race_id"), F.col("date").alias("race_date"), "circuitId")
    rows = latest_per_key(results, ["raceId"]).where("driverId is not null").distinct()
    starts = rows.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.min("position").alias("position"), F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"))
    return starts.join(calendar, "race_id")


def driver_form_at_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every start with the driver's earlier starts and wins, recent points and best place at the circuit."""
    starts = dated_starts(results, races)
    day = F.datediff("race_date", F.lit("1970-01-01").cast("date"))
    career = Window.partitionBy("driver_id").orderBy(day)
    before, recent = career.rangeBetween(Window.unboundedPreceding, -1), career.rangeBetween(-FORM_DAYS, -1)
    record = (
        starts.groupBy("driver_id", "race_date")
        .agg(F.count("*").alias("starts"), F.count_if(F.col("position") == 1).alias("wins"), F.sum("points").alias("points"))
        .select("driver_id", "race_date", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("earlier_starts"),
                F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("earlier_wins"),
                F.coalesce(F.sum("points").over(recent), F.lit(0.0)).alias("form_points"),
                (day - F.max(day).over(before)).alias("days_since_last"))
    )
    at_circuit = Window.partitionBy("driver_id", "circuitId").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    history = (starts.where("circuitId is not null").groupBy("driver_id", "circuitId", "race_date").agg(F.min("position").alias("position"))
               .select("driver_id", "circuitId", "race_date", F.min("position").over(at_circuit).alias("best_at_circuit")))
    return (starts.join(record, ["driver_id", "race_date"]).join(history, ["driver_id", "circuitId", "race_date"], "left")
            .select("race_id", "driver_id", "race_date", "earlier_starts", "earlier_wins", "form_points", "days_since_last", "best_at_circuit"))
