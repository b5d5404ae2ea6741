"""Cars on which the results and the other feeds of the same races disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.deliveries import dealt_out, latest_per_key

CAR = ["raceId", "driverId"]


def reconcile_race_feeds(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame,
                         qualifying: DataFrame) -> DataFrame:
    """One row per feed and car that doesn't match the car's current results.

    ``no result``: the feed has a car that the results lack. ``no laps``: the results
    count laps of a car without lap times. ``lap count``: both have the car, with
    different numbers of laps. A race counts only where results and feed both carry it,
    so a feed that is late for a race reports nothing.
    """
    results = results.where("raceId is not null").select(*CAR, "laps", "file_date")
    raced = results.select("raceId").distinct()
    finished = (latest_per_key(results, ["raceId"]).where("driverId is not null")
                .groupBy(*CAR).agg(F.max("laps").alias("result_laps")))

    def cars(feed: DataFrame) -> DataFrame:
        return latest_per_key(feed, ["raceId"]).where("driverId is not null").join(raced, "raceId", "left_semi")

    def without_result(name: str, feed: DataFrame) -> DataFrame:
        missing = cars(feed).select(*CAR).distinct().join(finished, CAR, "left_anti")
        return missing.select(F.lit(name).alias("feed"), *CAR, F.lit("no result").alias("problem"),
                              F.lit(None).cast("int").alias("result_laps"), F.lit(None).cast("long").alias("feed_laps"))

    driven = latest_per_key(lap_times, ["raceId"]).where("driverId is not null").select(*CAR, "lap")
    timed = (dealt_out(driven, lap_times, "raceId").distinct().groupBy(*CAR).agg(F.count("lap").alias("feed_laps"))
             .join(raced, "raceId", "left_semi"))
    expected = (finished.join(lap_times.select("raceId").distinct(), "raceId", "left_semi")
                .withColumn("finished", F.lit(True)))
    problem = (F.when(F.col("finished").isNull(), "no result")
               .when(F.col("feed_laps").isNull() & (F.col("result_laps") >= 1), "no laps")
               .when(F.col("feed_laps") != F.col("result_laps"), "lap count"))
    laps = (expected.join(timed, CAR, "full_outer").withColumn("problem", problem).where("problem is not null")
            .select(F.lit("lap_times").alias("feed"), *CAR, "problem", "result_laps",
                    F.coalesce("feed_laps", F.lit(0)).alias("feed_laps")))
    found = laps.unionByName(without_result("pit_stops", pit_stops)).unionByName(without_result("qualifying", qualifying))
    return found.select("feed", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                        "problem", "result_laps", "feed_laps")
