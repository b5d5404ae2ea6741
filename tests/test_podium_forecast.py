"""The podium forecast by hand, against a constant forecast, and without a look ahead."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans.forecast import podium_forecast
from pitwall.plans.tables import FeedTables

DELIVERY = "2022-01-01"


def test_small_history_by_hand(spark):
    """Made-up starts: driver 1 wins from the front in 2020, driver 2 never gets there."""
    races = spark.createDataFrame([(1, 2020, DELIVERY), (2, 2021, DELIVERY)], "raceId long, year int, file_date string")
    results = spark.createDataFrame(
        [(1, 1, 1, 1, 1, DELIVERY), (1, 1, 1, 1, 1, DELIVERY), (2, 1, 2, 5, None, DELIVERY),
         (3, 2, 1, 1, 2, DELIVERY), (4, 2, 3, None, 9, DELIVERY), (None, None, None, None, None, DELIVERY)],
        "resultId long, raceId long, driverId long, grid int, position int, file_date string")
    rows = {row.result_id: row for row in podium_forecast(results, races, 2021).collect()}
    # Half of the past starts were podiums; the front place had 1 of 1: (1 + 10 * 0.5) / 11.
    # Driver 1's record is then (1 + 10 * 0.5) / 11 = 0.545, in the same tenth as the newcomer's 0.5.
    place = 6 / 11
    assert rows[3].podium and rows[3].probability == pytest.approx((1 + 20 * place) / 21)
    assert not rows[4].podium and rows[4].probability == pytest.approx(0.5)
    assert sorted(rows) == [3, 4]
    assert {row.probability for row in podium_forecast(results, races, 2020).collect()} == {0.5}


def test_beats_a_constant_forecast_and_ignores_later_outcomes(spark, sf001):
    feeds, season = FeedTables(spark, sf001), 2010
    races, results = feeds.raw("races"), feeds.raw("results")
    forecast = podium_forecast(results, races, season).cache()
    past = podium_forecast(results, races, 0).join(races.select(F.col("raceId").alias("race_id"), "year").distinct(), "race_id")
    constant = past.where(F.col("year") < season).agg(F.avg(F.col("podium").cast("int"))).first()[0]
    error = lambda chance: F.avg((chance - F.col("podium").cast("int")) ** 2)
    own, plain, rows, low, high = forecast.agg(
        error(F.col("probability")), error(F.lit(constant)), F.count("*"), F.min("probability"), F.max("probability")).first()
    assert rows > 1000 and own <= 0.85 * plain and 0 <= low <= high <= 1

    later = races.where(F.col("year") >= season).select("raceId").distinct().withColumn("later", F.lit(True))
    changed = results.join(later, "raceId", "left").withColumn("position", F.when(F.col("later"), 1).otherwise(F.col("position")))
    chances = lambda df: df.select("race_id", "result_id", "probability")
    assert chances(podium_forecast(changed, races, season)).exceptAll(chances(forecast)).isEmpty()
    forecast.unpersist()
