"""Hand-computed stints and feed comparisons (all rows are made up)."""

import pytest

from pitwall.plans.reconciliation import reconcile_race_feeds
from pitwall.plans.stints import lap_time_consistency, stint_pace

OLD, NEW = "2020-03-08", "2020-03-15"


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def lap_times(spark):
    """Car 1 stops on lap 3, whose row came twice; car 2 never stops; race 2 has no stops at all."""
    rows = [(1, 1, 1, 90000, NEW), (1, 1, 2, 91000, NEW), (1, 1, 3, 110000, NEW), (1, 1, 3, 110000, NEW),
            (1, 1, 4, 92000, NEW), (1, 1, 5, 93000, NEW), (1, 1, 6, None, NEW), (1, 1, 1, 50000, OLD),
            (1, 2, 1, 95000, NEW), (2, 1, 1, 80000, NEW), (2, 1, 2, 80000, NEW)]
    return spark.createDataFrame(rows, "raceId long, driverId long, lap int, milliseconds int, file_date string")


@pytest.fixture(scope="module")
def pit_stops(spark):
    """The older delivery's stop on lap 1 no longer counts, nor does a stop without a lap."""
    rows = [(1, 1, "1", 3, NEW), (1, 1, "2", None, NEW), (1, 1, "1", 1, OLD)]
    return spark.createDataFrame(rows, "raceId long, driverId long, stop string, lap int, file_date string")


def test_consistency_leaves_pit_laps_out(lap_times, pit_stops):
    assert rows_of(lap_time_consistency(lap_times, pit_stops)) == [
        (1, 1, 4, pytest.approx((5_000_000 / 3) ** 0.5)), (1, 2, 1, None), (2, 1, 2, 0.0)]


def test_stints_lie_between_stops(lap_times, pit_stops):
    assert rows_of(stint_pace(lap_times, pit_stops)) == [
        (1, 1, 1, 1, 2, 2, 90500.0, pytest.approx(1000.0)), (1, 1, 2, 4, 5, 2, 92500.0, pytest.approx(1000.0)),
        (1, 2, 1, 1, 1, 1, 95000.0, None)]


def test_feeds_are_compared_with_the_results(spark, lap_times, pit_stops):
    results = spark.createDataFrame(
        [(1, 1, 6, NEW), (1, 1, 6, NEW), (1, 3, 2, NEW), (1, 4, 0, NEW), (2, 1, 3, NEW), (2, 2, None, NEW),
         (3, 1, 50, NEW), (None, None, None, NEW)], "raceId long, driverId long, laps int, file_date string")
    qualifying = spark.createDataFrame([(1, 1, NEW), (1, 9, NEW), (1, 9, NEW), (7, 1, NEW)],
                                       "raceId long, driverId long, file_date string")
    assert rows_of(reconcile_race_feeds(results, lap_times, pit_stops, qualifying)) == [
        ("lap_times", 1, 2, "no result", None, 1), ("lap_times", 1, 3, "no laps", 2, 0),
        ("lap_times", 2, 1, "lap count", 3, 2), ("qualifying", 1, 9, "no result", None, None)]
