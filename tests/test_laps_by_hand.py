"""Hand-computed laps, pit stops, qualifying and score reports (all rows are made up)."""

import pytest

from pitwall.plans import analysis, laps

OLD, NEW = "2020-03-08", "2020-03-15"


@pytest.fixture(scope="module")
def races(spark):
    return spark.createDataFrame([(1, 2020, NEW), (2, 2020, NEW)], "raceId int, year int, file_date string")


@pytest.fixture(scope="module")
def lap_times(spark):
    """Race 1 was sent again, one of its laps in two files; one lap has no time."""
    rows = [(1, 1, 1, 1, "1:00.000", 60000, OLD),
            (1, 1, 1, 1, "1:31.000", 91000, NEW), (1, 1, 2, 2, "1:30.000", 90000, NEW), (1, 1, 3, 1, "1:30.500", 90500, NEW),
            (1, 2, 1, 2, "1:32.000", 92000, NEW), (1, 2, 2, 1, "1:30.000", 90000, NEW), (1, 2, 3, 2, "1:33.000", 93000, NEW),
            (1, 2, 2, 1, "1:30.000", 90000, NEW),
            (1, 3, 1, 4, None, None, NEW), (1, 3, 3, 3, "1:35.000", 95000, NEW), (1, 3, 4, 2, "1:36.000", 96000, NEW),
            (2, 4, 0, 5, "1:40.000", 100000, NEW), (2, 4, 1, 4, "1:39.000", 99000, NEW)]
    return spark.createDataFrame(
        rows, "raceId int, driverId int, lap int, position int, time string, milliseconds int, file_date string")


@pytest.fixture(scope="module")
def pit_stops(spark):
    """Driver 2's stop was sent twice, and driver 3's second stop has no time."""
    rows = [(1, 1, 1, 10, 22000, NEW), (1, 1, 2, 30, 21000, NEW), (1, 2, 1, 12, 21000, NEW), (1, 2, 1, 12, 21000, NEW),
            (1, 3, 1, 12, 25000, NEW), (1, 3, 2, 40, None, NEW)]
    return spark.createDataFrame(rows, "raceId int, driverId int, stop int, lap int, milliseconds int, file_date string")


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_laps_led(lap_times, races):
    assert rows_of(laps.laps_led(lap_times, races)) == [(2020, 1, 2, 1), (2020, 2, 1, 1)]


def test_fastest_laps_keep_ties(lap_times):
    assert rows_of(laps.fastest_laps_per_race(lap_times)) == [
        (1, 1, 2, 90000, "1:30.000"), (1, 2, 2, 90000, "1:30.000"), (2, 4, 1, 99000, "1:39.000")]


def test_race_pace(lap_times):
    assert rows_of(laps.driver_race_pace(lap_times.where("raceId = 1"))) == [
        (1, 1, 3, 90500.0, 90000, 2), (1, 2, 3, pytest.approx(275000 / 3), 90000, 2), (1, 3, 2, 95500.0, 95000, 3)]


def test_position_changes_compare_consecutive_laps_from_the_second(lap_times):
    changes = laps.position_changes(lap_times)
    assert rows_of(changes.where("race_id = 1")) == [(1, 1, 1, 1, 0), (1, 2, 1, 1, 0), (1, 3, 1, 0, 1)]
    assert rows_of(changes.where("race_id = 2").select("gains", "losses")) == [(0, 0)]


def test_lap_time_quantiles(lap_times):
    assert rows_of(laps.lap_time_quantiles(lap_times.where("raceId = 1"))) == [(1, 8, 91000, 96000)]


def test_pit_stop_summary(pit_stops):
    assert rows_of(laps.pit_stop_summary(pit_stops)) == [(1, 5, 3, 22250.0, 21000, 25000)]


def test_fastest_pit_stops_share_ranks(pit_stops, races):
    assert rows_of(laps.fastest_pit_stops_by_season(pit_stops, races)) == [
        (2020, 1, 1, 1, 22000, 3), (2020, 1, 1, 2, 21000, 1), (2020, 1, 2, 1, 21000, 1)]


def test_pit_stop_strategy_counts_cars_without_stops(spark, pit_stops):
    results = spark.createDataFrame([(1, 1, 2, NEW), (1, 2, 1, NEW), (1, 3, None, NEW), (1, 4, 3, NEW)],
                                    "raceId int, driverId int, position int, file_date string")
    assert rows_of(laps.pit_stop_strategy(pit_stops, results)) == [
        (1, 0, 1, 1, 3, 3.0), (1, 1, 1, 1, 1, 1.0), (1, 2, 2, 1, 2, 2.0)]


def test_qualifying_takes_the_later_session_on_ties_and_only_whole_times(spark):
    rows = [(1, 1, 1, "1:31.000", "1:30.500", "1:30.500", NEW), (2, 1, 2, "1:32.000", "\\N", None, NEW),
            (3, 1, 3, "DNF", "1:61.000", "1:30.100\n", NEW)]
    qualifying = spark.createDataFrame(
        rows, "qualifyId int, raceId int, driverId int, q1 string, q2 string, q3 string, file_date string")
    assert rows_of(laps.qualifying_best_times(qualifying)) == [
        (1, 1, 1, 90500, "q3"), (2, 1, 2, 92000, "q1"), (3, 1, 3, None, None)]


@pytest.fixture(scope="module")
def scored(spark):
    """Ada and Ben share the best mean score of those with two finishes."""
    rows = [(2019, "Ada", 10), (2020, "Ada", 8), (2020, "Ben", 9), (2020, "Ben", 9), (2020, "Cal", 5), (2021, "Cal", 5),
            (2021, "Dee", 10)]
    return spark.createDataFrame(rows, "race_year int, driver_name string, calculated_points int")


def test_equal_means_share_a_rank_and_the_next_rank_is_skipped(scored):
    ranked = analysis.ranked_dominance(scored, "driver_name", 2, "driver_rank")
    assert rows_of(ranked.select("driver_name", "driver_rank")) == [("Ada", 1), ("Ben", 1), ("Cal", 3)]


def test_season_trend_includes_ties_at_the_edge(scored):
    assert [tuple(row) for row in analysis.season_trend(scored, "driver_name", 2, 1).collect()] == [
        (2019, "Ada", 1, 10, 10.0), (2020, "Ben", 2, 18, 9.0), (2020, "Ada", 1, 8, 8.0)]


def test_season_range_may_have_one_end(scored):
    names = lambda **years: [row.driver_name for row in analysis.dominance(scored, "driver_name", 1, **years).collect()]
    assert names(first_year=2020) == ["Dee", "Ben", "Ada", "Cal"]
    assert names(last_year=2019) == ["Ada"]
    assert names(first_year=2020, last_year=2020) == ["Ben", "Ada", "Cal"]
