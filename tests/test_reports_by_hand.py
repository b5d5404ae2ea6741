"""Hand-computed season reports and data checks (all names and values are made up)."""

import datetime as dt

import pytest

from pitwall import jobs
from pitwall.plans import quality
from tests.fixtures import D1, D2, D3, golden_tables, write_landed


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_landed(golden_tables(spark), str(tmp_path_factory.mktemp("golden-reports")))


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


EXPECTED = {
    jobs.season_champions: [(2020, "Ana Reyes", "X", "Apex", 10.0, 1), (2021, "Bo Lind", "Y", "Borealis", 16.0, 1)],
    jobs.constructor_champions: [(2020, "Borealis", 20.0, 0), (2021, "Borealis", 22.0, 1)],
    jobs.race_winners: [
        (1, 2020, "Alpha GP", "Ana Reyes", "Apex", 10.0), (3, 2021, "Alpha GP", "Ana Reyes", "Apex", 10.0),
        (4, 2021, "Beta GP", "Bo Lind", "Borealis", 10.0)],
    jobs.driver_career_totals: [
        ("Ana Reyes", 2, 4, 2, 3, 26.0, 2020, 2021), ("Bo Lind", 2, 4, 1, 4, 26.0, 2020, 2021),
        ("Cy Okoro", 1, 2, 0, 2, 10.0, 2020, 2020), ("Di Marsh", 1, 2, 0, 0, 0.5, 2020, 2020)],
    jobs.grid_to_finish: [
        (2020, "Ana Reyes", "Apex", 1, 0.0, 0), (2020, "Bo Lind", "Borealis", 2, -1.5, -1),
        (2020, "Cy Okoro", "Borealis", 2, -1.5, -1), (2020, "Di Marsh", "Apex", 2, -9.5, -9),
        (2021, "Ana Reyes", "Apex", 1, 0.0, 0), (2021, "Ana Reyes", "Borealis", 1, -1.0, -1),
        (2021, "Bo Lind", "Borealis", 2, -0.5, 0)],
    jobs.circuit_history: [(1, "Circuit One", 2, 2020, 2021, 1), (2, "Circuit Two", 2, 2020, 2021, 1)],
    jobs.teammate_head_to_head: [
        (2020, 1, 1, 4, 2, 1, 1), (2020, 2, 2, 3, 2, 1, 1), (2021, 1, 1, 99, 1, 1, 0), (2021, 2, 1, 2, 1, 0, 1)],
    jobs.constructor_reliability: [
        (2020, 1, "Apex", 5, 1, 0.2), (2020, 2, "Borealis", 4, 0, 0.0), (2021, 1, "Apex", 2, 0, 0.0),
        (2021, 2, "Borealis", 3, 0, 0.0)],
    jobs.results_rows_per_race: [(1, 4, D1), (2, 4, D1), (3, 3, D2), (4, 2, D3), (5, 1, D1)],
    jobs.race_redeliveries: [],
    jobs.late_arrivals: [],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, golden_dir, job):
    assert rows_of(job(spark, golden_dir)) == EXPECTED[job]


def test_standings_after_the_first_round(spark, golden_dir):
    first = jobs.standings_after_each_round(spark, golden_dir).where("race_year = 2020 and round = 1")
    assert rows_of(first.select("driver_name", "total_points", "wins", "rank")) == [
        ("Ana Reyes", 10.0, 1, 1), ("Bo Lind", 6.0, 0, 2), ("Cy Okoro", 4.0, 0, 3), ("Di Marsh", 0.0, 0, 4)]


def test_first_broken_rule_is_named(spark):
    rows = [(1, 1, 1, 1, 1, 10.0, D1), (2, None, 1, 1, 0, -1.0, D1), (3, 1, 1, 1, 0, -1.0, D1), (4, 1, 1, 1, 2, -1.0, D1),
            (5, 1, 1, 1, 2, None, D1)]
    results = spark.createDataFrame(rows, "resultId int, raceId int, driverId int, constructorId int, positionOrder int, "
                                          "points double, file_date string")
    loadable, quarantined = quality.split_results(results)
    assert [row.resultId for row in loadable.collect()] == [1]
    assert rows_of(quarantined.select("result_id", "rule")) == [
        (2, "null key"), (3, "bad order"), (4, "bad points"), (5, "bad points")]


def test_driver_changes_and_namesakes(spark):
    born = dt.date(1990, 1, 1)
    rows = [(1, "lee", None, "LEE", ("Kim", "Lee"), born, "X", "u", D1), (1, "lee", 5, "KLE", ("Kim", "Lee"), born, "X", "u", D2),
            (2, "lee2", 6, "LE2", ("Kim", "Lee"), born, "Y", "u", D2)]
    drivers = spark.createDataFrame(
        rows, "driverId int, driverRef string, number int, code string, name struct<forename: string, surname: string>, "
              "dob date, nationality string, url string, file_date string")
    assert rows_of(quality.driver_changes(drivers)) == [
        (1, D2, "code", "LEE", "KLE"), (1, D2, "number", None, "5"), (2, D2, "new", None, None)]
    assert rows_of(quality.namesake_drivers(drivers)) == [("Kim Lee", [1, 2], 2)]


def test_repeated_laps_name_their_files(spark):
    laps = spark.createDataFrame([(1, 1, 1, "b.csv", D1), (1, 1, 1, "a.csv", D1), (1, 1, 2, "a.csv", D1), (1, 1, 2, "a.csv", D2)],
                                 "raceId int, driverId int, lap int, source_file string, file_date string")
    assert rows_of(quality.duplicate_lap_rows(laps)) == [(1, 1, 1, D1, 2, ["a.csv", "b.csv"])]


def test_races_sent_late_or_again(spark):
    races = spark.createDataFrame([(1, dt.date(2021, 3, 20), D3), (2, dt.date(2021, 3, 20), D3)],
                                  "raceId int, date date, file_date string")
    results = spark.createDataFrame([(1, D1), (1, D3), (1, D3), (2, D2)], "raceId int, file_date string")
    assert rows_of(quality.late_arrivals(races, {"results": results}, [D1, D2, D3])) == [
        ("results", 2, dt.date(2021, 3, 20), D1, D2)]
    assert rows_of(quality.race_redeliveries(results)) == [(1, 2, D1, D3, 1, 2)]
