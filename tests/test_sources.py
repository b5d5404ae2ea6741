"""File readers against hand-written delivery files, including malformed rows.

All file contents here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from pitwall.plans import raw
from pitwall.sources.readers import read_delivery_files, validate_delivery_date
from pitwall.warehouse import Warehouse

DAY = "2021-03-21"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def raw_root(tmp_path):
    root = str(tmp_path / "raw")
    day = os.path.join(root, DAY)
    # The header names are in a different order: CSV columns bind by position.
    _write(os.path.join(day, "circuits.csv"),
           "id,ref,n,loc,country,lat,lng,alt,url\n"
           "1,alpha,Alpha Ring,\"Town, North\",Land,1.5,2.5,\\N,http://x\n"
           "2,beta,Beta Park,South,Land,3.5,4.5,12\n")
    _write(os.path.join(day, "races.csv"),
           "raceId,year,round,circuitId,name,date,time,url\n"
           "10,2020,1,1,Alpha GP,2020-03-01,14:00:00,u\n"
           "11,2020,2,9,Beta GP,2020-04-01,\\N,u\n")
    _write(os.path.join(day, "drivers.json"),
           '{"driverId": 1, "driverRef": "reyes", "number": 7, "code": "\\\\N", '
           '"name": {"forename": "Ana", "surname": "Reyes "}, "dob": "1990-01-01", "nationality": "X"}\n'
           '{"driverId": 2, "driverRef": "lind", "number": "3", "name": {"forename": "Bo"}}\n')
    _write(os.path.join(day, "results.json"),
           '{"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "points": 4.5, '
           '"position": 4.5, "time": 26.890}\n'
           "{this line is broken\n")
    _write(os.path.join(day, "pit_stops.json"),
           '[\n  {"raceId": 10, "driverId": 1, "stop": 1, "lap": 5, "duration": "22.5",\n'
           '   "milliseconds": 22500},\n  {"raceId": 10, "driverId": 2, "stop": "1", "lap": 6}\n]\n')
    _write(os.path.join(day, "lap_times", "lap_times_split_1.csv"), "10,1,1,1,1:30.100,90100\n")
    _write(os.path.join(day, "lap_times", "lap_times_split_1_resent.csv"), "10,1,1,1,1:30.100,90100\n")
    _write(os.path.join(day, "lap_times", "lap_times_split_2.csv"), "11,2,1,3,1:31.000,91000,extra\n10,2\n")
    _write(os.path.join(day, "qualifying", "q_1.json"),
           '[{"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "q1": "1:20.000"}]')
    _write(os.path.join(day, "qualifying", "q_2.json"),
           '[{"qualifyId": 2, "raceId": 10, "driverId": 2, "constructorId": 1, "q1": "DNF"},\n'
           ' {"qualifyId": 3, "raceId": 10, "driverId": 3, "constructorId": 2, "q1": ""}]')
    _write(os.path.join(day, "constructors.json"),
           '{"constructorId": 1, "constructorRef": "apex", "name": "Apex", "nationality": null}\n')
    return root


def test_csv_binds_by_position_and_keeps_text(spark, raw_root):
    rows = read_delivery_files(spark, raw_root, "circuits", DAY).orderBy("circuitId").collect()
    assert [r.circuitId for r in rows] == [1, 2]
    assert rows[0].location == "Town, North" and rows[0].alt is None and rows[0].lat == 1.5
    assert rows[1].url is None and rows[1].alt == 12
    assert all(r.file_date == DAY for r in rows)
    races = {r.raceId: r for r in read_delivery_files(spark, raw_root, "races", DAY).collect()}
    assert races[11].time == "\\N" and races[10].date == dt.date(2020, 3, 1)


def test_json_lines_nested_and_malformed(spark, raw_root):
    drivers = {r.driverId: r for r in read_delivery_files(spark, raw_root, "drivers", DAY).collect()}
    assert drivers[1].name.surname == "Reyes " and drivers[1].code == "\\N"
    assert drivers[2].number is None and drivers[2].name.surname is None
    results = read_delivery_files(spark, raw_root, "results", DAY).collect()
    assert len(results) == 2
    good = [r for r in results if r.resultId == 1][0]
    assert good.points == 4.5 and good.position is None and good.time == "26.890"
    broken = [r for r in results if r.resultId is None][0]
    assert all(v is None for k, v in broken.asDict().items() if k != "file_date")


def test_multiline_json_file_and_folder(spark, raw_root):
    stops = read_delivery_files(spark, raw_root, "pit_stops", DAY).orderBy("driverId").collect()
    assert [(r.stop, r.lap, r.milliseconds) for r in stops] == [("1", 5, 22500), ("1", 6, None)]
    quali = read_delivery_files(spark, raw_root, "qualifying", DAY).orderBy("qualifyId").collect()
    assert [(r.qualifyId, r.q1, r.source_file) for r in quali] == [
        (1, "1:20.000", "q_1.json"), (2, "DNF", "q_2.json"), (3, "", "q_2.json")]


def test_csv_folder_and_wildcard(spark, raw_root):
    laps = read_delivery_files(spark, raw_root, "lap_times", DAY).collect()
    assert len(laps) == 4
    short = [r for r in laps if r.driverId == 2 and r.raceId == 10][0]
    assert short.lap is None and short.milliseconds is None
    resent = read_delivery_files(spark, raw_root, "lap_times", DAY, file_pattern="lap_times_split_1*").collect()
    assert sorted(r.source_file for r in resent) == ["lap_times_split_1.csv", "lap_times_split_1_resent.csv"]


def test_raw_tables_over_files_in_place(spark, raw_root):
    wh = Warehouse.fresh(spark, "test-raw")
    names = ("circuits", "results", "pit_stops", "lap_times", "qualifying")
    raw.define_raw_tables(wh, raw_root, DAY, names)
    counts = dict((r.feed, r.row_count) for r in raw.raw_table_counts(wh, names).collect())
    assert counts == {"circuits": 2, "results": 2, "pit_stops": 2, "lap_times": 4, "qualifying": 3}
    spark.sql(f"DROP TABLE {wh.table('raw', 'circuits')}")
    assert os.path.exists(os.path.join(raw_root, DAY, "circuits.csv"))
    raw.define_raw_tables(wh, raw_root, DAY, ("circuits",))
    assert wh.read("raw", "circuits").count() == 2
    assert dict(wh.read("raw", "results").dtypes)["points"] == "float"


def test_delivery_dates_are_validated():
    assert validate_delivery_date("2024-02-29") == "2024-02-29"
    for bad in ("2023-02-29", "2024-3-01", "20240301", None):
        with pytest.raises(ValueError):
            validate_delivery_date(bad)
