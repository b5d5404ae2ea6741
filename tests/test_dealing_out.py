"""Rows of long histories: few per task, and shuffled once at most."""

from pitwall.operators import deliveries
from pitwall.plans import laps, stints
from tests.fixtures import D1

LAP = "raceId long, driverId long, lap int, position int, milliseconds int, time string, file_date string"


def _laps(spark, races=40):
    return spark.createDataFrame([(race, driver, lap, driver, 90_000, "1:30.000", D1) for race in range(races) for driver in (1, 2) for lap in (1, 2)], LAP)


def test_longer_histories_are_dealt_out_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "ROWS_PER_TASK", 10)
    stops = spark.createDataFrame([(0, 1, 1, 20_000, D1)], "raceId long, driverId long, lap int, milliseconds int, file_date string")
    assert laps.current_laps(_laps(spark)).rdd.getNumPartitions() == 17
    assert stints.laps_and_stops(_laps(spark), stops).rdd.getNumPartitions() == 17


def test_a_task_holds_no_more_laps_than_it_must_to_deal_them_out(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "ROWS_PER_TASK", 1)
    many = spark.range(1000)
    assert deliveries.dealt_out(many, many, "id").rdd.getNumPartitions() == 200
    monkeypatch.setattr(deliveries, "MOST_ROWS_PER_TASK", 4)
    assert deliveries.dealt_out(many, many, "id").rdd.getNumPartitions() == 251


def test_rows_for_many_parts_first_go_to_tasks_of_even_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(deliveries, "MOST_ROWS_PER_TASK", 4)
    deliveries.dealt_out(spark.range(700), spark.range(700), "id").explain()
    assert "REBALANCE" not in capsys.readouterr().out
    dealt = deliveries.dealt_out(spark.range(1000), spark.range(1000), "id")
    dealt.explain()
    assert "REBALANCE" in capsys.readouterr().out
    assert sorted(row.id for row in dealt.collect()) == list(range(1000))


def test_quantiles_of_a_long_history_equal_those_of_a_short_one(spark, monkeypatch, capsys):
    history = spark.range(4000).selectExpr(
        "id div 100 as raceId", "id % 4 as driverId", "int(id % 100 div 4) as lap", "1 as position",
        "int(80000 + id * 7919 % 1000) as milliseconds", "'1:20.000' as time", f"'{D1}' as file_date")
    short = laps.lap_time_quantiles(history).collect()
    monkeypatch.setattr(deliveries, "MOST_ROWS_PER_TASK", 10)
    long = laps.lap_time_quantiles(history)
    long.explain()
    assert "REBALANCE" in capsys.readouterr().out
    assert len(short) == 40 and sorted(long.collect()) == sorted(short)


def test_consistency_of_a_long_history_equals_that_of_a_short_one(spark, monkeypatch, capsys):
    history = spark.range(4000).selectExpr(
        "id div 100 as raceId", "id % 4 as driverId", "int(id % 100 div 4) as lap",
        "int(80000 + id % 100 div 4 % 2) as milliseconds", f"'{D1}' as file_date")
    stops = spark.createDataFrame([(0, 1, 24, 20_000, D1)], "raceId long, driverId long, lap int, milliseconds int, file_date string")
    monkeypatch.setattr(deliveries, "MOST_ROWS_PER_TASK", 10)
    spread = stints.lap_time_consistency(history, stops)
    spread.explain()
    assert "REBALANCE" in capsys.readouterr().out
    found = {(row.race_id, row.driver_id): (row.laps, round(row.stddev_ms, 6)) for row in spread.collect()}
    # 13 even and 12 odd laps; the car that stops on lap 24 has 12 of each left.
    assert found == {(race, driver): (25, 0.509902) for race in range(40) for driver in range(4)} | {(0, 1): (24, 0.510754)}


def test_only_leading_laps_are_dealt_out_for_laps_led(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(laps, "dealt_out", lambda rows, *_: dealt.append(rows.count()) or rows)
    races = spark.range(40).selectExpr("id as raceId", "2021 as year", f"'{D1}' as file_date")
    assert [tuple(row) for row in laps.laps_led(_laps(spark), races).collect()] == [(2021, 1, 80, 40)]
    assert dealt == [80]


def test_current_rows_are_found_without_a_shuffle_of_all(spark, capsys):
    deliveries.latest_per_key(spark.range(10**9).selectExpr("id as race", "'2021-03-21' as file_date"), ["race"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
