"""Standings after every round of long seasons (drivers and points are made up)."""

from collections import defaultdict

from pitwall.plans import reports

RESULT = "race_id long, race_year int, driver_name string, driver_nationality string, team string, points float, position int"


def _season(spark, rounds):
    """Five drivers in turn: two start each race, and one of them wins it."""
    rows = [(race, year, f"driver {(race + place) % 5}", None, "team", 10.0 / place, place)
            for year in (2020, None) for race in range(rounds) for place in (1, 2)]
    calendar = spark.createDataFrame([(race, 2 * race) for race in range(rounds)], "race_id long, round int")
    return reports.standings_after_each_round(spark.createDataFrame(rows, RESULT), calendar)


def test_every_round_of_a_long_season(spark):
    rounds = 2 * reports.STRETCH + 3
    found = _season(spark, rounds)
    expected, points, wins = {}, defaultdict(float), defaultdict(int)
    for race in range(rounds):
        for place in (1, 2):
            points[f"driver {(race + place) % 5}"] += 10.0 / place
            wins[f"driver {(race + place) % 5}"] += place == 1
        for driver in points:
            better = sum((points[other], wins[other]) > (points[driver], wins[driver]) for other in points)
            expected[2 * race, driver] = (points[driver], wins[driver], better + 1)
    for year in (2020, None):
        assert {(row["round"], row.driver_name): (row.total_points, row.wins, row["rank"]) for row in found.collect() if row.race_year == year} == expected


def test_rows_per_entry_and_round_are_not_shuffled(spark, capsys):
    """The result grows with entries times rounds, so nothing but its output may."""
    _season(spark, 3).explain()
    plan = capsys.readouterr().out
    last_step = plan[:plan.index("Generate explode")]
    assert "Exchange" not in last_step and "Sort" not in last_step
