"""Driver strengths equal a dense solution, and title chances equal playing out every possible season."""

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest

from pitwall.plans import strength, title
from pitwall.plans.tables import FeedTables
from tests.fixtures import D1, D2

RESULT = "resultId long, raceId long, driverId long, position int, points float, file_date string"
RACE = "raceId long, year int, file_date string"


def strengths_densely(rows):
    """Strength per driver by Newton's method on whole matrices."""
    newest, places = {}, defaultdict(dict)
    for row in rows:
        if row.raceId is not None:
            newest[row.raceId] = max(row.file_date, newest.get(row.raceId, ""))
    for row in rows:
        if None not in (row.raceId, row.driverId, row.position) and row.file_date == newest[row.raceId]:
            race = places[row.raceId]
            race[row.driverId] = min(row.position, race.get(row.driverId, row.position))
    won = [(a, b) for race in places.values() for a, b in itertools.permutations(race, 2) if race[a] < race[b]]
    drivers = sorted({driver for duel in won for driver in duel})
    first, second = np.searchsorted(drivers, np.array(won).T)
    level = np.zeros(len(drivers))
    for _ in range(15):
        upset = 1 / (1 + np.exp(level[first] - level[second]))
        slope = np.bincount(first, upset, len(drivers)) - np.bincount(second, upset, len(drivers)) - level
        curve, shared = np.eye(len(drivers)), upset * (1 - upset)
        for i, j, sign in ((first, first, 1), (second, second, 1), (first, second, -1), (second, first, -1)):
            np.add.at(curve, (i, j), sign * shared)
        level += np.linalg.solve(curve, slope)
    return dict(zip(drivers, np.exp(level))), won


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_strengths_equal_a_dense_solution(spark, data_root, data_set):
    results = FeedTables(spark, os.path.join(data_root, data_set)).raw("results")
    rows = strength.driver_strength(results).collect()
    expected, won = strengths_densely(results.collect())
    assert {row.driver_id for row in rows} == set(expected) and len(rows) == len(expected)
    assert all(abs(row.strength / expected[row.driver_id] - 1) < 1e-6 for row in rows)
    for row in rows:
        assert row.duels_won == sum(row.driver_id == a for a, _ in won)
        assert row.duels == sum(row.driver_id in duel for duel in won)


def test_drivers_without_duels_have_no_strength(spark):
    alone = spark.createDataFrame([(1, 1, 1, 1, 9.0, D1), (2, 2, 1, 1, 9.0, D1), (3, 2, 2, 1, 9.0, D1), (4, 2, 3, None, 0.0, D1)], RESULT)
    assert strength.driver_strength(alone).collect() == []
    # One win each: equally strong, with nothing to solve.
    even = spark.createDataFrame([(1, 1, 1, 1, 9.0, D1), (2, 1, 2, 2, 6.0, D1), (3, 2, 1, 2, 6.0, D1), (4, 2, 2, 1, 9.0, D1)], RESULT)
    assert sorted(map(tuple, strength.driver_strength(even).collect())) == [(1, 2, 1, 1.0), (2, 2, 1, 1.0)]


def played_out(races, to_come):
    """Title and top-three chance per driver over every way the rest of the season can go."""
    drivers = sorted({driver for race in races for driver in race})
    chances = {driver: [0.0, 0.0] for driver in drivers}
    for drawn in itertools.product(races, repeat=to_come):
        ends = {driver: sum(race.get(driver, 0) for race in (*races, *drawn)) for driver in drivers}
        for driver in drivers:
            ahead = sum(points > ends[driver] for points in ends.values())
            chances[driver][0] += (ahead == 0) / len(races) ** to_come
            chances[driver][1] += (ahead <= 2) / len(races) ** to_come
    return chances


@pytest.mark.parametrize("to_come", [0, 1, 4])
def test_chances_equal_all_possible_seasons(spark, to_come):
    held = [{1: 10, 2: 6, 3: 4, 4: 0}, {2: 10, 3: 6, 5: 4.5}, {1: 6, 4: 10, 3: 4, 6: 0}]
    rows = [(100 * race + driver, race, driver, None, float(points), D2) for race, cars in enumerate(held) for driver, points in cars.items()]
    rows += [rows[0], (900, 0, 3, 1, 50.0, D1), (901, 1, None, 1, 50.0, D2), (902, 50, 3, 1, 50.0, D2)]  # repeated, replaced, nobody's, another season's
    calendar = [(race, 2021, D2) for race in range(3 + to_come)] + [(50, 2020, D2), (60, 2021, D1)]
    results, races = spark.createDataFrame(rows, RESULT), spark.createDataFrame(calendar, RACE)
    found = {row.driver_id: row for row in title.title_chances(results, races, 2021).collect()}
    expected = played_out(held, to_come)
    assert set(found) == set(expected)
    for driver, (first, top_three) in expected.items():
        assert found[driver].points == sum(race.get(driver, 0) for race in held)
        assert abs(found[driver].title_chance - first) < (0.02 if to_come else 1e-9)
        assert abs(found[driver].top_three_chance - top_three) < (0.02 if to_come else 1e-9)


def test_hopeless_drivers_are_set_aside(spark):
    """Drivers far behind are not simulated, and still get a row."""
    rows = [(100 * race + driver, race, driver, None, 25.0 - 5 * driver if driver < 4 else 0.1, D1) for race in range(20) for driver in range(60)]
    results = spark.createDataFrame(rows, RESULT)
    races = spark.createDataFrame([(race, 2021, D1) for race in range(25)], RACE)
    found = {row.driver_id: row for row in title.title_chances(results, races, 2021).collect()}
    assert len(found) == 60 and found[0].title_chance == 1 and found[2].top_three_chance == 1 and found[30].top_three_chance == 0


def test_no_race_held_gives_no_chances(spark):
    races = spark.createDataFrame([(1, 2021, D1)], RACE)
    assert title.title_chances(spark.createDataFrame([], RESULT), races, 2021).collect() == []


def test_a_long_season_is_played_to_its_end(spark):
    """Two drivers win in turn, with thousands of races to come: either may take the title."""
    rows = [(race, race, 1 + race % 2, None, 10.0, D1) for race in range(100)]
    races = spark.createDataFrame([(race, 2021, D1) for race in range(20_000)], RACE)
    found = title.title_chances(spark.createDataFrame(rows, RESULT), races, 2021).collect()
    assert len(found) == 2 and all(abs(row.title_chance - 0.5) < 0.02 and row.top_three_chance == 1 for row in found)
