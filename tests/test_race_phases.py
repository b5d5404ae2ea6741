"""Phases of races against trying every split (lap times are made up)."""

import itertools

import numpy as np

from pitwall import jobs
from pitwall.plans import phases
from tests.fixtures import D1, D2


def cost_of(pace, begins):
    parts = [pace[begin:end] for begin, end in zip(begins, [*begins[1:], len(pace)])]
    return sum(((part - part.mean()) ** 2).sum() for part in parts) + phases.PHASE_COST * len(parts)


def test_split_is_as_good_as_the_best_of_all():
    random = np.random.default_rng(5)
    for _ in range(30):
        pace = np.repeat([1.0, 1.3, 0.95], random.integers(1, 4, 3))
        pace = pace + random.normal(0, 0.05, len(pace))
        every = ([0, *later] for n in range(len(pace)) for later in itertools.combinations(range(1, len(pace)), n))
        assert np.isclose(cost_of(pace, phases.best_split(pace)), min(cost_of(pace, begins) for begins in every))


def test_slow_laps_in_the_middle_are_a_phase(spark):
    # Laps 4 to 6 are slow for all; lap 2 of driver 1 was sent twice, and the first delivery is out of date.
    rows = [(7, driver, lap, 120_000 + driver if lap in (4, 5, 6) else 90_000 + driver, D2) for driver in (1, 2, 3) for lap in range(1, 10)]
    rows += [(7, 1, 2, 95_000, D2), (7, 1, 3, 500_000, D1), (7, 2, 12, 0, D2), (8, 1, 1, 80_000, D1), (9, 1, 1, None, D1)]
    table = spark.createDataFrame(rows, "raceId long, driverId long, lap int, milliseconds int, file_date string")
    found = sorted(tuple(row) for row in phases.race_phase_changes(table).collect())
    assert [row[:4] for row in found] == [(7, 1, 1, 3), (7, 2, 4, 6), (7, 3, 7, 9), (8, 1, 1, 1)]
    assert np.allclose([row[4] for row in found], [1, 120_002 / 90_002, 1, 1])


def test_phases_cover_every_race(spark, sf0001):
    rows = jobs.race_phase_changes(spark, sf0001).toPandas().sort_values(["race_id", "phase"])
    assert (rows.groupby("race_id")["phase"].max() == rows.groupby("race_id").size()).all()
    assert (rows["last_lap"] >= rows["first_lap"]).all()
    assert set(rows["race_id"]) == {row.raceId for row in jobs.FeedTables(spark, sf0001).raw("lap_times").where("milliseconds >= 1").select("raceId").distinct().collect()}
