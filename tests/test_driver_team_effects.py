"""The split of scores into drivers and teams equals a dense solution of the same equations."""

import os

import numpy as np
import pytest

from pitwall import jobs
from pitwall.plans import effects


def solved_densely(starts):
    """Score per driver and per team and season, from the normal equations of all starts."""
    keys = lambda start: [("driver", start.driverId, None), ("team", start.constructorId, start.race_year)]
    places = {key: place for place, key in enumerate(dict.fromkeys(key for start in starts for key in keys(start)), 1)}
    matrix, right = np.diag([0.0, *[10.0] * len(places)]), np.zeros(len(places) + 1)
    for start in starts:
        own = [0, *(places[key] for key in keys(start))]
        matrix[np.ix_(own, own)] += 1
        right[own] += start.score
    found = np.linalg.solve(matrix, right)
    return {key: found[0] + found[place] for key, place in places.items()}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_effects_equal_a_dense_solution(spark, data_root, data_set):
    folder = os.path.join(data_root, data_set)
    feeds = jobs.FeedTables(spark, folder)
    starts = effects.scored_starts(feeds.raw("results"), feeds.raw("races")).collect()
    rows = jobs.driver_team_effects(spark, folder).collect()
    expected = solved_densely(starts)
    assert {(row.kind, row.id, row.year) for row in rows} == set(expected) and len(rows) == len(expected)
    assert all(abs(row.score - expected[row.kind, row.id, row.year]) < 1e-7 for row in rows)
    for kind in ("driver", "team"):
        assert sum(row.starts for row in rows if row.kind == kind) == len(starts)


def test_no_starts_give_no_effects(spark, sf0001):
    feeds = jobs.FeedTables(spark, sf0001)
    assert effects.driver_team_effects(feeds.raw("results").where("false"), feeds.raw("races")).collect() == []
