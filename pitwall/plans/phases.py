"""Phases of a race: where the pace of the whole field changes, as behind a safety car or in rain.

A lap number's pace is the median lap time of all cars on it, against the race's usual
one. Splitting the laps into phases costs a fixed amount per phase, so a phase must explain
more than it costs. The best split is found exactly, race by race, on one row per lap number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.deliveries import dealt_out, latest_per_key

#: What a phase costs, in squared deviations from its mean pace.
PHASE_COST = 0.01


def best_split(pace: np.ndarray, cost: float = PHASE_COST) -> list[int]:
    """Where the phases begin that make squared deviations plus the cost of phases smallest."""
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (pace - pace.mean(), (pace - pace.mean()) ** 2))
    least, begins = np.zeros(len(pace) + 1), np.zeros(len(pace) + 1, dtype=int)
    for end in range(1, len(pace) + 1):
        start = np.arange(end)
        total = least[:end] + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start) + cost
        begins[end] = total.argmin()
        least[end] = total[begins[end]]
    found, end = [], len(pace)
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def _phases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The phases of races, each given as a row with its lap numbers in order and their times."""
    for races in batches:
        found = []
        for race_id, laps, ms in zip(races["race_id"], races["lap"], races["ms"]):
            pace = ms / np.median(ms)
            begins = best_split(pace)
            ends = [*begins[1:], len(pace)]
            found += [(race_id, phase, laps[begin], laps[end - 1], pace[begin:end].mean()) for phase, (begin, end) in enumerate(zip(begins, ends), 1)]
        yield pd.DataFrame(found, columns=["race_id", "phase", "first_lap", "last_lap", "pace"])


def race_phase_changes(lap_times: DataFrame) -> DataFrame:
    """Every phase of every race with its laps and its pace (1.3 is 30% slower than usual)."""
    current = latest_per_key(lap_times, ["raceId"]).where("raceId is not null and lap is not null and milliseconds >= 1")
    laps = (dealt_out(current.select("raceId", "driverId", "lap", "milliseconds"), lap_times, "raceId")
            .groupBy(F.col("raceId").alias("race_id"), "driverId", "lap").agg(F.min("milliseconds").alias("ms")))
    field = laps.groupBy("race_id", "lap").agg(F.median("ms").alias("ms"))
    races = field.groupBy("race_id").agg(F.array_sort(F.collect_list(F.struct("lap", "ms"))).alias("laps"))
    return races.select("race_id", "laps.lap", "laps.ms").mapInPandas(_phases, "race_id long, phase int, first_lap int, last_lap int, pace double")
