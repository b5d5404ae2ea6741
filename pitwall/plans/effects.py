"""How much of the finishing scores is due to drivers, and how much to their teams' cars.

A start's score is explained as a mean, plus an effect of the driver, plus an effect of
the team in that season. Effects are drawn towards 0, so a driver with few starts stays
near the mean. With the teams' effects given, every driver's follows from that driver's
own starts. Only the teams' effects need solving for, one number per team and season,
by conjugate gradients: each step is one pass over the drivers' careers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.deliveries import latest_per_key
from pitwall.plans.laps import race_seasons
from pitwall.session import stored

#: Weight of the squared effects against the squared errors, in starts.
PENALTY = 10.0


def scored_starts(results: DataFrame, races: DataFrame) -> DataFrame:
    """Current starts, repeats once, with driver, team, season and score (0 outside the top ten)."""
    current = latest_per_key(results, ["raceId"]).where("driverId is not null and constructorId is not null").distinct()
    score = F.when(F.col("position") <= 10, position_score(F.col("position"))).otherwise(0)
    return current.join(race_seasons(races).where("race_year is not null"), F.col("raceId") == F.col("__race")).select(
        "driverId", "constructorId", "race_year", score.cast("long").alias("score"))


def _over_careers(careers: DataFrame, length: int, driver_value: Callable) -> np.ndarray:
    """Sum of every driver's value, drawn towards 0, over the places of that driver's starts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length)
        for starts, score, places, counts in map(_columns, batches):
            if len(starts):
                shares = driver_value(starts, score, places.flat, counts.flat, places.first) / (starts + PENALTY)
                sums += np.bincount(places.flat, np.repeat(shares, places.sizes) * counts.flat, length)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(sums)], names=["place", "total"])

    totals = careers.select("starts", "score", "places", "counts").mapInArrow(add_up, "place long, total double")
    found = np.zeros(length)
    for row in totals.groupBy("place").agg(F.sum("total").alias("total")).collect():  # one row per team and season
        found[row["place"]] = row["total"]
    return found


class _Lists:
    """A column of non-empty lists: all values in a row, and where each list starts."""

    def __init__(self, column: pa.Array) -> None:
        self.flat = column.flatten().to_numpy(zero_copy_only=False)
        self.sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        self.first = np.cumsum(self.sizes) - self.sizes


def _columns(batch: pa.RecordBatch) -> tuple:
    return (*(batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)), *(_Lists(batch.column(i)) for i in (2, 3)))


def _fitted(effects: np.ndarray) -> Callable:
    """What the mean and the teams' effects alone explain of each driver's scores."""
    return lambda starts, score, places, counts, first: np.add.reduceat(effects[places] * counts, first)


def _solve(careers: DataFrame, starts: np.ndarray, scores: np.ndarray, tolerance: float) -> np.ndarray:
    """The mean, followed by the effect of every team and season, by conjugate gradients."""

    def apply(effects: np.ndarray) -> np.ndarray:
        own = starts * (effects + effects[0]) + PENALTY * effects
        own[0] = starts @ effects
        return own - _over_careers(careers, len(starts), _fitted(effects))

    scale = starts + PENALTY
    effects = np.zeros(len(starts))
    rest = scores - _over_careers(careers, len(starts), lambda starts, score, *_: score)
    step = rest / scale
    size = first = rest @ step
    for _ in range(10 * len(starts)):
        if size <= tolerance**2 * first:
            break
        moved = apply(step)
        length = size / (step @ moved)
        effects, rest = effects + length * step, rest - length * moved
        before, size = size, rest @ (rest / scale)
        step = rest / scale + size / before * step
    return effects


def driver_team_effects(results: DataFrame, races: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Score of every driver in an average car, and of every team's season with an average driver.

    Returns ``kind`` (driver or team), ``id``, ``year`` (null for drivers), ``starts`` and
    ``score``. The driver program holds one number per team and season, never one per
    driver or start.
    """
    spark = results.sparkSession
    cells = scored_starts(results, races).groupBy("driverId", "constructorId", "race_year").agg(
        F.count("*").alias("n"), F.sum("score").alias("score"))
    cells = stored(cells, "driver-team-starts")
    teams = sorted(cells.groupBy("constructorId", "race_year").agg(F.sum("n"), F.sum("score")).collect())
    empty = spark.createDataFrame([], "kind string, id long, year int, starts long, score double")
    if not teams:
        return empty
    # Place 0 stands for the mean, to which every start belongs.
    places = spark.createDataFrame([(*team[:2], place) for place, team in enumerate(teams, 1)], "constructorId long, race_year int, place long")
    listed = F.collect_list(F.struct("place", "n"))
    careers = (cells.join(F.broadcast(places), ["constructorId", "race_year"])
               .groupBy("driverId").agg(F.sum("n").alias("starts"), F.sum("score").alias("score"), listed.alias("teams"))
               .select("driverId", "starts", "score", F.concat(F.array(F.lit(0).cast("long")), F.col("teams.place")).alias("places"),
                       F.concat(F.array("starts"), F.col("teams.n")).alias("counts")))
    careers = stored(careers, "driver-careers")
    starts, scores = np.array([team[2:] for team in teams], dtype=float).T
    effects = _solve(careers, np.append(starts.sum(), starts), np.append(scores.sum(), scores), tolerance)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, score, places, counts = _columns(batch)
            if len(starts):
                own = (score - _fitted(effects)(starts, score, places.flat, counts.flat, places.first)) / (starts + PENALTY)
                yield pa.RecordBatch.from_arrays([batch.column(4), batch.column(0), pa.array(effects[0] + own)], names=["id", "starts", "score"])

    drivers = careers.select("starts", "score", "places", "counts", "driverId").mapInArrow(rate, "id long, starts long, score double")
    rated = [("team", *team[:3], float(effects[0] + effect)) for team, effect in zip(teams, effects[1:])]
    return drivers.select(F.lit("driver").alias("kind"), "id", F.lit(None).cast("int").alias("year"), "starts", "score").unionByName(
        spark.createDataFrame(rated, empty.schema))
