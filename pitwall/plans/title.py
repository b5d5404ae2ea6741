"""Title chances in an unfinished season, by playing its remaining races many times.

Each race to come is taken to end like one of the season's held races, drawn at random.
Drivers so far behind that they can't matter are set aside first, by a proven bound, so
the seasons are played with contenders only, however many drivers there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_per_key
from pitwall.plans.laps import race_seasons
from pitwall.session import stored

#: How often the rest of the season is played. Chances are then off by 0.0035 on average at most.
SEASONS = 20_000
#: Batches in which they are played, each by one task.
BATCHES = 40
#: Largest chance that any driver set aside would have ended in the top three.
OVERLOOKED = 0.001


def season_points(results: DataFrame, races: DataFrame, season: int) -> DataFrame:
    """Points per held race and driver of a season; ``driverId`` may be null."""
    own = race_seasons(races).where(F.col("race_year") == season).select(F.col("__race").alias("raceId"))
    rows = latest_per_key(results.join(own, "raceId", "left_semi"), ["raceId"]).distinct()
    return rows.groupBy("raceId", "driverId").agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"))


def _contenders(totals: DataFrame, held: int, to_come: int) -> DataFrame:
    """Drivers that can still end in the top three, apart from a chance of ``OVERLOOKED`` in all.

    A driver in the top three is level with or ahead of one of the three expected to lead.
    Bernstein's inequality bounds that chance by the expected gap, the spread of points and
    the most points a race brings.
    """
    mean = F.col("points") / held
    spread = F.sqrt(F.greatest(F.col("squares") / held - mean * mean, F.lit(0.0)))
    expected = totals.select("driverId", "points", "most", (F.col("points") + to_come * mean).alias("expected"), spread.alias("spread"))
    leaders = expected.orderBy(F.desc("expected"), "driverId").limit(3).collect()
    if len(leaders) < 3:
        return expected.select("driverId", "points")
    drivers, most = expected.agg(F.count("*"), F.max("most")).first()
    gap = leaders[-1].expected - F.col("expected")
    variance = to_come * (F.col("spread") + max(leader.spread for leader in leaders)) ** 2
    chance = 3 * F.exp(-gap * gap / (2 * (variance + 2 * most * gap / 3)))
    return expected.where((gap <= 0) | (chance > OVERLOOKED / drivers)).select("driverId", "points")


def _play(season: pd.DataFrame, held: int, to_come: int) -> pd.DataFrame:
    """How often each driver ends first and in the top three, in one batch of played seasons.

    ``season`` holds the points of every driver in every held race that brought any, and the
    total so far in a row without a race. Races to come are counted by the held race they
    end like, so a season costs one pass over those points, however many races are to come.
    """
    season = season.sort_values(["driverId", "raceId"])
    total = season["raceId"].isna().to_numpy()
    drivers, so_far = season.loc[total, "driverId"].to_numpy(), season.loc[total, "points"].to_numpy()
    earned = season[~total]
    driver = np.searchsorted(drivers, earned["driverId"])
    race = np.unique(earned["raceId"], return_inverse=True)[1]
    points = earned["points"].to_numpy()
    random = np.random.default_rng(int(season["batch"].iloc[0]))
    first, top_three = np.zeros(len(drivers), dtype=int), np.zeros(len(drivers), dtype=int)
    for _ in range(SEASONS // BATCHES):
        drawn = np.bincount(random.integers(0, max(held, 1), to_come), minlength=held)
        ends = so_far + np.bincount(driver, drawn[race] * points, len(drivers))
        best = np.partition(ends, -min(3, len(ends)))[-min(3, len(ends)):]
        first += ends == best.max()
        top_three += ends >= best.min()
    return pd.DataFrame({"driverId": drivers, "first": first, "top_three": top_three})


def title_chances(results: DataFrame, races: DataFrame, season: int) -> DataFrame:
    """Points so far, title chance and top-three chance of every driver of the season's held races.

    Drivers level on points share a place. The draws of a batch start from its number, so reruns agree.
    """
    by_race = stored(season_points(results, races, season), "season-points")
    held = by_race.select("raceId").distinct()
    n_held = held.count()
    to_come = race_seasons(races).where(F.col("race_year") == season).count() - n_held
    driven = by_race.where("driverId is not null")
    totals = driven.groupBy("driverId").agg(
        F.sum("points").alias("points"), F.sum(F.col("points") * F.col("points")).alias("squares"), F.max(F.abs("points")).alias("most"))
    contenders = stored(_contenders(totals, max(n_held, 1), to_come), "contenders")

    # Every batch of seasons gets all points that contenders earned, a row per scoring car of one season.
    batches = results.sparkSession.range(BATCHES).select(F.col("id").alias("batch"))
    earned = driven.where("points != 0").join(contenders.select("driverId"), "driverId", "left_semi").select("raceId", "driverId", "points")
    so_far = contenders.select(F.lit(None).cast("long").alias("raceId"), "driverId", "points")
    placed = so_far.unionByName(earned).crossJoin(F.broadcast(batches)).repartition(BATCHES, "batch").groupBy("batch").applyInPandas(
        lambda season: _play(season, n_held, to_come), "driverId long, first long, top_three long")
    chances = placed.groupBy("driverId").agg(
        (F.sum("first") / SEASONS).alias("title"), (F.sum("top_three") / SEASONS).alias("top_three"))
    return totals.join(chances, "driverId", "left").select(
        F.col("driverId").alias("driver_id"), "points", F.coalesce("title", F.lit(0.0)).alias("title_chance"),
        F.coalesce("top_three", F.lit(0.0)).alias("top_three_chance"))
