"""Season and career reports built on current race results and standings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_copy, latest_per_key
from pitwall.operators.ranking import rank_within
from pitwall.plans.marts import _points_key
from pitwall.session import stored

ENTRY = ["driver_name", "driver_nationality", "team"]
#: Rounds of a season whose ranks are worked out together.
STRETCH = 256
#: Stands for the season of races without a year.
NO_YEAR = -1


def season_champions(driver_standings: DataFrame) -> DataFrame:
    """Driver entries ranked first in their season (ties give several rows)."""
    return (driver_standings.where(F.col("rank") == 1)
            .select("race_year", *ENTRY, "total_points", "wins"))


def constructor_champions(constructor_standings: DataFrame) -> DataFrame:
    """Teams ranked first in their season (ties give several rows)."""
    return (constructor_standings.where(F.col("rank") == 1)
            .select("race_year", "team", "total_points", "wins"))


def race_winners(race_results: DataFrame) -> DataFrame:
    """Winner rows of every race, repeats collapsed; a corrected race may show two winners."""
    return (race_results.where(F.col("position") == 1)
            .groupBy("race_id", "driver_name", "team")
            .agg(F.max("race_year").alias("race_year"), F.max("race_name").alias("race_name"),
                 F.max("points").alias("points"))
            .select("race_id", "race_year", "race_name", "driver_name", "team", "points"))


def driver_career_totals(race_results: DataFrame) -> DataFrame:
    """Seasons, starts, wins, podiums, points, first and last season per driver name."""
    return (race_results.groupBy("driver_name")
            .agg(F.countDistinct("race_year").alias("seasons"),
                 F.count(F.lit(1)).alias("starts"),
                 F.count_if(F.col("position") == 1).alias("wins"),
                 F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                 _points_key().cast("double").alias("points"),
                 F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year")))


def grid_to_finish(race_results: DataFrame) -> DataFrame:
    """Places gained from grid to finish per (season, driver, team), classified starts from the grid."""
    counted = race_results.where(F.col("position").isNotNull() & (F.col("grid") >= 1))
    gain = F.col("grid") - F.col("position")
    return (counted.groupBy("race_year", "driver_name", "team")
            .agg(F.count(F.lit(1)).alias("starts"), F.avg(gain).alias("avg_gain"),
                 F.max(gain).cast("int").alias("best_gain")))


def _null_safe_on(left_cols, right_cols):
    return [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_cols, right_cols)]


def _ranks_in_stretch(standing: pd.DataFrame) -> pd.DataFrame:
    """Rank of every score after each round of one stretch of a season.

    ``standing`` counts the entries that keep a score from round ``begin`` up to before
    round ``end`` of the stretch; a lower ``score`` number is a better one.
    """
    scores, row = np.unique(standing["score"], return_inverse=True)
    entries = np.zeros((len(scores), STRETCH + 1), dtype=np.int64)
    np.add.at(entries, (row, standing["begin"]), standing["entries"])
    np.add.at(entries, (row, standing["end"]), -standing["entries"])
    entries = entries.cumsum(axis=1)
    ahead = entries.cumsum(axis=0) - entries
    return pd.DataFrame({"season": standing["season"].iloc[0], "stretch": standing["stretch"].iloc[0],
                         "score": scores, "ranks": list((ahead[:, :STRETCH] + 1).astype(np.int32))})


def standings_after_each_round(race_results: DataFrame, races_copy: DataFrame) -> DataFrame:
    """Driver standings as they stood after every round of every season.

    An entry keeps its points from one of its races to the next, so the work is done on one
    row per entry and race. Seasons are cut into stretches of rounds; the rank of every
    score after every round of a stretch is one short list. Only the last step makes a row
    per entry and round, and those are neither shuffled nor sorted.
    """
    rounds_of = races_copy.select(F.col("race_id").alias("__rid"), "round")
    rows = (race_results.join(rounds_of, F.col("race_id") == F.col("__rid"))
            .where(F.col("round").isNotNull()))
    per_round = stored(rows.groupBy("race_year", "round", *ENTRY)
                       .agg(_points_key().alias("points"), F.count_if(F.col("position") == 1).alias("wins")), "round-points")

    # Seasons, their rounds and their scores are numbered, so that later joins compare plain numbers.
    in_season = Window.partitionBy("race_year")
    rounds = per_round.select("race_year", "round").distinct().select(
        F.coalesce("race_year", F.lit(NO_YEAR)).alias("season"), "round",
        (F.row_number().over(in_season.orderBy("round")) - 1).alias("at"), F.count("*").over(in_season).alias("rounds"))
    entry = Window.partitionBy("season", *ENTRY).orderBy("at")
    so_far = entry.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_round.withColumn("season", F.coalesce("race_year", F.lit(NO_YEAR))).join(rounds, ["season", "round"]).select(
        "season", *ENTRY, "at", F.coalesce(F.lead("at").over(entry), "rounds").cast("int").alias("until"),
        F.sum("points").over(so_far).alias("points"), F.sum("wins").over(so_far).alias("wins"))
    held = stored(held, "round-standings")
    best_first = Window.partitionBy("season").orderBy(F.desc_nulls_last("points"), F.desc("wins"))
    scores = held.select("season", "points", "wins").distinct().select(
        F.col("season").alias("__season"), F.col("points").alias("__points"), F.col("wins").alias("__wins"), F.row_number().over(best_first).alias("score"))

    stretches = F.explode(F.sequence(F.expr(f"at div {STRETCH}"), F.expr(f"(until - 1) div {STRETCH}")))
    first = F.col("stretch") * STRETCH
    standing = (held.join(scores, _null_safe_on(["season", "points", "wins"], ["__season", "__points", "__wins"]))
                .select("season", *ENTRY, "points", "wins", "score", "at", "until", stretches.alias("stretch"))
                .select("season", *ENTRY, "points", "wins", "score", "stretch", F.greatest(F.col("at") - first, F.lit(0)).cast("int").alias("begin"),
                        F.least(F.col("until") - first, F.lit(STRETCH)).cast("int").alias("end")))
    ranks = (standing.groupBy("season", "stretch", "score", "begin", "end").agg(F.count("*").alias("entries"))
             .groupBy("season", "stretch").applyInPandas(_ranks_in_stretch, "season int, stretch long, score int, ranks array<int>"))
    listed = rounds.groupBy("season", F.expr(f"cast(at div {STRETCH} as long)").alias("stretch")).agg(
        F.array_sort(F.collect_list("round")).alias("rounds"))
    after = F.explode(F.slice(F.arrays_zip("rounds", "ranks"), F.col("begin") + 1, F.col("end") - F.col("begin")))
    return (standing.join(ranks.join(listed, ["season", "stretch"]), ["season", "stretch", "score"])
            .select("season", *ENTRY, "points", "wins", after.alias("after"))
            .select(F.nullif("season", F.lit(NO_YEAR)).alias("race_year"), F.col("after.rounds").alias("round"), *ENTRY,
                    F.col("points").cast("double").alias("total_points"), F.col("wins").cast("long").alias("wins"), F.col("after.ranks").alias("rank")))


def standings_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entries of two driver standings that differ in points, wins or rank, or stand in one only."""
    entry = ["race_year", *ENTRY]
    side = lambda df, age: df.select(
        *[F.col(c).alias(f"__{age}_{c}") for c in entry], F.lit(True).alias(f"__{age}"),
        F.col("total_points").alias(f"{age}_points"), F.col("wins").alias(f"{age}_wins"), F.col("rank").alias(f"{age}_rank"))
    both = side(before, "old").join(
        side(after, "new"), _null_safe_on([f"__old_{c}" for c in entry], [f"__new_{c}" for c in entry]), "full_outer")
    figures = ("points", "wins", "rank")
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in figures]
    changed = F.col("__old").isNull() | F.col("__new").isNull() | ~(same[0] & same[1] & same[2])
    return both.where(changed).select(
        *[F.coalesce(f"__new_{c}", f"__old_{c}").alias(c) for c in entry],
        *[f"{age}_{name}" for name in figures for age in ("old", "new")])


def circuit_history(circuits: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Races hosted, season span and distinct winners per circuit of the latest copy.

    ``circuits``/``races``/``results`` are feed histories: the latest copies
    of the dimensions are used, and winners come from each race's latest
    results delivery.
    """
    circ = latest_copy(circuits).select("circuitId", "name")
    calendar = latest_copy(races).select("raceId", "year", F.col("circuitId").alias("__cid"))
    hosted = (calendar.groupBy("__cid")
              .agg(F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"),
                   F.max("year").alias("last_year")))
    current = latest_per_key(results.where(F.col("raceId").isNotNull())
                             .select("raceId", "driverId", "position", "file_date"), ["raceId"])
    winners = (current.where(F.col("position") == 1).select(F.col("raceId").alias("__race"), "driverId")
               .join(calendar, F.col("__race") == F.col("raceId"))
               .groupBy(F.col("__cid").alias("__wcid"))
               .agg(F.countDistinct("driverId").alias("winners")))
    return (circ.join(hosted, F.col("circuitId") == F.col("__cid"), "left")
            .join(winners, F.col("circuitId") == F.col("__wcid"), "left")
            .select(F.col("circuitId").alias("circuit_id"), "name",
                    F.coalesce("races", F.lit(0)).cast("long").alias("races"),
                    "first_year", "last_year",
                    F.coalesce("winners", F.lit(0)).cast("long").alias("winners")))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Races together and who finished ahead, per season, team and pair of team-mates.

    Each driver's finishing order in a race and team is its best
    ``positionOrder``; pairs are formed only inside one race and team, which
    holds a handful of cars.
    """
    current = latest_per_key(results.where(F.col("raceId").isNotNull())
                             .select("raceId", "driverId", "constructorId", "positionOrder",
                                     "file_date"), ["raceId"])
    seasons = latest_copy(races).select(F.col("raceId").alias("__race"), F.col("year").alias("race_year"))
    entries = (current.where(F.col("driverId").isNotNull() & F.col("constructorId").isNotNull())
               .groupBy("raceId", "constructorId", "driverId")
               .agg(F.min("positionOrder").alias("ord"))
               .join(seasons, F.col("raceId") == F.col("__race")))
    a = entries.select("race_year", "raceId", "constructorId", F.col("driverId").alias("driver_a"),
                       F.col("ord").alias("ord_a"))
    b = entries.select(F.col("raceId").alias("__r"), F.col("constructorId").alias("__c"),
                       F.col("driverId").alias("driver_b"), F.col("ord").alias("ord_b"))
    pairs = a.join(b, (F.col("raceId") == F.col("__r")) & (F.col("constructorId") == F.col("__c"))
                   & (F.col("driver_a") < F.col("driver_b")))
    return (pairs.groupBy("race_year", F.col("constructorId").alias("constructor_id"),
                          "driver_a", "driver_b")
            .agg(F.count(F.lit(1)).alias("races"),
                 F.count_if(F.col("ord_a") < F.col("ord_b")).alias("a_ahead"),
                 F.count_if(F.col("ord_b") < F.col("ord_a")).alias("b_ahead")))


def constructor_reliability(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Starts, unclassified finishes and their share per team and season.

    Current results (per race, the latest delivery's rows), season from the
    latest races copy and team name from the latest constructors copy. A start
    is unclassified when it has no finishing position (retired, disqualified,
    withdrawn, not classified or failed to qualify).
    """
    current = latest_per_key(results.where(F.col("raceId").isNotNull())
                             .select("raceId", "constructorId", "position", "file_date"), ["raceId"])
    seasons = latest_copy(races).select(F.col("raceId").alias("__race"), F.col("year").alias("race_year"))
    teams = latest_copy(constructors).select(F.col("constructorId").alias("__team"),
                                             F.col("name").alias("team"))
    rows = (current.join(seasons, F.col("raceId") == F.col("__race"))
            .join(teams, F.col("constructorId") == F.col("__team")))
    return (rows.groupBy("race_year", F.col("constructorId").alias("constructor_id"), "team")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count_if(F.col("position").isNull()).alias("unclassified"))
            .withColumn("unclassified_share", F.col("unclassified") / F.col("starts")))


def qualifying_to_race_gain(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained from qualifying position to finishing position, per driver and season.

    Current qualifying and results rows (per race, the latest delivery of each
    feed) are matched on race and driver; only classified finishes with a
    qualifying position count. A driver with several rows in one race keeps
    their best qualifying and best finishing position.
    """
    quali = (latest_per_key(qualifying.select("raceId", "driverId", "position", "file_date"), ["raceId"])
             .where(F.col("position").isNotNull() & F.col("driverId").isNotNull())
             .groupBy("raceId", "driverId").agg(F.min("position").alias("quali_position")))
    finish = (latest_per_key(results.where(F.col("raceId").isNotNull())
                             .select("raceId", "driverId", "position", "file_date"), ["raceId"])
              .where(F.col("position").isNotNull() & F.col("driverId").isNotNull())
              .groupBy(F.col("raceId").alias("__r"), F.col("driverId").alias("__d"))
              .agg(F.min("position").alias("finish_position")))
    seasons = latest_copy(races).select(F.col("raceId").alias("__race"), F.col("year").alias("race_year"))
    gain = F.col("quali_position") - F.col("finish_position")
    return (quali.join(finish, (F.col("raceId") == F.col("__r")) & (F.col("driverId") == F.col("__d")))
            .join(seasons, F.col("raceId") == F.col("__race"))
            .groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("races"), F.avg(gain).alias("avg_gain"),
                 F.max(gain).cast("int").alias("best_gain"), F.min(gain).cast("int").alias("worst_gain")))
