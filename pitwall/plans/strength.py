"""One scale for the drivers of all eras, from who finished ahead of whom.

Every two classified cars of a race fight a duel. A driver of strength a beats one of
strength b with probability a / (a + b); the strengths that make all duels most likely,
drawn towards 1, are found by Newton's method. Each of its steps is itself found by
conjugate gradients. Strengths stay in tables, one row per driver, and every step
joins them to the duels, so nothing here grows with the drivers but those tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pitwall.operators.deliveries import latest_per_key
from pitwall.session import stored

#: Conjugate gradients stop at this share of the first error; Newton's steps follow up the rest.
ROUGHLY = 0.03
#: Sums over all drivers that a step needs, taken while its table is written.
SUMS = {"error": "rest * rest / diagonal", "bend": "step * bent", "both": "rest * bent / diagonal", "bent": "bent * bent / diagonal"}


def duels(results: DataFrame) -> DataFrame:
    """Duels ``won`` and ``lost`` by ``driver`` against ``other``, for every two drivers who fought any."""
    places = (latest_per_key(results, ["raceId"]).where("raceId is not null and driverId is not null and position is not null")
              .groupBy("raceId", F.col("driverId").alias("driver")).agg(F.min("position").alias("position")))
    behind = places.select("raceId", F.col("driver").alias("other"), F.col("position").alias("behind"))
    won = places.join(behind, "raceId").where("position < behind").groupBy("driver", "other").agg(F.count("*").alias("won"))
    lost = won.select(F.col("other").alias("driver"), F.col("driver").alias("other"), F.lit(0).cast("long").alias("won"), F.col("won").alias("lost"))
    return won.withColumn("lost", F.lit(0).cast("long")).unionByName(lost).groupBy("driver", "other").agg(
        F.sum("won").alias("won"), F.sum("lost").alias("lost"))


def _newton_step(drivers: DataFrame, weights: DataFrame) -> DataFrame:
    """How far each driver's log strength should move: ``driver`` and ``move``.

    ``drivers`` holds the slope of the likelihood (``rest``) and its curvature (``diagonal``)
    per driver; ``weights`` the curvature that two drivers share.
    """
    state = drivers.select("driver", "diagonal", "rest", (F.col("rest") / F.col("diagonal")).alias("step"), F.lit(0.0).alias("move"))
    first = None
    while True:
        others = state.select(F.col("driver").alias("other"), F.col("step").alias("other_step"))
        pulled = weights.join(others, "other").groupBy("driver").agg(F.sum(F.col("weight") * F.col("other_step")).alias("pulled"))
        state = state.join(pulled, "driver").withColumn("bent", F.expr("diagonal * step - pulled")).drop("pulled")
        sums = Observation()
        state = stored(state.observe(sums, *(F.expr(f"sum({term})").alias(name) for name, term in SUMS.items())), "strength-step")
        error, bend, both, bent = (sums.get[name] for name in SUMS)
        first = error if first is None else first
        if not bend:
            return state.select("driver", "move")
        length = error / bend
        left = error - 2 * length * both + length**2 * bent
        rest = F.col("rest") - length * F.col("bent")
        state = state.select("driver", "diagonal", rest.alias("rest"), (rest / F.col("diagonal") + left / error * F.col("step")).alias("step"),
                             (F.col("move") + length * F.col("step")).alias("move"))
        if left <= ROUGHLY**2 * first:
            return state.select("driver", "move")


def driver_strength(results: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Duels, duels won and strength of every driver who fought any.

    Ends after a step that moves no log strength by more than ``tolerance``; what is then
    left to move is a small part of that.
    """
    fought = stored(duels(results), "duels")
    rated = stored(fought.groupBy("driver").agg(F.sum(F.col("won") + F.col("lost")).alias("duels"), F.sum("won").alias("won"))
                   .withColumn("level", F.lit(0.0)), "strength")
    farthest = 0.0 if rated.isEmpty() else math.inf
    while farthest > tolerance:
        level = rated.select("driver", "level")
        beaten = 1 / (1 + F.exp(F.col("level") - F.col("other_level")))
        chances = (fought.join(level, "driver").join(level.toDF("other", "other_level"), "other")
                   .select("driver", "other", "won", "lost", beaten.alias("beaten")))
        weights = stored(chances.selectExpr("driver", "other", "won * beaten - lost * (1 - beaten) as pull",
                                            "(won + lost) * beaten * (1 - beaten) as weight"), "duel-weights")
        slopes = (weights.groupBy("driver").agg(F.sum("pull").alias("pull"), F.sum("weight").alias("weight")).join(level, "driver")
                  .selectExpr("driver", "1 + weight as diagonal", "pull - level as rest"))
        moves = _newton_step(slopes, weights)
        farthest = moves.select(F.max(F.abs("move"))).first()[0]
        # A full step can overshoot. This length never does, and nears a full step as moves get small.
        length = math.log1p(2 * farthest) / (2 * farthest) if farthest else 1.0
        rated = stored(rated.join(moves, "driver").select("driver", "duels", "won", (F.col("level") + length * F.col("move")).alias("level")), "strength")
    return rated.select(F.col("driver").alias("driver_id"), "duels", F.col("won").alias("duels_won"), F.exp("level").alias("strength"))
