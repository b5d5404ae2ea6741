"""Lap-by-lap, pit-stop and qualifying analytics over the fact feeds.

All of them start from the *current* rows of a feed: per race, the rows of
the latest delivery that carried it (a race sent again replaces its earlier
rows), with rows repeated across files counted once where a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_time_ms, wildcard_to_regex
from pitwall.operators.deliveries import dealt_out, distinct_rows_by, latest_copy, latest_per_key
from pitwall.operators.ranking import rank_within

LAP_KEY = ["raceId", "driverId", "lap"]


def current_laps(lap_times: DataFrame, require_position: bool = True, worst: int | None = None) -> DataFrame:
    """Current lap rows with a time (and a position, unless not required), one per lap.

    With ``worst``, rows behind that position are left out before anything is shuffled. Rows
    are dealt out by race, so that whatever follows per race or car needs no further shuffle.
    """
    current = latest_per_key(lap_times, ["raceId"])
    usable = F.col("milliseconds").isNotNull()
    if require_position:
        usable = usable & F.col("position").isNotNull()
    if worst is not None:
        usable = usable & (F.col("position") <= worst)
    rows = current.where(usable).select(*LAP_KEY, "position", "milliseconds", "time")
    return distinct_rows_by(dealt_out(rows, lap_times, "raceId"), LAP_KEY)


def race_seasons(races: DataFrame) -> DataFrame:
    """``raceId -> race_year`` from the latest races copy."""
    return latest_copy(races).select(F.col("raceId").alias("__race"), F.col("year").alias("race_year"))


def laps_led(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Laps and races led per driver and season."""
    leading = current_laps(lap_times, worst=1).where(F.col("position") == 1)
    return (leading.join(race_seasons(races), F.col("raceId") == F.col("__race"))
            .groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("laps_led"),
                 F.countDistinct("raceId").alias("races_led")))


def fastest_laps_per_race(lap_times: DataFrame) -> DataFrame:
    """Every (driver, lap) that set its race's fastest lap time.

    Repeated rows don't change a minimum, so it is found first and only the few winning
    rows are reduced to one per lap.
    """
    timed = latest_per_key(lap_times, ["raceId"]).where("milliseconds is not null and position is not null")
    best = timed.groupBy(F.col("raceId").alias("__race")).agg(F.min("milliseconds").alias("__best"))
    winners = timed.join(best, (F.col("raceId") == F.col("__race")) & (F.col("milliseconds") == F.col("__best")))
    return (distinct_rows_by(winners.select(*LAP_KEY, "milliseconds", "time"), LAP_KEY)
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "lap", "milliseconds", "time"))


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Lap count, mean lap, best lap time and the first lap that set it, per driver and race."""
    best = F.min(F.struct("milliseconds", "lap"))
    return (current_laps(lap_times)
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("avg_lap_ms"),
                 best.alias("__best"))
            .select("race_id", "driver_id", "laps", "avg_lap_ms",
                    F.col("__best.milliseconds").alias("best_lap_ms"),
                    F.col("__best.lap").alias("best_lap")))


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost from one lap to the next, and net change, per driver and race."""
    laps = current_laps(lap_times)
    by_lap = Window.partitionBy("raceId", "driverId").orderBy("lap")
    stepped = laps.select(
        "raceId", "driverId", "lap", "position",
        F.lag("lap").over(by_lap).alias("__prev_lap"),
        F.lag("position").over(by_lap).alias("__prev_pos"))
    step = (F.col("lap") >= 2) & (F.col("__prev_lap") == F.col("lap") - 1)
    return (stepped.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(F.count_if(step & (F.col("position") < F.col("__prev_pos"))).alias("gains"),
                 F.count_if(step & (F.col("position") > F.col("__prev_pos"))).alias("losses"),
                 F.min(F.struct("lap", "position")).alias("__first"),
                 F.max(F.struct("lap", "position")).alias("__last"))
            .select("race_id", "driver_id", "gains", "losses",
                    (F.col("__first.position") - F.col("__last.position")).cast("int").alias("net")))


def current_stops(pit_stops: DataFrame) -> DataFrame:
    """Current pit stops, one per (race, driver, stop)."""
    current = latest_per_key(pit_stops, ["raceId"]).select(
        "raceId", "driverId", "stop", "lap", "milliseconds")
    return distinct_rows_by(current, ["raceId", "driverId", "stop"])


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stop count, cars, mean, fastest and slowest stop per race."""
    return (current_stops(pit_stops).groupBy(F.col("raceId").alias("race_id"))
            .agg(F.count(F.lit(1)).alias("stops"), F.countDistinct("driverId").alias("cars"),
                 F.avg("milliseconds").alias("mean_ms"), F.min("milliseconds").alias("fastest_ms"),
                 F.max("milliseconds").alias("slowest_ms")))


def fastest_pit_stops_by_season(pit_stops: DataFrame, races: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` shortest stops of every season, ties included."""
    stops = (current_stops(pit_stops).where(F.col("milliseconds").isNotNull())
             .join(race_seasons(races), F.col("raceId") == F.col("__race")))
    ranked = rank_within(stops, ["race_year"], [("milliseconds", False)], "stop_rank")
    return (ranked.where(F.col("stop_rank") <= top)
            .select("race_year", F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), "stop", "milliseconds", "stop_rank"))


def lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact lap count and approximate median and 90th percentile lap time per race.

    ``percentile_approx`` keeps a mergeable sketch per race, so the work is
    partially aggregated before the shuffle; its rank error is at most
    ``1/accuracy`` of the race's laps.
    """
    laps = current_laps(lap_times, require_position=False)
    return (laps.groupBy(F.col("raceId").alias("race_id"))
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.percentile_approx("milliseconds", 0.5, accuracy).cast("int").alias("p50_ms"),
                 F.percentile_approx("milliseconds", 0.9, accuracy).cast("int").alias("p90_ms")))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Best valid session time per current qualifying row, and the session (the later on ties)."""
    current = latest_per_key(qualifying, ["raceId"])
    q1, q2, q3 = (lap_time_ms(F.col(c)) for c in ("q1", "q2", "q3"))
    rows = current.select("qualifyId", "raceId", "driverId",
                          q1.alias("__q1"), q2.alias("__q2"), q3.alias("__q3"))
    best = F.least("__q1", "__q2", "__q3")
    session = (F.when(F.col("__q3") == F.col("best_ms"), F.lit("q3"))
               .when(F.col("__q2") == F.col("best_ms"), F.lit("q2"))
               .when(F.col("__q1") == F.col("best_ms"), F.lit("q1")))
    return (rows.withColumn("best_ms", best)
            .select(F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), "best_ms",
                    session.alias("best_session")))


def lap_times_by_file_pattern(lap_times: DataFrame, file_date: str, pattern: str) -> DataFrame:
    """One delivery's lap rows from files whose whole name matches a ``*``/``?`` wildcard."""
    return (lap_times.where((F.col("file_date") == F.lit(file_date))
                            & F.col("source_file").rlike(wildcard_to_regex(pattern)))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "lap", "position", "time", "milliseconds", "file_date"))


def pit_stop_strategy(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """How cars that made the same number of stops in a race finished.

    Cars are the (race, driver) pairs of the current results; their stop count
    comes from the current pit stops (0 when none). Per race and stop count:
    cars, classified cars, best and mean finishing position.
    """
    stops = (current_stops(pit_stops).groupBy(F.col("raceId").alias("__r"), F.col("driverId").alias("__d"))
             .agg(F.count(F.lit(1)).alias("__stops")))
    cars = (latest_per_key(results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
                           .select("raceId", "driverId", "position", "file_date"), ["raceId"])
            .groupBy("raceId", "driverId").agg(F.min("position").alias("finish")))
    joined = cars.join(stops, (F.col("raceId") == F.col("__r")) & (F.col("driverId") == F.col("__d")), "left")
    return (joined.groupBy(F.col("raceId").alias("race_id"),
                           F.coalesce("__stops", F.lit(0)).alias("stops"))
            .agg(F.count(F.lit(1)).alias("cars"), F.count("finish").alias("classified"),
                 F.min("finish").alias("best_finish"), F.avg("finish").alias("avg_finish")))
