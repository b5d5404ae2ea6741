"""The star join behind race results, and null-safe semi joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.conform import audit_time

RACE_RESULTS_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
    "file_date", "created_date", "race_id",
]


def race_results_join(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame, *,
                      copies: Mapping[str, Mapping[str, str]] | None = None,
                      created_at: dt.datetime | None = None) -> DataFrame:
    """Join processed results to races, circuits, drivers and teams (all inner joins).

    Inputs are processed-layer frames. With ``copies``, each dimension's copy in force at
    every delivery of results, a result only meets those copies (the date is part of each
    join key), which lets one pass over a history of deliveries reproduce what each
    delivery's refresh saw. Unmatched results are dropped and NULL keys never match. Only
    the columns the output needs are read.
    """
    fact = results.select(
        F.col("race_id").alias("__race"), F.col("driver_id").alias("__driver"),
        F.col("constructor_id").alias("__team"), "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date")
    race = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), F.col("circuit_id").alias("__circuit"),
        F.col("file_date").alias("__race_fd"))
    circuit = circuits.select(
        F.col("circuit_id").alias("__circuit_id"), F.col("location").alias("circuit_location"),
        F.col("file_date").alias("__circuit_fd"))
    driver = drivers.select(
        F.col("driver_id").alias("__driver_id"), F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
        F.col("file_date").alias("__driver_fd"))
    team = constructors.select(
        F.col("constructor_id").alias("__team_id"), F.col("name").alias("team"),
        F.col("file_date").alias("__team_fd"))

    def on(dimension: str, left_key: str, right_key: str, right_fd: str):
        cond = F.col(left_key) == F.col(right_key)
        if copies is None:
            return cond
        in_force = F.col("file_date")
        if any(date != copy for date, copy in copies[dimension].items()):
            in_force = F.create_map(*[F.lit(date) for item in copies[dimension].items() for date in item])[in_force]
        return cond & (in_force == F.col(right_fd))

    joined = (fact
              .join(race, on("races", "__race", "race_id", "__race_fd"), "inner")
              .join(circuit, on("circuits", "__circuit", "__circuit_id", "__circuit_fd"), "inner")
              .join(driver, on("drivers", "__driver", "__driver_id", "__driver_fd"), "inner")
              .join(team, on("constructors", "__team", "__team_id", "__team_fd"), "inner"))
    return joined.withColumn("created_date", audit_time(created_at)).select(*RACE_RESULTS_COLUMNS)


def semi_join_null_safe(df: DataFrame, keys: DataFrame, columns: Sequence[str], keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``columns`` occur in ``keys`` (or, without ``keep``, don't), NULL matching NULL."""
    aliases = [f"__sj{i}" for i in range(len(columns))]
    right = keys.select(*[F.col(c).alias(a) for c, a in zip(columns, aliases)])
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(columns, aliases)]
    return df.join(right, on=cond, how="left_semi" if keep else "left_anti")
