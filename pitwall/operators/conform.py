"""Turn feed rows into processed-layer rows: snake-case names, lineage, audit time.

Each processed table's columns are declared once below, in stored order. The
projection is a single ``select`` per feed, so Catalyst collapses it into the
scan and only the needed feed columns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, race_start_timestamp

# Lineage placeholders, filled in by ``conform``.
_SOURCE, _DATE, _LOADED = "<data_source>", "<file_date>", "<ingestion_date>"


# Stored column order of every processed table, with the feed column (or a builder of the
# feed expression) behind each column.
PROCESSED: dict[str, list[tuple[str, object]]] = {
    "circuits": [
        ("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
        ("location", "location"), ("country", "country"), ("latitude", "lat"),
        ("longitude", "lng"), ("altitude", "alt"),
        ("data_source", _SOURCE), ("file_date", _DATE), ("ingestion_date", _LOADED),
    ],
    "races": [
        ("race_id", "raceId"), ("round", "round"), ("circuit_id", "circuitId"),
        ("name", "name"), ("ingestion_date", _LOADED),
        ("race_timestamp", lambda: race_start_timestamp(F.col("date"), F.col("time"))),
        ("data_source", _SOURCE), ("file_date", _DATE), ("race_year", "year"),
    ],
    "constructors": [
        ("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
        ("name", "name"), ("nationality", "nationality"),
        ("ingestion_date", _LOADED), ("data_source", _SOURCE), ("file_date", _DATE),
    ],
    "drivers": [
        ("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
        ("code", "code"), ("name", lambda: full_name(F.col("name"))), ("dob", "dob"),
        ("nationality", "nationality"),
        ("ingestion_date", _LOADED), ("data_source", _SOURCE), ("file_date", _DATE),
    ],
    "results": [
        ("result_id", "resultId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
        ("position", "position"), ("position_text", "positionText"),
        ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
        ("time", "time"), ("milliseconds", "milliseconds"),
        ("fastest_lap", "fastestLap"), ("rank", "rank"),
        ("fastest_lap_time", "fastestLapTime"), ("fastest_lap_speed", "fastestLapSpeed"),
        ("ingestion_date", _LOADED), ("data_source", _SOURCE), ("file_date", _DATE),
        ("race_id", "raceId"),
    ],
    "pit_stops": [
        ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
        ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds"),
        ("ingestion_date", _LOADED), ("data_source", _SOURCE), ("file_date", _DATE),
        ("race_id", "raceId"),
    ],
    "lap_times": [
        ("driver_id", "driverId"), ("lap", "lap"), ("position", "position"),
        ("time", "time"), ("milliseconds", "milliseconds"),
        ("ingestion_date", _LOADED), ("data_source", _SOURCE), ("file_date", _DATE),
        ("race_id", "raceId"),
    ],
    "qualifying": [
        ("qualify_id", "qualifyId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"),
        ("position", "position"), ("q1", "q1"), ("q2", "q2"), ("q3", "q3"),
        ("ingestion_date", _LOADED), ("data_source", _SOURCE), ("file_date", _DATE),
        ("race_id", "raceId"),
    ],
}


def processed_columns(feed: str) -> list[str]:
    """Stored column order of a processed table."""
    return [name for name, _ in PROCESSED[feed]]


def audit_time(loaded_at: dt.datetime | None = None) -> Column:
    """The load time: one value per query (``current_timestamp``), or a fixed time for checks."""
    return F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")


def conform(feed: str, df: DataFrame, data_source: str | None = None,
            file_date: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Project feed rows onto the processed table's columns, adding lineage.

    ``file_date`` defaults to each row's own delivery column, so the same
    projection serves a single delivery and a multi-delivery history.
    """
    out = []
    for name, expr in PROCESSED[feed]:
        if expr is _SOURCE:
            out.append(F.lit(data_source).cast("string").alias(name))
        elif expr is _DATE:
            out.append((F.lit(file_date) if file_date is not None else F.col("file_date")).alias(name))
        elif expr is _LOADED:
            out.append(audit_time(loaded_at).alias(name))
        elif callable(expr):
            out.append(expr().alias(name))
        else:
            out.append(F.col(expr).alias(name))
    return df.select(*out)


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move one column to the end, keeping the others in order (stored partition layout)."""
    return df.select(*[c for c in df.columns if c != column], column)


def align_to_columns(df: DataFrame, target: list[str]) -> DataFrame:
    """Select ``df`` in ``target`` order, failing on missing or extra columns.

    Inserting into an existing table binds by position; aligning by name first
    means two same-typed columns can never swap silently.
    """
    have, want = set(df.columns), set(target)
    missing, extra = sorted(want - have), sorted(have - want)
    if missing or extra:
        raise ValueError(f"column mismatch: missing {missing}, unexpected {extra}")
    return df.select(*target)
