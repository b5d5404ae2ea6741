"""Scalar expressions used by the jobs.

They are ordinary ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A start time is usable only when it is exactly two-digit hours, minutes and seconds.
_CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A lap or session time: minutes (one or more digits), seconds 00-59, three decimals.
_LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def race_start_timestamp(date: Column, time: Column) -> Column:
    """Race date and start time read together as ``yyyy-MM-dd HH:mm:ss``.

    NULL when either part is NULL or the time is not a valid ``HH:mm:ss``
    (``\\N``, ``14:00``, ``25:10:00``, ``2pm`` and empty text all give NULL,
    never midnight, and never an error under ANSI mode).
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.when(time.rlike(_CLOCK_TIME),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def start_time_problem(date: Column, time: Column) -> Column:
    """Why a race has no start timestamp: 'date', 'no time', 'bad time', or NULL if it has one."""
    return (F.when(date.isNull(), F.lit("date"))
            .when(time.isNull() | (time == F.lit("\\N")) | (time == F.lit("")), F.lit("no time"))
            .when(race_start_timestamp(date, time).isNull(), F.lit("bad time")))


def full_name(name: Column) -> Column:
    """``forename surname`` from the nested name; NULL if either part is NULL."""
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an ``m:ss.fff`` time text; NULL for anything else (``\\N``, ``DNF``, empty)."""
    minutes = F.regexp_extract(text, _LAP_TIME, 1)
    seconds = F.regexp_extract(text, _LAP_TIME, 2)
    millis = F.regexp_extract(text, _LAP_TIME, 3)
    value = (minutes.try_cast("long") * 60000 + seconds.try_cast("long") * 1000
             + millis.try_cast("long"))
    return F.when(text.rlike(_LAP_TIME), value.try_cast("int"))


def position_score(position: Column) -> Column:
    """One score on the same scale for every era: 11 minus the finishing position."""
    return (F.lit(11) - position).cast("int")


def wildcard_to_regex(pattern: str) -> str:
    """Anchored regular expression for a file-name wildcard (``*`` any run, ``?`` one character)."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"
