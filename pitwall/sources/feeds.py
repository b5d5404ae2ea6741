"""One declaration per raw feed: file layout, reader options and schema.

The schema is the single contract for a feed. It is used both by the batch
readers and by the raw tables defined over files in place, so the two never
disagree (for example ``points`` is FLOAT and a pit stop's ``stop`` is text
everywhere).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    """How one feed is delivered and where it lands."""

    name: str
    schema_ddl: str          # columns of the delivered file, in file order
    file_format: str         # "csv" or "json"
    location: str            # file or folder name inside a delivery folder
    options: dict = field(default_factory=dict)
    kind: str = "dimension"  # "dimension": full copy per delivery; "fact": rows per race
    partition_column: str | None = None
    race_key: str | None = None      # feed column naming the race, for facts
    has_source_file: bool = False    # the feed is a folder of several files

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.schema_ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Delivered layout of the eight feeds (file names and formats of a delivery folder).
FEEDS: dict[str, Feed] = {
    "circuits": Feed(
        "circuits",
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
        "csv", "circuits.csv", {"header": "true"}),
    "races": Feed(
        "races",
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING",
        "csv", "races.csv", {"header": "true"}, partition_column="race_year"),
    "constructors": Feed(
        "constructors",
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
        "json", "constructors.json"),
    "drivers": Feed(
        "drivers",
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
        "json", "drivers.json"),
    "results": Feed(
        "results",
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING",
        "json", "results.json", kind="fact", partition_column="file_date", race_key="raceId"),
    "pit_stops": Feed(
        "pit_stops",
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT",
        "json", "pit_stops.json", {"multiLine": "true"},
        kind="fact", partition_column="file_date", race_key="raceId"),
    "lap_times": Feed(
        "lap_times",
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
        "csv", "lap_times", {"header": "false"},
        kind="fact", partition_column="file_date", race_key="raceId", has_source_file=True),
    "qualifying": Feed(
        "qualifying",
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING",
        "json", "qualifying", {"multiLine": "true"},
        kind="fact", partition_column="file_date", race_key="raceId", has_source_file=True),
}

# Load order of a delivery: dimensions first, then facts.
FEED_ORDER: tuple[str, ...] = (
    "circuits", "races", "constructors", "drivers",
    "results", "pit_stops", "lap_times", "qualifying",
)


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {', '.join(FEED_ORDER)}") from None
