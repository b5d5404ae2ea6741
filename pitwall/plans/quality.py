"""Load checks and data-quality reports over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, start_time_problem
from pitwall.operators.deliveries import dealt_out, latest_copy, latest_per_key

# Columns of a driver copy compared between consecutive deliveries, in report order.
DRIVER_ATTRIBUTES = ["driverRef", "number", "code", "forename", "surname", "dob",
                     "nationality", "url"]


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Result rows the race results joins would drop, with the first missing reference.

    Every result is checked against the dimension copies of its own delivery,
    in the order race, circuit, driver, team. Dimension copies hold each id
    once per delivery, so the left joins never multiply rows.
    """
    race = races.select(F.col("raceId").alias("__race"), F.col("circuitId").alias("__circuit"),
                        F.col("file_date").alias("__rfd"), F.lit(True).alias("__has_race"))
    circuit = circuits.select(F.col("circuitId").alias("__cid"), F.col("file_date").alias("__cfd"),
                              F.lit(True).alias("__has_circuit"))
    driver = drivers.select(F.col("driverId").alias("__did"), F.col("file_date").alias("__dfd"),
                            F.lit(True).alias("__has_driver"))
    team = constructors.select(F.col("constructorId").alias("__tid"), F.col("file_date").alias("__tfd"),
                               F.lit(True).alias("__has_team"))
    checked = (results.select("resultId", "raceId", "driverId", "constructorId", "file_date")
               .join(race, (F.col("raceId") == F.col("__race")) & (F.col("file_date") == F.col("__rfd")), "left")
               .join(circuit, (F.col("__circuit") == F.col("__cid")) & (F.col("file_date") == F.col("__cfd")), "left")
               .join(driver, (F.col("driverId") == F.col("__did")) & (F.col("file_date") == F.col("__dfd")), "left")
               .join(team, (F.col("constructorId") == F.col("__tid")) & (F.col("file_date") == F.col("__tfd")), "left"))
    missing = (F.when(F.col("__has_race").isNull(), F.lit("race"))
               .when(F.col("__has_circuit").isNull(), F.lit("circuit"))
               .when(F.col("__has_driver").isNull(), F.lit("driver"))
               .when(F.col("__has_team").isNull(), F.lit("team")))
    return (checked.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                           F.col("driverId").alias("driver_id"),
                           F.col("constructorId").alias("constructor_id"), "file_date",
                           missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def unparseable_race_times(races: DataFrame) -> DataFrame:
    """Races of the latest calendar whose start time gives no timestamp, with the reason."""
    calendar = latest_copy(races)
    reason = start_time_problem(F.col("date"), F.col("time"))
    return (calendar.select(F.col("raceId").alias("race_id"), "year", "date", "time",
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def race_redeliveries(results: DataFrame) -> DataFrame:
    """Races whose results came in two or more deliveries, with first and last delivery sizes."""
    per_delivery = (results.where(F.col("raceId").isNotNull())
                    .groupBy("raceId", "file_date").agg(F.count(F.lit(1)).alias("rows")))
    return (per_delivery.groupBy(F.col("raceId").alias("race_id"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date"),
                 F.min_by("rows", "file_date").alias("rows_first"),
                 F.max_by("rows", "file_date").alias("rows_last"))
            .where(F.col("deliveries") >= 2))


def duplicate_lap_rows(lap_times: DataFrame) -> DataFrame:
    """Laps delivered more than once within a delivery, with the files they came in."""
    sent = lap_times.select("raceId", "driverId", "lap", "file_date", "source_file")
    return (dealt_out(sent, lap_times, "raceId").groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                              "lap", "file_date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_set("source_file")).alias("files"))
            .where(F.col("copies") >= 2))


def repeated_result_rows(results: DataFrame) -> DataFrame:
    """Result ids repeated within one delivery (broken all-NULL rows excluded)."""
    return (results.where(F.col("resultId").isNotNull())
            .groupBy(F.col("resultId").alias("result_id"), "file_date")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def quarantine_rule():
    """The first validation rule a results row breaks, or NULL if it is loadable."""
    key_null = (F.col("resultId").isNull() | F.col("raceId").isNull() | F.col("driverId").isNull()
                | F.col("constructorId").isNull())
    return (F.when(key_null, F.lit("null key"))
            .when(F.col("positionOrder").isNull() | (F.col("positionOrder") < 1), F.lit("bad order"))
            .when(F.col("points").isNull() | (F.col("points") < 0), F.lit("bad points")))


def split_results(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``rule``) of a results delivery."""
    tagged = results.withColumn("__rule", quarantine_rule())
    loadable = tagged.where(F.col("__rule").isNull()).drop("__rule")
    quarantined = tagged.where(F.col("__rule").isNotNull()).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "points", "file_date", F.col("__rule").alias("rule"))
    return loadable, quarantined


def _as_text(column: str) -> F.Column:
    if column == "dob":
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def driver_changes(drivers: DataFrame) -> DataFrame:
    """Attribute changes between each drivers copy and the previous delivery's, and new drivers.

    The previous delivery of each date comes from the feed's (few) delivery
    dates; every copy is then matched to its predecessor with one equi-join.
    """
    dates = sorted(r[0] for r in drivers.select("file_date").distinct().collect())
    previous = {d: p for p, d in zip(dates, dates[1:])}
    if not previous:
        return drivers.sparkSession.createDataFrame(
            [], "driver_id bigint, file_date string, column string, old_value string, new_value string")
    prev_of = F.create_map(*[x for d, p in previous.items() for x in (F.lit(d), F.lit(p))])
    flat = drivers.select(
        "driverId", "file_date", "driverRef", "number", "code",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
        "dob", "nationality", "url")
    texts = [_as_text(c).alias(c) for c in DRIVER_ATTRIBUTES]
    new = flat.where(prev_of[F.col("file_date")].isNotNull()).select(
        "driverId", "file_date", prev_of[F.col("file_date")].alias("__prev"), *texts)
    old = flat.select(F.col("driverId").alias("__id"), F.col("file_date").alias("__fd"),
                      *[_as_text(c).alias(f"__old_{c}") for c in DRIVER_ATTRIBUTES],
                      F.lit(True).alias("__seen"))
    paired = new.join(old, (F.col("driverId") == F.col("__id")) & (F.col("__prev") == F.col("__fd")), "left")
    changes = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"__old_{c}").alias("old_value"),
                 F.col(c).alias("new_value")) for c in DRIVER_ATTRIBUTES])
    newcomer = F.array(F.struct(F.lit("new").alias("column"), F.lit(None).cast("string").alias("old_value"),
                                F.lit(None).cast("string").alias("new_value")))
    exploded = paired.select(
        F.col("driverId").alias("driver_id"), "file_date",
        F.explode(F.when(F.col("__seen").isNull(), newcomer)
                  .otherwise(F.filter(changes, lambda s: ~s["old_value"].eqNullSafe(s["new_value"]))))
        .alias("__c"))
    return exploded.select("driver_id", "file_date", F.col("__c.column").alias("column"),
                           F.col("__c.old_value").alias("old_value"),
                           F.col("__c.new_value").alias("new_value"))


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Full names held by two or more driver ids in the latest drivers copy."""
    named = latest_copy(drivers).select("driverId", full_name(F.col("name")).alias("driver_name"))
    return (named.where(F.col("driver_name").isNotNull()).groupBy("driver_name")
            .agg(F.array_sort(F.collect_set("driverId")).alias("ids"),
                 F.countDistinct("driverId").alias("id_count"))
            .where(F.col("id_count") >= 2))


def late_arrivals(races: DataFrame, facts: dict[str, DataFrame], deliveries: list[str]) -> DataFrame:
    """Per fact feed, races first delivered later than the first delivery after the race date.

    ``deliveries`` is the (short) list of delivery dates; the due delivery is
    looked up in it with an array expression, so no join is needed.
    """
    calendar = latest_copy(races).select("raceId", "date")
    ordered = F.array(*[F.lit(d) for d in sorted(deliveries)])
    due = F.array_min(F.filter(ordered, lambda d: d > F.date_format(F.col("date"), "yyyy-MM-dd")))
    calendar = calendar.where(F.col("date").isNotNull()).select(
        F.col("raceId").alias("__race"), F.col("date").alias("race_date"), due.alias("due_file_date"))
    parts = []
    for name, df in facts.items():
        first = (df.where(F.col("raceId").isNotNull()).groupBy("raceId")
                 .agg(F.min("file_date").alias("first_file_date")))
        parts.append(first.join(calendar, F.col("raceId") == F.col("__race"))
                     .where(F.col("due_file_date").isNotNull()
                            & (F.col("first_file_date") > F.col("due_file_date")))
                     .select(F.lit(name).alias("feed"), F.col("raceId").alias("race_id"),
                             "race_date", "due_file_date", "first_file_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_row_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and delivery, repeats and broken rows included."""
    parts = [df.groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("feed"), "file_date", "row_count")
             for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def results_rows_per_race(results: DataFrame) -> DataFrame:
    """Rows per race in the processed results after every delivery, with their delivery."""
    current = latest_per_key(results.select("raceId", "file_date"), ["raceId"])
    return (current.groupBy(F.col("raceId").alias("race_id"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.max("file_date").alias("file_date")))


def standings_differences(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Groups present on one side only, or with different figures, between two standings tables."""
    keys = ["race_year", "driver_name", "driver_nationality", "team"]
    left = incremental.select(*keys, F.struct("total_points", "wins", "rank").alias("__l"))
    right = rebuilt.select(*[F.col(k).alias(f"__{k}") for k in keys],
                           F.struct("total_points", "wins", "rank").alias("__r"))
    cond = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    joined = left.join(right, cond, "full_outer")
    side = (F.when(F.col("__r").isNull(), F.lit("incremental only"))
            .when(F.col("__l").isNull(), F.lit("rebuild only"))
            .when(~F.col("__l").eqNullSafe(F.col("__r")), F.lit("differs")))
    return (joined.select(*[F.coalesce(F.col(k), F.col(f"__{k}")).alias(k) for k in keys],
                          side.alias("side"))
            .where(F.col("side").isNotNull()))
