"""Small hand-made feed tables for tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt
import os

from pitwall.sources.feeds import FEEDS

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-18"


def _schema(feed: str, extra: str = "") -> str:
    return FEEDS[feed].schema_ddl + ", file_date STRING" + extra


def golden_tables(spark) -> dict:
    """A hand-computed season set: ties, half points, a team change, NULL positions, orphans.

    Drivers 1 Ana Reyes, 2 Bo Lind, 3 Cy Okoro, 4 Di Marsh; teams 1 Apex, 2 Borealis.
    Races 1, 2 and 5 are in 2020, races 3 and 4 in 2021; race 5 names a missing
    circuit and driver 99 does not exist.
    """
    circuits, races, constructors, drivers, results = [], [], [], [], []
    for d in (D1, D2, D3):
        circuits += [(1, "c1", "Circuit One", "Town One", "Land", 1.0, 2.0, None, "u", d),
                     (2, "c2", "Circuit Two", "Town Two", "Land", 3.0, 4.0, 10, "u", d)]
        races += [(1, 2020, 1, 1, "Alpha GP", dt.date(2020, 3, 1), "14:00:00", "u", d),
                  (2, 2020, 2, 2, "Beta GP", dt.date(2020, 4, 1), "\\N", "u", d),
                  (5, 2020, 3, 77, "Gamma GP", dt.date(2020, 5, 1), "2pm", "u", d),
                  (3, 2021, 1, 1, "Alpha GP", dt.date(2021, 3, 27), "15:00:00", "u", d),
                  (4, 2021, 2, 2, "Beta GP", dt.date(2021, 4, 11), "25:10:00", "u", d)]
        constructors += [(1, "apex", "Apex", "X", "u", d), (2, "borealis", "Borealis", None, "u", d)]
        drivers += [(1, "reyes", 7, "REY", ("Ana", "Reyes"), dt.date(1990, 1, 1), "X", "u", d),
                    (2, "lind", None, "\\N", ("Bo", "Lind"), dt.date(1991, 1, 1), "Y", "u", d),
                    (3, "okoro", 3, "OKO", ("Cy", "Okoro"), dt.date(1992, 1, 1), "Z", "u", d),
                    (4, "marsh", 4, "MAR", ("Di", "Marsh"), dt.date(1993, 1, 1), "W", "u", d)]

    def res(rid, race, drv, team, pos, pts, d):
        text = str(pos) if pos is not None else "R"
        order = pos if pos is not None else 20
        return (rid, race, drv, team, drv, 1, pos, text, order, float(pts), 50, None, None, None,
                None, None, None, "1", d)

    results += [res(1, 1, 1, 1, 1, 10, D1), res(2, 1, 2, 2, 2, 6, D1), res(3, 1, 3, 2, 3, 4, D1),
                res(4, 1, 4, 1, 11, 0, D1), res(5, 2, 1, 1, None, 0, D1), res(6, 2, 3, 2, 2, 6, D1),
                res(7, 2, 2, 2, 3, 4, D1), res(8, 2, 4, 1, 10, 0.5, D1), res(9, 5, 4, 1, 1, 10, D1),
                res(10, 3, 1, 1, 1, 10, D2), res(11, 3, 2, 2, 2, 6, D2), res(12, 3, 99, 1, 3, 4, D2),
                res(13, 4, 1, 2, 2, 6, D3), res(14, 4, 2, 2, 1, 10, D3)]
    return {
        "circuits": spark.createDataFrame(circuits, _schema("circuits")),
        "races": spark.createDataFrame(races, _schema("races")),
        "constructors": spark.createDataFrame(constructors, _schema("constructors")),
        "drivers": spark.createDataFrame(drivers, _schema("drivers")),
        "results": spark.createDataFrame(results, _schema("results")),
        "pit_stops": spark.createDataFrame([], _schema("pit_stops")),
        "lap_times": spark.createDataFrame([], _schema("lap_times", ", source_file STRING")),
        "qualifying": spark.createDataFrame([], _schema("qualifying", ", source_file STRING")),
    }


def write_landed(tables: dict, folder: str) -> str:
    """Store feed tables as ``<folder>/<feed>.parquet``; returns the folder."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
