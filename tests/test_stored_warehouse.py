"""Going on from stored tables in a new process, and rows that must not vanish silently."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.functions.columns import lap_time_ms
from pitwall.operators.deliveries import latest_per_key
from pitwall.plans import analysis, ingest, laps, marts, refresh
from pitwall.plans.tables import FeedTables
from pitwall.session import run_folder
from pitwall.warehouse import Warehouse
from tests.fixtures import D1, D2, D3, golden_tables, write_landed

AUDIT = {"ingestion_date", "created_date"}

PROCESS = """
import sys
from pitwall.plans import ingest, refresh
from pitwall.plans.tables import FeedTables
from pitwall.session import build_session
from pitwall.warehouse import Warehouse

data, root, scratch, *dates = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=2, extra_conf={"spark.sql.warehouse.dir": scratch})
warehouse = Warehouse(spark, root)
warehouse.create()
for date in dates:
    refresh.process_delivery(warehouse, ingest.LandedSource(FeedTables(spark, data)), date, "test").collect()
"""


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_landed(golden_tables(spark), str(tmp_path_factory.mktemp("golden-stored")))


def _rows(warehouse):
    kept = lambda df: sorted(map(repr, df.select(*[c for c in df.columns if c not in AUDIT]).collect()))
    return {name: kept(warehouse.read(layer, name)) for layer, name in refresh.ALL_TABLES if warehouse.exists(layer, name)}


def test_deliveries_in_separate_processes_equal_one_session(spark, golden_dir, tmp_path):
    root = run_folder(spark, "test-processes")
    for nth, dates in enumerate(([D1], [D2, D2])):
        home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        subprocess.run([sys.executable, "-c", PROCESS, golden_dir, root, str(tmp_path / str(nth)), *dates],
                       check=True, cwd=home, timeout=600)
    reopened = Warehouse(spark, root, prefix="reopened")
    reopened.create()
    source = ingest.LandedSource(FeedTables(spark, golden_dir))
    refresh.process_delivery(reopened, source, D3, "test")
    single = Warehouse.fresh(spark, "test-single")
    refresh.replay(single, source, [D1, D2, D3], "test")
    assert _rows(reopened) == _rows(single)


def test_temporary_views_do_not_stop_a_refresh(spark, golden_dir):
    warehouse = Warehouse.fresh(spark, "test-views")
    analysis.register_views(marts.scored_results_from_history(FeedTables(spark, golden_dir)), "test_views_")
    warehouse.refresh_tables()


def test_missing_dimension_uses_the_copy_before(spark, golden_dir, tmp_path):
    tables = golden_tables(spark)
    tables["circuits"] = tables["circuits"].where(F.col("file_date") != D2)
    feeds = FeedTables(spark, write_landed(tables, str(tmp_path)))
    warehouse = Warehouse.fresh(spark, "test-missing-dimension")
    refresh.replay(warehouse, ingest.LandedSource(feeds), [D1, D2, D3], "test")
    drop = lambda df: sorted(map(repr, df.drop(*AUDIT).collect()))
    rebuilt = marts.current_race_results(feeds)
    assert drop(rebuilt) == drop(warehouse.read("presentation", "race_results"))
    assert rebuilt.where(F.col("file_date") == D2).count() == 2


def test_one_delivery_refresh_reads_one_folder(spark, golden_dir):
    warehouse = Warehouse.fresh(spark, "test-pruning")
    refresh.replay(warehouse, ingest.LandedSource(FeedTables(spark, golden_dir)), [D1, D2], "test")
    for layer, name in (("processed", "results"), ("presentation", "race_results")):
        rows = warehouse.read_delivery(layer, name, D2)
        assert {path.split("file_date=")[1][:10] for path in rows.inputFiles()} >= {D2}
        assert "PartitionFilters: [isnotnull(file_date" in rows._jdf.queryExecution().toString()


def test_delivery_label_that_is_no_date_stops_the_job(spark):
    rows = spark.createDataFrame([(1, "2021-01-01"), (1, "latest")], "raceId long, file_date string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        latest_per_key(rows, ["raceId"]).collect()


def test_season_range_with_one_end(spark):
    scored = spark.createDataFrame([("a", 1999, 5), ("a", 2005, 7), ("b", 2010, 1)], "driver_name string, race_year int, calculated_points int")
    total = lambda **ends: {row.driver_name: row.total_points for row in analysis.dominance(scored, "driver_name", 1, **ends).collect()}
    assert total(first_year=2000) == {"a": 7, "b": 1}
    assert total(last_year=2005) == {"a": 12}


def test_lap_time_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("1:30.100",), ("1:30.100\n",)], "time string")
    assert [row[0] for row in rows.select(lap_time_ms(F.col("time"))).collect()] == [90100, None]


def test_laps_by_hand(spark):
    # Lap 0 is a made-up formation lap; lap 2 of driver 1 was sent twice.
    rows = [(1, 1, 0, 5, "2:00.000", 120000), (1, 1, 1, 3, "1:31.000", 91000), (1, 1, 2, 1, "1:30.000", 90000), (1, 1, 2, 1, "1:30.000", 90000),
            (1, 2, 1, 1, "1:32.000", 92000), (1, 2, 2, 2, "1:30.000", 90000), (1, 2, 3, None, None, None)]
    table = spark.createDataFrame([(*row, D1) for row in rows], "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string")
    assert sorted((row.driver_id, row.lap) for row in laps.fastest_laps_per_race(table).collect()) == [(1, 2), (2, 2)]
    changes = {row.driver_id: (row.gains, row.losses, row.net) for row in laps.position_changes(table).collect()}
    assert changes == {1: (1, 0, 4), 2: (0, 1, -1)}


def test_standings_changes_of_the_newest_delivery(spark, golden_dir):
    rows = {(row.race_year, row.driver_name, row.team): (row.old_points, row.new_points, row.old_wins, row.new_wins, row.old_rank, row.new_rank)
            for row in jobs.standings_changes(spark, golden_dir).collect()}
    assert rows == {
        (2021, "Ana Reyes", "Apex"): (10.0, 10.0, 1, 1, 1, 2),
        (2021, "Ana Reyes", "Borealis"): (None, 6.0, None, 0, None, 3),
        (2021, "Bo Lind", "Borealis"): (6.0, 16.0, 0, 1, 2, 1),
    }
