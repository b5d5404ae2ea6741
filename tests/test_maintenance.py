"""Compaction, withdrawn deliveries and deliveries processed late leave the tables a clean run would give."""

import pytest
from pyspark.sql import functions as F
from pitwall.__main__ import main
from pitwall.operators.joins import semi_join_null_safe
from pitwall.plans import ingest, maintenance, refresh
from pitwall.plans.tables import FeedTables
from pitwall.warehouse import BY_DELIVERY, Warehouse
from tests.fixtures import D1, D2, D3, golden_tables, write_landed

AUDIT = {"ingestion_date", "created_date"}


@pytest.fixture(scope="module")
def golden_feeds(spark, tmp_path_factory):
    """Race 1 is sent again with D3, race 3 too; D3 has no drivers copy and so uses the one of D2."""
    tables = golden_tables(spark)
    again = tables["results"].where("resultId in (1, 10, 11)").withColumn("file_date", F.lit(D3)).withColumn("points", F.lit(1.5).cast("float"))
    tables["results"] = tables["results"].unionByName(again)
    renamed = F.when(F.col("file_date") == D2, F.struct(F.lit("Anna").alias("forename"), F.col("name.surname").alias("surname")))
    tables["drivers"] = tables["drivers"].where(F.col("file_date") != D3).withColumn("name", renamed.otherwise(F.col("name")))
    return FeedTables(spark, write_landed(tables, str(tmp_path_factory.mktemp("golden-maintenance"))))


@pytest.fixture(scope="module")
def odd_feeds(spark, golden_feeds, tmp_path_factory):
    """Also holds results without a race and results that come twice."""
    results = golden_feeds.raw("results")
    odd = results.where("resultId in (1, 2)").withColumn("raceId", F.when(F.col("resultId") == 2, F.col("raceId")))
    tables = golden_tables(spark) | {"results": results.unionByName(odd).unionByName(odd)}
    return FeedTables(spark, write_landed(tables, str(tmp_path_factory.mktemp("odd-maintenance"))))


def filled(spark, feeds):
    warehouse = Warehouse.fresh(spark, "test-maintenance")
    refresh.backfill(warehouse, feeds, feeds.deliveries()[-1], "test")
    return warehouse


def rows_of(warehouse, audit=False):
    kept = lambda df: sorted(map(repr, df.select(*sorted(c for c in df.columns if audit or c not in AUDIT)).collect()))
    return {name: kept(warehouse.read(layer, name)) for layer, name in refresh.ALL_TABLES if warehouse.exists(layer, name)}


def test_deliveries_taken_back_and_processed_late_leave_no_trace(spark, golden_feeds):
    warehouse, clean = filled(spark, golden_feeds), {}
    steps = [(maintenance.withdraw_delivery, D2), (maintenance.withdraw_delivery, D2), (maintenance.process_missed_delivery, D2),
             (None, None), (maintenance.withdraw_delivery, D3), (maintenance.process_missed_delivery, D3),
             (maintenance.withdraw_delivery, D1), (maintenance.process_missed_delivery, D1)]
    for change, delivery in steps:
        if change is None:
            maintenance.compact_tables(warehouse)
        else:
            change(warehouse, golden_feeds, delivery, "test")
        missing = delivery if change is maintenance.withdraw_delivery else None
        if missing not in clean:
            clean[missing] = rows_of(filled(spark, golden_feeds.without(missing) if missing else golden_feeds))
        assert rows_of(warehouse) == clean[missing], (change, delivery)


def test_withdrawal_uncovers_rows_that_are_still_stored(spark, odd_feeds):
    warehouse = filled(spark, odd_feeds)
    maintenance.withdraw_delivery(warehouse, odd_feeds, D3, "test")
    assert not warehouse.exists("processed", "results_merged")  # nothing was written anew
    assert rows_of(warehouse) == rows_of(filled(spark, odd_feeds.without(D3)))


def stop(*_):
    raise InterruptedError


def test_history_is_not_shuffled_to_find_the_races_of_a_delivery(spark, golden_feeds, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to be broadcast unasked
    try:
        races = maintenance._races_of(golden_feeds, "results", [D3])
        semi_join_null_safe(golden_feeds.conformed("results"), races, ["race_id"]).explain()
    finally:
        spark.conf.set(threshold, usual)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_unknown_delivery_changes_nothing(spark, golden_feeds):
    warehouse = Warehouse.fresh(spark, "test-unknown")
    for change in (maintenance.withdraw_delivery, maintenance.process_missed_delivery):
        with pytest.raises(ValueError, match="no feed rows"):
            change(warehouse, golden_feeds, "2021-07-01", "test")
    assert rows_of(warehouse) == {}


def test_compaction_keeps_what_readers_see(spark, sf0001, monkeypatch):
    feeds = FeedTables(spark, sf0001)
    last = feeds.deliveries()[-1]
    warehouse = Warehouse.fresh(spark, "test-compaction")
    refresh.backfill(warehouse, feeds, last, "test")
    before, seen = rows_of(warehouse, audit=True), rows_of(warehouse)
    assert any(warehouse.stored_rows(layer, name) > len(before[name]) for layer, name in BY_DELIVERY)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("pitwall.warehouse.drop_partition", stop)
        maintenance.compact_tables(warehouse)
    assert rows_of(warehouse, audit=True) == before
    counts = maintenance.compact_tables(warehouse).collect()
    assert all(row.row_count == row.stored_rows == len(before[row.table_name]) for row in counts)
    assert rows_of(warehouse, audit=True) == before
    files = lambda: {table: sorted(warehouse.read(*table).inputFiles()) for table in BY_DELIVERY}
    merged = files()
    assert {len(paths) for paths in merged.values()} == {1}
    maintenance.compact_tables(warehouse)
    assert files() == merged

    reopened = Warehouse(spark, warehouse.root, prefix="compacted")
    reopened.create()
    assert rows_of(reopened, audit=True) == before
    refresh.process_delivery(reopened, ingest.LandedSource(feeds), last, "test")
    assert rows_of(reopened) == seen


def test_compacted_tables_are_read_without_looking_for_superseded_rows(spark, odd_feeds):
    warehouse = filled(spark, odd_feeds)
    before = rows_of(warehouse, audit=True)
    plan = lambda: warehouse.read("processed", "results")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan()
    maintenance.compact_tables(warehouse)
    assert "Join" not in plan() and "Aggregate" not in plan()
    assert rows_of(warehouse, audit=True) == before
    seen = rows_of(warehouse)
    ingest.load_feed(warehouse, "results", odd_feeds.raw("results", D3), D3, "test")
    assert "Join" in plan()
    assert rows_of(warehouse) == seen


def test_large_tables_are_merged_by_the_tasks_that_read_them(spark, golden_feeds, monkeypatch):
    warehouse = filled(spark, golden_feeds)
    before = rows_of(warehouse, audit=True)
    monkeypatch.setattr("pitwall.warehouse.ROWS_TO_SHUFFLE", 0)
    usual = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in usual:
            spark.conf.set(name, "1m")  # a task for each of these small files
        warehouse.compact("processed", "results")
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert len(warehouse.read("processed", "results").inputFiles()) > 1  # a shuffle would give a single one
    assert warehouse.stored_rows("processed", "results") == len(before["results"])
    assert rows_of(warehouse, audit=True) == before


def test_command_line_withdraws_and_compacts(spark, golden_feeds, capsys):
    warehouse = filled(spark, golden_feeds)
    place = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    assert main(["withdraw", *place, "--data", golden_feeds.root, "--date", D3, "--source", "test"]) == 0
    assert {row.file_date for row in warehouse.read("presentation", "race_results").collect()} == {D1, D2}
    assert main(["compact", *place]) == 0
    assert "race_results" in capsys.readouterr().out
