"""Delivery loads, per-race replacement, refresh and backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest, refresh
from pitwall.plans.tables import FeedTables
from pitwall.sources.feeds import FEED_ORDER
from pitwall.warehouse import Warehouse, align_to_columns
from tests.fixtures import D1, D2, D3, golden_tables, write_landed

AUDIT = {"ingestion_date", "created_date"}
LOADED_AT = dt.datetime(2024, 1, 1, 12, 0, 0)


def _rows(df):
    cols = [c for c in df.columns if c not in AUDIT]
    return sorted(df.select(*cols).collect(), key=repr)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_landed(golden_tables(spark), str(tmp_path_factory.mktemp("golden-loads")))


def test_replay_equals_backfill(spark, sf0001):
    feeds = FeedTables(spark, sf0001)
    deliveries = feeds.deliveries()
    replayed = Warehouse.fresh(spark, "test-replay")
    refresh.replay(replayed, ingest.LandedSource(feeds), deliveries, "test", loaded_at=LOADED_AT)
    filled = Warehouse.fresh(spark, "test-backfill")
    refresh.backfill(filled, feeds, deliveries[-1], "test", loaded_at=LOADED_AT)
    for layer, name in refresh.ALL_TABLES:
        a, b = replayed.read(layer, name), filled.read(layer, name)
        assert a.columns == b.columns, name
        assert _rows(a) == _rows(b), name


def test_reloading_a_delivery_changes_nothing(spark, golden_dir):
    feeds = FeedTables(spark, golden_dir)
    wh = Warehouse.fresh(spark, "test-rerun")
    source = ingest.LandedSource(feeds)
    for d in (D1, D2):
        refresh.process_delivery(wh, source, d, "test", loaded_at=LOADED_AT)
    before = {t: _rows(wh.read(layer, t)) for layer, t in refresh.ALL_TABLES if wh.exists(layer, t)}
    refresh.process_delivery(wh, source, D2, "test", loaded_at=LOADED_AT)
    after = {t: _rows(wh.read(layer, t)) for layer, t in refresh.ALL_TABLES if wh.exists(layer, t)}
    assert before == after


def test_partial_redelivery_replaces_the_whole_race(spark, tmp_path):
    tables = golden_tables(spark)
    later = tables["results"].where(F.col("resultId") == 1).withColumn("file_date", F.lit(D3))
    tables["results"] = tables["results"].unionByName(later)
    folder = write_landed(tables, str(tmp_path))
    feeds = FeedTables(spark, folder)
    wh = Warehouse.fresh(spark, "test-partial")
    refresh.replay(wh, ingest.LandedSource(feeds), [D1, D2, D3], "test", refresh=False)
    race1 = wh.read("processed", "results").where("race_id = 1").collect()
    assert [(r.result_id, r.file_date) for r in race1] == [(1, D3)]
    others = wh.read("processed", "results").where("race_id = 2").count()
    assert others == 4


def test_bad_or_missing_delivery_writes_nothing(spark, golden_dir):
    feeds = FeedTables(spark, golden_dir)
    wh = Warehouse.fresh(spark, "test-bad-date")
    source = ingest.LandedSource(feeds)
    with pytest.raises(ValueError):
        ingest.ingest_feed(wh, source, "results", "2021-02-30", "test")
    with pytest.raises(ValueError):
        ingest.ingest_feed(wh, source, "results", "2021-05-01", "test")
    with pytest.raises(ValueError):
        refresh.process_delivery(wh, source, "21-03-21", "test")
    assert not any(wh.exists("processed", f) for f in FEED_ORDER)


def test_empty_feed_reports_zero_and_keeps_table(spark, golden_dir):
    feeds = FeedTables(spark, golden_dir)
    wh = Warehouse.fresh(spark, "test-empty")
    report = dict(ingest.ingest_batch(wh, ingest.LandedSource(feeds), D1, "test"))
    assert report == {"circuits": 2, "races": 5, "constructors": 2, "drivers": 4, "results": 9,
                      "pit_stops": 0, "lap_times": 0, "qualifying": 0}
    assert not wh.exists("processed", "lap_times")
    report = dict(ingest.ingest_batch(wh, ingest.LandedSource(feeds), D2, "test"))
    assert report["results"] == 3
    assert wh.read("processed", "results").count() == 12


def test_align_rejects_missing_or_extra_columns(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert align_to_columns(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError):
        align_to_columns(df, ["a"])
    with pytest.raises(ValueError):
        align_to_columns(df, ["a", "b", "c"])


def test_processed_schemas(spark, golden_dir):
    feeds = FeedTables(spark, golden_dir)
    wh = Warehouse.fresh(spark, "test-schema")
    ingest.ingest_batch(wh, ingest.LandedSource(feeds), D1, "test")
    races = wh.read("processed", "races")
    assert races.columns == ["race_id", "round", "circuit_id", "name", "ingestion_date",
                             "race_timestamp", "data_source", "file_date", "race_year"]
    assert dict(races.dtypes)["race_timestamp"] == "timestamp"
    assert wh.read("processed", "results").columns[-1] == "race_id"
    stamps = {r.race_id: r.race_timestamp for r in races.collect()}
    assert stamps[1] == dt.datetime(2020, 3, 1, 14, 0)
    assert stamps[2] is None and stamps[4] is None and stamps[5] is None
    names = {r.driver_id: r.name for r in wh.read("processed", "drivers").collect()}
    assert names[1] == "Ana Reyes"


def test_layer_reset_only_touches_its_own_layer(spark, golden_dir, tmp_path):
    feeds = FeedTables(spark, golden_dir)
    wh = Warehouse.fresh(spark, "test-reset")
    ingest.ingest_batch(wh, ingest.LandedSource(feeds), D1, "test")
    refresh.refresh_presentation(wh, D1)
    outside = tmp_path / "keep.txt"
    outside.write_text("made up for the test")
    wh.reset("presentation")
    assert not wh.exists("presentation", "race_results")
    assert wh.exists("processed", "results") and wh.read("processed", "results").count() == 9
    assert outside.exists()
    with pytest.raises(ValueError):
        wh.reset("raw")


def test_refresh_leaves_no_row_that_joins_no_more(spark, golden_dir):
    feeds = FeedTables(spark, golden_dir)
    wh = Warehouse.fresh(spark, "test-unjoined")
    refresh.replay(wh, ingest.LandedSource(feeds), [D1, D2], "test")
    drivers = feeds.raw("drivers", D2).withColumn("driverId", F.col("driverId") + 50)
    ingest.load_feed(wh, "drivers", drivers, D2, "test")
    refresh.refresh_race_results(wh, D2)
    assert {row.file_date for row in wh.read("presentation", "race_results").collect()} == {D1}


def test_standings_refresh_skips_other_seasons(spark, golden_dir):
    wh = Warehouse.fresh(spark, "test-seasons")
    refresh.replay(wh, ingest.LandedSource(FeedTables(spark, golden_dir)), [D1, D2], "test")
    affected = refresh.results_of_touched_seasons(wh, D2)
    assert {row.race_year for row in affected.collect()} == {2021}
    assert "EqualTo(race_year,2021)" in affected._jdf.queryExecution().toString()
