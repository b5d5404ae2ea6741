"""Hand-computed standings and dominance on a tiny season set."""

import pytest

from pitwall import jobs
from pitwall.plans import analysis, marts
from pitwall.plans.tables import FeedTables
from tests.fixtures import golden_tables, write_landed


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_landed(golden_tables(spark), str(tmp_path_factory.mktemp("golden")))


def test_row_counts(spark, golden_dir):
    feeds = FeedTables(spark, golden_dir)
    assert marts.current_race_results(feeds).count() == 12
    assert marts.scored_results_from_history(feeds).count() == 11


def test_driver_standings(spark, golden_dir):
    rows = {(r.race_year, r.driver_name, r.team): (r.total_points, r.wins, r.rank)
            for r in jobs.driver_standings(spark, golden_dir).collect()}
    assert rows == {
        (2020, "Ana Reyes", "Apex"): (10.0, 1, 1),
        (2020, "Bo Lind", "Borealis"): (10.0, 0, 2),
        (2020, "Cy Okoro", "Borealis"): (10.0, 0, 2),
        (2020, "Di Marsh", "Apex"): (0.5, 0, 4),
        (2021, "Bo Lind", "Borealis"): (16.0, 1, 1),
        (2021, "Ana Reyes", "Apex"): (10.0, 1, 2),
        (2021, "Ana Reyes", "Borealis"): (6.0, 0, 3),
    }


def test_constructor_standings(spark, golden_dir):
    rows = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
            for r in jobs.constructor_standings(spark, golden_dir).collect()}
    assert rows == {(2020, "Borealis"): (20.0, 0, 1), (2020, "Apex"): (10.5, 1, 2),
                    (2021, "Borealis"): (22.0, 1, 1), (2021, "Apex"): (10.0, 1, 2)}


def test_dominance_thresholds(spark, golden_dir):
    scored = marts.scored_results_from_history(FeedTables(spark, golden_dir))
    two = analysis.dominance(scored, "driver_name", 2).collect()
    assert [(r.driver_name, r.total_races, r.total_points) for r in two] == [
        ("Ana Reyes", 3, 29), ("Bo Lind", 4, 36), ("Cy Okoro", 2, 17), ("Di Marsh", 2, 11)]
    assert two[0].avg_points == pytest.approx(29 / 3)
    three = analysis.dominance(scored, "driver_name", 3).collect()
    assert [r.driver_name for r in three] == ["Ana Reyes", "Bo Lind"]


def test_ranked_ties_share_rank(spark, golden_dir):
    scored = marts.scored_results_from_history(FeedTables(spark, golden_dir))
    ranked = analysis.ranked_dominance(scored, "team_name", 1, "team_rank").collect()
    assert [r.team_rank for r in ranked] == sorted(r.team_rank for r in ranked)
    assert ranked[0].team_rank == 1


def test_unparseable_start_times_give_null(spark, golden_dir):
    rows = {r.race_id: r.reason for r in jobs.unparseable_race_times(spark, golden_dir).collect()}
    assert rows == {2: "no time", 5: "bad time", 4: "bad time"}


def test_orphans_are_reported(spark, golden_dir):
    rows = {(r.result_id, r.missing) for r in jobs.orphan_results(spark, golden_dir).collect()}
    assert rows == {(9, "circuit"), (12, "driver")}


def test_views_answer_sql(spark, golden_dir):
    scored = marts.scored_results_from_history(FeedTables(spark, golden_dir))
    names = analysis.register_views(scored, prefix="golden_")
    assert names[0] == "golden_calculated_race_results"
    top = spark.sql("SELECT driver_name, avg(calculated_points) AS mean "
                    "FROM golden_calculated_race_results "
                    "GROUP BY driver_name HAVING count(*) >= 3 ORDER BY mean DESC")
    assert [r.driver_name for r in top.collect()] == ["Ana Reyes", "Bo Lind"]
    assert spark.sql("SELECT count(*) AS n FROM golden_ranked_teams").first().n == 0
