"""Operators against brute-force versions on small, awkward inputs built here."""

import fnmatch
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_time_ms, wildcard_to_regex
from pitwall.operators.deliveries import distinct_rows_by, latest_copy, latest_per_key
from pitwall.operators.ranking import rank_within

DATES = ["2024-03-04", "2024-03-18", "2024-04-01"]


def test_rank_within_matches_sql_rank(spark):
    rows = [(y, p, w) for y in (2020, 2021, None) for p in (None, 1.5, 10.0, 10.0, 3.0) for w in (0, 1)]
    rows += [(2020, 10.0, 1), (2021, None, 0)]
    df = spark.createDataFrame(rows, "season int, pts double, wins int")
    df = df.withColumn("id", F.monotonically_increasing_id())
    ours = rank_within(df.withColumn("pts_key", F.col("pts").cast("decimal(20,3)")), ["season"],
                       [("pts_key", True), ("wins", True)], "rk")
    window = Window.partitionBy("season").orderBy(F.col("pts").desc_nulls_last(), F.col("wins").desc())
    expected = df.withColumn("rk", F.rank().over(window))
    assert sorted((r.id, r.rk) for r in ours.collect()) == sorted((r.id, r.rk) for r in expected.collect())


def test_global_rank_with_ties(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 7.5, 7.5, 1.0, 7.5, 5.0]], "v double")
    ranks = sorted(r.rk for r in rank_within(df, [], [("v", True)], "rk").collect())
    assert ranks == [1, 1, 1, 4, 4, 6]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(DATES),
                          st.integers(0, 3)), min_size=1, max_size=25))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "race bigint, file_date string, v int")
    newest = {}
    for race, d, _ in rows:
        newest[race] = max(newest.get(race, d), d)
    def order(t):
        return (t[0] is None, t[0] or 0, t[1], t[2])

    expected = sorted(((r, d, v) for r, d, v in rows if d == newest[r]), key=order)
    got = sorted(((r.race, r.file_date, r.v) for r in latest_per_key(df, ["race"]).collect()), key=order)
    assert got == expected


def test_latest_copy_keeps_only_the_newest_delivery(spark):
    df = spark.createDataFrame([(1, DATES[0]), (1, DATES[2]), (2, DATES[2]), (3, DATES[1])],
                               "id int, file_date string")
    assert sorted(r.id for r in latest_copy(df).collect()) == [1, 2]
    assert latest_copy(df.where("id > 9")).count() == 0


def test_distinct_rows_fills_fields_from_either_copy(spark):
    # Made-up lap rows: the second copy lost its time text in transit.
    df = spark.createDataFrame([(1, 1, 1, "1:30.000", 90000), (1, 1, 1, None, 90000),
                                (1, 1, 2, "1:31.000", 91000)],
                               "race int, driver int, lap int, time string, ms int")
    rows = sorted(distinct_rows_by(df, ["race", "driver", "lap"]).collect())
    assert [(r.lap, r.time, r.ms) for r in rows] == [(1, "1:30.000", 90000), (2, "1:31.000", 91000)]


@pytest.mark.parametrize("text,expected", [
    ("1:30.100", 90100), ("0:59.999", 59999), ("12:00.000", 720000), ("1:60.000", None),
    ("1:5.000", None), ("1:05.00", None), ("\\N", None), ("", None), ("DNF", None),
    (" 1:05.000", None), (None, None)])
def test_lap_time_parser(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lap_time_ms(F.col("t")).alias("ms")).first().ms == expected


@pytest.mark.parametrize("pattern", ["lap_times_split_1*.csv", "*_resent.csv", "lap_times_split_?.csv",
                                     "*", "lap.times*", "lap_times_split_1.csv"])
def test_wildcard_matches_like_fnmatch(pattern):
    names = ["lap_times_split_1.csv", "lap_times_split_1_resent.csv", "lap_times_split_12.csv",
             "lap_times_split_2.csv", "lapxtimes_split_1.csv", "LAP_TIMES_SPLIT_1.CSV"]
    regex = re.compile(wildcard_to_regex(pattern))
    assert [bool(regex.match(n)) for n in names] == [fnmatch.fnmatchcase(n, pattern) for n in names]


def test_lap_time_parser_survives_huge_minutes(spark):
    df = spark.createDataFrame([("99999999999999999999:00.000",), ("35791:23.648",), ("35791:23.647",)], "t string")
    assert [r.ms for r in df.select(lap_time_ms(F.col("t")).alias("ms")).collect()] == [None, None, 2147483647]
