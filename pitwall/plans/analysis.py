"""Dominance reports over scored top-ten finishes.

Three parameterised functions cover every report: ``dominance`` (count, total
and mean score per driver or team, above a minimum number of finishes,
optionally within a season range), ``ranked_dominance`` (the same with a
competition rank by mean) and ``season_trend`` (season figures for the
all-time top k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import semi_join_null_safe
from pitwall.operators.ranking import rank_within, top_by_rank


def _figures():
    return [F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points")]


def dominance(scored: DataFrame, by: str, min_finishes: int,
              first_year: int | None = None, last_year: int | None = None,
              ordered: bool = True) -> DataFrame:
    """Per ``by`` value (NULL is one group): finishes, total and mean score, kept at ``min_finishes``+.

    With a season range, only finishes inside it count, including towards the minimum.
    """
    rows = scored
    if first_year is not None:
        rows = rows.where(F.col("race_year") >= first_year)
    if last_year is not None:
        rows = rows.where(F.col("race_year") <= last_year)
    out = (rows.groupBy(by).agg(*_figures())
               .where(F.col("total_races") >= F.lit(min_finishes)))
    return out.orderBy(F.col("avg_points").desc()) if ordered else out


def ranked_dominance(scored: DataFrame, by: str, min_finishes: int, rank_col: str,
                     ordered: bool = True) -> DataFrame:
    """``dominance`` with ``rank_col`` = 1 + number of kept groups with a higher mean."""
    kept = dominance(scored, by, min_finishes, ordered=False)
    out = rank_within(kept, [], [("avg_points", True)], rank_col)
    out = out.select(by, "total_races", "total_points", "avg_points", rank_col)
    return out.orderBy(F.col("avg_points").desc()) if ordered else out


def season_trend(scored: DataFrame, by: str, min_finishes: int, top: int) -> DataFrame:
    """Season-by-season figures for the all-time top ``top`` (ties at the edge included)."""
    ranked = ranked_dominance(scored, by, min_finishes, "__rank", ordered=False)
    leaders = top_by_rank(ranked, "__rank", top).select(by)
    rows = semi_join_null_safe(scored, leaders, [by])
    return (rows.groupBy("race_year", by).agg(*_figures())
                .orderBy(F.col("race_year").asc(), F.col("avg_points").desc()))


def register_views(scored: DataFrame, prefix: str = "") -> list[str]:
    """Name the scored finishes and the two all-time rankings as temporary views for SQL users.

    Views: ``<prefix>calculated_race_results``, ``<prefix>ranked_drivers`` (at least 50
    finishes) and ``<prefix>ranked_teams`` (at least 100). They are definitions only;
    nothing runs until a query reads them.
    """
    views = {
        f"{prefix}calculated_race_results": scored,
        f"{prefix}ranked_drivers": ranked_dominance(scored, "driver_name", 50, "driver_rank",
                                                    ordered=False),
        f"{prefix}ranked_teams": ranked_dominance(scored, "team_name", 100, "team_rank",
                                                  ordered=False),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
