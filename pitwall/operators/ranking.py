"""Competition ranking ("1, 2, 2, 4") that scales past one task per partition.

``rank_within`` counts, for each row, the rows of its partition with a strictly
better sort key. It first collapses rows to their distinct sort keys with a
count, ranks those keys with a running sum, and joins the rank back. The
window therefore sees one row per distinct score instead of one row per
entry, which keeps a large partition (a season, or the whole table for a
global ranking) from landing in a single task with all of its rows. Sort keys
must compare exactly (integers, decimals or values computed deterministically
such as a mean of integers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(name: str, descending: bool) -> Column:
    return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last()


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[tuple[str, bool]],
                rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows in the same partition with a better key.

    ``order_by`` holds ``(column, descending)`` pairs; NULLs rank last. Ties
    share a rank and leave a gap, exactly like SQL ``RANK()``.
    """
    keys = [*partition_by, *[c for c, _ in order_by]]
    aliases = [f"__rk{i}" for i in range(len(keys))]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    window = (Window.partitionBy(*partition_by) if partition_by else Window.partitionBy())
    window = window.orderBy(*[_ordered(c, d) for c, d in order_by]).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = counts.select(
        *[F.col(k).alias(a) for k, a in zip(keys, aliases)],
        (F.coalesce(F.sum("__n").over(window), F.lit(0)) + 1).cast("int").alias(rank_col))
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    return df.join(ranked, on=cond, how="inner").drop(*aliases)


def top_by_rank(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked ``k`` or better; ties at the edge make the result larger than ``k``."""
    return ranked.where(F.col(rank_col) <= F.lit(k))
