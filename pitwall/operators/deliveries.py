"""Delivery-aware selections: the current copy of a dimension, the current rows of a fact.

A dimension arrives as a full copy in every delivery, so its current state is
the copy of the latest delivery. A fact is replaced race by race: for each
race the rows of the latest delivery that carried it are current, repeats
included. Both are expressed declaratively, so a history of deliveries can be
reduced to its end state in one distributed pass instead of replaying loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task gets, about, when a history is dealt out.
ROWS_PER_TASK = 200_000
#: Parts up to which Spark writes shuffled rows straight to disk; to deal out into more, a task
#: first holds all that it has read in memory.
UNHELD_PARTS = 200
#: Rows that a task gets at most, about, before a longer history is dealt out into more parts.
MOST_ROWS_PER_TASK = 1_000_000


def of_delivery(df: DataFrame, file_date: str, column: str = "file_date") -> DataFrame:
    """Rows of one delivery, as a predicate Parquet can push down."""
    return df.where(F.col(column) == F.lit(file_date))


def latest_copy(df: DataFrame, column: str = "file_date") -> DataFrame:
    """Rows of the most recent delivery present in ``df``.

    The newest date is a scalar subquery: Spark evaluates it first and pushes
    the resulting equality into the Parquet scan, so row groups of older
    deliveries are skipped, all within one lazy plan.
    """
    newest = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == newest)


def latest_per_key(df: DataFrame, keys: Sequence[str], column: str = "file_date", then: str | None = None) -> DataFrame:
    """For every key value (NULL being one value), keep the rows of its latest delivery.

    Among rows of that delivery, those where the column ``then`` is 1 come before those
    where it is 0.

    Keys sent more than once are found with a grouped ``max`` and ``min`` over the
    delivery date, partially computed before the shuffle. They are few, one row each, so
    they are broadcast, and their older rows dropped where they are read: ``df`` itself is
    neither shuffled nor sorted, and a key with a large share of the rows costs no more
    than any other.
    """
    aliases = [f"__key{i}" for i in range(len(keys))]
    delivered = F.col(column).cast("date")  # a label that is no date stops the job
    if then is not None:
        delivered = F.unix_date(delivered) * 2 + F.col(then)
    resent = (df.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
                .agg(F.max(delivered).alias("__newest"), F.min(delivered).alias("__oldest"))
                .where("__oldest < __newest"))
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    cond.append(delivered < F.col("__newest"))
    return df.where(delivered.isNotNull()).join(F.broadcast(resent), on=cond, how="left_anti")


def dealt_out(rows: DataFrame, history: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into parts of even size, more of them the longer ``history`` is.

    What follows per key, or per more columns than ``keys``, then needs no further shuffle,
    and no task gets more than a fixed number of rows, however long the history. ``history``
    is what the rows were taken from; counting a stored table reads none of its columns.
    Where tasks must hold rows to deal them out, these first go to tasks of a size that Spark
    keeps even, so that none holds a large piece of the input.
    """
    count = history.count()
    parts = max(min(count // ROWS_PER_TASK + 1, UNHELD_PARTS), count // MOST_ROWS_PER_TASK + 1)
    if parts > UNHELD_PARTS:
        rows = rows.hint("rebalance", UNHELD_PARTS, *keys)
    return rows.repartition(parts, *keys)


def distinct_rows_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key combination, for rows that are copies of each other.

    Used where rows equal in their key count once (for example a lap sent in
    two files). Each other column takes its smallest non-NULL value among the
    copies, so a copy with a field lost in transit does not hide the value the
    other copy carries. The grouped aggregate is partially computed before the
    shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in others]).select(*df.columns)
