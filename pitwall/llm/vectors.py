"""Exact top-k search by inner product with a three-phase uniform threshold.

A score is the sum of the partial scores of several slices of the vector. First every
block of candidates lists those best in any one slice, which yields real scores and so a
safe cutoff per query. An entry that reaches the cutoff must reach an equal share of it
in at least one slice; only such entries are collected, and their full scores resolved.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

#: Rows of a block of candidates and of a block of queries, on average.
CANDIDATE_ROWS = 1024
QUERY_ROWS = 2048
SLICES = 2
#: Components are compared as the integers ``floor(SCALE * x)``.
SCALE = 64


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE)


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond what doubles hold exactly, with Python integers."""
    most = queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0)
    if most < 2**53:
        return queries @ rows.T
    whole = lambda matrix: np.array([[int(x) for x in row] for row in matrix], dtype=object)
    return whole(queries) @ whole(rows).T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Mask of each row's ``k`` highest entries and all that tie with the last of them."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool)
    return scores >= np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]


def _entries(queries: pd.DataFrame, rows: pd.DataFrame, k: int, sufficient: Callable) -> pd.DataFrame:
    """The ``k`` best of the block's entries that ``sufficient`` selects, per query."""
    left, right = _matrix(queries["embedding"]), _matrix(rows["embedding"])
    parts = [_products(a, b) for a, b in zip(np.array_split(left, SLICES, axis=1), np.array_split(right, SLICES, axis=1))]
    ids = rows["vec_id"].to_numpy()
    other = queries["vec_id"].to_numpy()[:, None] != ids[None, :]
    query, row = np.nonzero(sufficient(parts) & other)
    found = pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[query], "vec_id": ids[row],
                          "score": sum(part[query, row] for part in parts).astype(np.int64)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("query_id").cumcount() < k]


def _in_blocks(queries: DataFrame, rows: DataFrame, apply: Callable) -> DataFrame:
    grouped = [side.groupBy("dims", "query_block", "row_block") for side in (queries, rows)]
    return grouped[0].cogroup(grouped[1]).applyInPandas(apply, "query_id long, vec_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries among
    its rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. Rows that share the query's id, have another number of components,
    or whose vector or id is null or holds a null or non-finite component take no part.
    A ``vec_id`` that occurs more than once counts once, with its smallest vector.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & (F.size("embedding") > 0))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("dims", F.size("embedding")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = -(-total // CANDIDATE_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anew = [F.col(name).alias(name) for name in rows.columns]
    queries = rows.where(is_query).select(*anew).withColumn("query_block", block(query_blocks))
    asked_everywhere = queries.withColumn("row_block", every(row_blocks))
    candidates = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))

    def listed(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return _entries(queries, rows, k, lambda parts: np.any([_best(part, k + 1) for part in parts], axis=0))

    local = _first(_in_blocks(asked_everywhere, candidates, listed), k)
    cutoffs = local.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))

    def collected(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        cutoff = queries["cutoff"].astype(float).fillna(-np.inf).to_numpy()[:, None]
        return _entries(queries, rows, k, lambda parts: np.any([part >= cutoff / SLICES for part in parts], axis=0))

    with_cutoffs = queries.join(cutoffs, "vec_id", "left").withColumn("row_block", every(row_blocks))
    return _first(_in_blocks(with_cutoffs, candidates, collected), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
