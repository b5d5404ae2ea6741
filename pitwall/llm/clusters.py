"""Exact k-means on integer vectors, with most centroids ruled out by n-simplex bounds.

Distances to a few pivots fix where a vector lies above the simplex that the pivots span:
its coordinates along the base, and its height. Those apex coordinates are stored once.
The distance between two apexes never exceeds the distance of the vectors, and with one
of them mirrored below the base it never falls short of it. A centroid whose lower bound
exceeds another's upper bound can't be the nearest; the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

#: Components are compared as the integers ``floor(SCALE * x)``, below LIMIT in size.
SCALE, LIMIT = 64, 2**27
PIVOTS = 8
#: Vectors compared in one numpy pass.
BLOCK_ROWS = 2048
#: Rounding allowed for in the bounds, as a share of the squared distances they come from.
_SLACK = 1e-7


def _squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to a few others."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in others], axis=1)


class Simplex:
    """The simplex over those pivots that add a dimension to it."""

    def __init__(self, pivots: np.ndarray) -> None:
        self.pivots, self.corners = pivots[:1], np.zeros((0, 0))
        for pivot in pivots[1:]:
            apex = self.apexes(pivot[None])[0]
            if apex[-1] ** 2 > 1e-6 * (apex**2).sum():
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])
                self.pivots = np.vstack([self.pivots, pivot])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the base, and the height above it, from distances to the pivots."""
        away = _squared(vectors, self.pivots).astype(np.float64)
        along = np.linalg.solve(self.corners, (away[:, :1] - away[:, 1:] + (self.corners**2).sum(axis=1)).T / 2).T
        height = np.sqrt(np.maximum(away[:, 0] - (along**2).sum(axis=1), 0))
        return np.column_stack([along, height])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Mask of the centroids that may be nearest to each vector, from apex coordinates alone."""
    lower = np.maximum((apexes**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * apexes @ centres.T, 0)
    upper = lower + 4 * np.outer(apexes[:, -1], centres[:, -1])
    slack = _SLACK * ((apexes**2).sum(axis=1) + (centres**2).sum(axis=1).max())
    return lower <= upper.min(axis=1, keepdims=True) + slack[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smallest) and the squared distance to it."""
    row, centroid = np.nonzero(possible(apexes, centres))
    distances = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    distances[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    return distances.argmin(axis=1), distances.min(axis=1)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind)


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """Vectors with their apex coordinates, computed once for all rounds."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column(1), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(list(apexes), pa.list_(pa.float64()))], names=["vec_id", "vector", "apex"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return stored(vectors.mapInArrow(project, f"vec_id {kind}, vector array<int>, apex array<double>"), "apexes")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, centres: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = _matrix(part.column(1), np.int64)
            yield part, vectors, *nearest(vectors, _matrix(part.column(2), np.float64), centroids, centres)


def _moved(table: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; without vectors it stays."""
    centres = simplex.apexes(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, centres):
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.ravel()) for part in (cluster, place, sums, np.broadcast_to(counts[:, None], sums.shape))],
            names=["cluster", "place", "total", "n"])

    totals = (table.mapInArrow(add_up, "cluster long, place long, total long, n long")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid and component
        moved[row["cluster"], row["place"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(embeddings: DataFrame, dims: int = 64, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Clusters of all vectors with ``dims`` components, after some rounds of k-means.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    that are null, of another length, or hold null or non-finite components take no part.
    The first centroids are the vectors with the smallest hashes of their ids (a null id
    hashes as an empty one, equal hashes go by vector); with fewer vectors than
    ``clusters`` there are as many centroids. Repeated rows all count. A component of
    2 million or more stops the job, as distances would not fit 64 bits.

    Returns a row per vector: ``vec_id``, ``cluster``, the squared ``distance``, its sum
    over the cluster (``cluster_inertia``) and over all (``inertia``), and ``centroid``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(x.cast("double") * SCALE)
    kept = embeddings.where((F.size("embedding") == dims) & F.forall("embedding", finite))
    vectors = kept.select("vec_id", F.transform("embedding", lambda x: F.when(F.abs(whole(x)) < LIMIT, whole(x)).otherwise(
        F.raise_error(F.lit(f"a component reaches {LIMIT // SCALE}"))).cast("int")).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    sizes = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], f"{schema}, {sizes.partition(', ')[2]}")
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)
    simplex = Simplex(centroids[:PIVOTS])
    table = _with_apexes(vectors, simplex)
    for _ in range(rounds):
        centroids = _moved(table, simplex, centroids)
    centres = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids, centres):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(assign, schema), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = [(cluster, own, sum(inertia.values()), centroids[cluster].tolist()) for cluster, own in inertia.items()]
    return found.join(F.broadcast(found.sparkSession.createDataFrame(summary, sizes)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
