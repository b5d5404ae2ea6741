"""Near-duplicate groups by MinHash, confirmed on full shingle sets.

One permutation of the shingles fills all bins of a signature; an empty bin copies the
first filled one in an order of its own (optimal densification). Bands of bins are
buckets. In a bucket every member is compared with one hub at a time, so the number of
pairs grows with the members and not with their square; buckets that still hold several
groups get other hubs until a pass finds no further link. Texts that are alike but below
the limit can hide a link from every hub, so what such buckets still hold is joined
exactly, by the rarest shingles of each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.components import join_components
from pitwall.llm.shingles import scramble, shingle_sets
from pitwall.llm.storage import stored

#: Bins of a signature, and the share of pairs just at the limit that may miss each other in every band.
BINS, MISSED = 480, 1 / 32_000

#: Counters for how common shingles are; those that share one count as equally common.
SLOTS = 2**18

_EDGES = (np.arange(1, BINS, dtype=np.float64) / BINS * 2.0**64).astype(np.uint64)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, BINS, dtype=np.uint64)
#: For each bin, the order in which it looks for a filled one.
_DONORS = np.argsort(np.random.default_rng(12).random((BINS, BINS)), axis=1).astype(np.int16)


def band_rows(percent: int) -> int:
    """Bins per band: as many as ``MISSED`` allows, so that few texts below the limit meet.

    At 85% that is 48 bands of 10 bins, which miss about one pair in 37,000; at 80% it is
    60 bands of 8 bins, which miss one in 61,000.
    """
    enough = [rows for rows in range(1, BINS + 1) if (1 - (percent / 100) ** rows) ** (BINS // rows) <= MISSED]
    return max(enough, default=1)


def signature(shingles: np.ndarray, rows: int) -> np.ndarray:
    """Band hashes (one per band) of a non-empty sorted shingle set."""
    firsts = np.concatenate(([0], np.searchsorted(shingles, _EDGES)))
    filled = np.concatenate((firsts[1:], [len(shingles)])) > firsts
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    source[empty] = _DONORS[empty, filled[_DONORS[empty]].argmax(axis=1)]
    bins = scramble(shingles[firsts[source]] ^ _SEEDS)
    bands = bins[: BINS // rows * rows].reshape(-1, rows)
    return scramble(bands.sum(axis=1, dtype=np.uint64)).view(np.int64)


def set_digest(shingles: np.ndarray) -> int:
    """One 64-bit value for the whole set, equal for texts with equal sets."""
    mixed = scramble(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(scramble(np.array([mixed], dtype=np.uint64)).view(np.int64)[0])


def _signed(docs: DataFrame, width: int, rows: int) -> DataFrame:
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("node", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for shingles in shingle_sets(_texts(batch.column(1)), width):
                sizes.append(len(shingles))
                nodes.append(set_digest(shingles) if len(shingles) else None)
                bands.append(signature(shingles, rows) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _texts(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of every text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles for shingles in shingle_sets(_texts(batch.column(0)), width) if len(shingles)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_digest(shingles) for shingles in found], pa.int64()),
                 pa.array([shingles.view(np.int64) for shingles in found], pa.list_(pa.int64()))],
                names=["node", "shingles"])

    return docs.select("text").mapInArrow(build, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a``, ``b`` whose full sets reach the similarity."""
    side = lambda end: sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(side("b"), "b").join(side("a"), "a").where(shared * 100 >= union * percent).select("a", "b")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which each set must meet any other that reaches the similarity.

    All sets are put in one order, rare shingles first. ``most`` is the size of the largest
    set that can reach the similarity if this shingle is the first that both share.
    """
    slot = F.col("shingle").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot).agg(F.count("*").alias("n")).toArrow()
    uses = np.zeros(SLOTS, dtype=np.int32)
    uses[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(uses)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, root, values in zip(*(batch.column(place) for place in range(3))):
                shingles = values.values.to_numpy()
                used, n = shared.value[shingles & (SLOTS - 1)], len(shingles)
                order = np.lexsort((shingles, used))
                most = (n - np.arange(n)) * (100 + percent) // percent - n
                near = (most * 100 >= n * percent)
                found = int(near.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[order][near]), pa.array(np.full(found, node.as_py())), pa.array(np.full(found, root.as_py())),
                     pa.array(np.full(found, n)), pa.array(most[near])], names=["shingle", "node", "root", "n", "most"])

    return sets.select("node", "root", "shingles").mapInArrow(pick, "shingle long, node long, root long, n long, most long")


def _remaining_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All ``a``, ``b`` of different roots that may reach the similarity; none that does is left out."""
    rarest = stored(_rarest(sets, percent), "rarest-shingles")
    roots = rarest.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    # Two of different groups are never both of the largest: its members needn't meet each other.
    largest = roots.groupBy("shingle").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("roots"))
    entries = stored(rarest.join(largest.where("roots > 1").drop("roots"), "shingle"), "shared-shingles")
    side = lambda end, rows: rows.select("shingle", *[F.col(name).alias(f"{name}_{end}") for name in ("node", "root", "n", "most")])
    smaller, inside = F.col("n") <= F.col("most"), F.col("root") == F.col("largest")
    meet = lambda a, b: side("a", entries.where(smaller & a)).join(side("b", entries.where(b)), "shingle").where(
        "root_a <> root_b and n_a <= n_b and n_b <= most_a and n_a <= most_b")
    return meet(~inside, F.lit(True)).unionByName(meet(inside, ~inside)).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group)
    and ``kept`` (whether the document is that one) for every row of ``docs``. Texts with
    equal sets are one node from the start. Null and empty texts, and those of white
    space only, have no shingles, stand alone and are kept. Rows that repeat an id are
    grouped by their own texts.
    """
    signed = stored(_signed(docs, width, band_rows(percent)), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    placed = stored(nodes.select("node", "n", "doc_id", F.posexplode("bands").alias("band", "value"))
                    .select("node", "n", "doc_id", F.xxhash64("band", "value").alias("bucket")), "buckets")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(placed.join(stored(shared, "bucket-sizes"), "bucket"), "bucket-members")

    # Texts meet ids by a sort-merge join at every size, so disk use grows evenly with the texts.
    reps = stored(members.select("doc_id").distinct(), "representatives").hint("merge")
    sets = stored(_sets(docs.join(reps, docs["doc_id"].eqNullSafe(reps["doc_id"]), "left_semi"), width)
                  .dropDuplicates(["node"]), "shingle-sets")
    labels = stored(members.select("node", F.col("node").alias("root")).distinct(), "component-labels")

    # Whoever meets the most others is likely what they were copied from: the first hubs.
    standing = members.groupBy("node").agg(F.sum("members").alias("met"))
    ordered = members.join(stored(standing, "standing"), "node")
    for turn in range(members.count() + 1):
        open_members = stored(ordered.join(labels, "node"), "open-members")
        order = F.col("met") if turn == 0 else F.xxhash64("node", "bucket", F.lit(turn))
        hubs = stored(open_members.groupBy("bucket").agg(
            F.max(F.struct(order.alias("order"), "node", "root", "n")).alias("hub"),
            F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("bucket", "hub"), "hubs")
        likely = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent
        pairs = open_members.join(hubs, "bucket").where(likely & (F.col("root") != F.col("hub.root")))
        pairs = stored(pairs.select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
        links = stored(_confirmed(pairs, sets, percent), "links")
        if links.isEmpty():
            break
        labels = join_components(labels, links)

    apart = open_members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unsettled = stored(open_members.join(apart, "bucket", "left_semi").select("node", "root").distinct(), "unsettled")
    pairs = stored(_remaining_pairs(stored(sets.join(unsettled, "node"), "unsettled-sets"), percent), "pairs")
    labels = join_components(labels, stored(_confirmed(pairs, sets, percent), "links"))

    grouped = signed.select("doc_id", "n_shingles", "node").join(labels, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    first = stored(grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")), "groups")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.join(first, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat both id and text one stays.
    """
    groups = stored(near_duplicate_groups(docs, width, percent), "near-duplicates")
    ids = stored(groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "copies")
    dropped, repeated = ids.where("not kept").select("doc_id").hint("merge"), ids.where("kept").select("doc_id")
    kept = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
    same = kept["doc_id"].eqNullSafe(repeated["doc_id"])
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
