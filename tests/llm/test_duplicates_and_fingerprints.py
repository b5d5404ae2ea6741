import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import components, fingerprints, near_duplicates


def groups_by_hand(rows, width, percent):
    """Smallest id of each document's group, comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_groups_equal_comparing_all_pairs(spark, data_root, odd_documents, width, percent):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    for docs in (odd_documents, documents):
        found = near_duplicates.near_duplicate_groups(docs, width, percent).collect()
        rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
        assert sorted((row.doc_id, row.n_shingles, row.component_id) for row in found) == groups_by_hand(rows, width, percent)
        assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_links_within_a_family_just_below_the_limit(spark):
    # Made-up texts: all share a passage and are 77% alike; 50 pairs share five more words and are 80% alike.
    passage = [f"p{i}" for i in range(204)]
    own = lambda key: [f"w{key // 2 if key < 100 and i < 5 else key + 1000}x{i}" for i in range(30)]
    docs = spark.createDataFrame([(key, " ".join(passage + own(key))) for key in range(800)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, width=5, percent=80).collect()
    assert {row.doc_id: row.component_id for row in found} == {key: key // 2 * 2 if key < 100 else key for key in range(800)}


@pytest.mark.parametrize("percent", [70, 80, 85, 90, 100])
def test_hardly_a_pair_at_the_limit_misses_every_band(percent):
    shingles = np.sort(np.random.default_rng(1).integers(0, 2**63, 2000, dtype=np.uint64))
    rows = near_duplicates.band_rows(percent)
    bands = len(near_duplicates.signature(shingles, rows))
    assert (1 - (percent / 100) ** rows) ** bands < 1 / 30_000


def test_one_document_of_each_group_stays(odd_documents):
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14]
    assert near_duplicates.drop_near_duplicates(odd_documents.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    nodes = spark.range(200).select(F.col("id").alias("node"), F.col("id").alias("root"))
    links = spark.range(149).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {row.node: row.root for row in components.join_components(nodes, links).collect()}
    assert found == {node: 0 if node < 150 else node for node in range(200)}


def test_next_document_and_its_half(odd_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    order = sorted(texts)
    rows = fingerprints.with_next(docs, ["doc_id", "text"]).withColumn(
        "edited", fingerprints.half_edited(F.coalesce("text", F.lit("")), F.coalesce("next.text", F.lit("")))).collect()
    assert len(rows) == len(order)
    for row in rows:
        following = order[(order.index(row.doc_id) + 1) % len(order)]
        own, half = texts[row.doc_id], len(texts[row.doc_id]) // 2
        assert row.next.doc_id == following
        assert row.edited == own[: len(own) - half] + texts[following][:half]


def test_next_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 3)
    ids = [0, 1, 2, 50, 51, 1000, 1001, 1002, 1003, 5000]
    docs = spark.createDataFrame([(key, str(key)) for key in ids], "doc_id long, text string")
    found = {row.doc_id: row.next.doc_id for row in fingerprints.with_next(docs, ["doc_id"]).collect()}
    assert found == dict(zip(ids, ids[1:] + ids[:1]))


def test_fingerprints_follow_order_and_repeats(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {"base": words, "same": words, "swapped": words[200:] + words[:200], "shuffled": words[::-1],
             "edited": words[:380] + ["x"] * 20, "none": [], "blank": [""]}
    docs = spark.createDataFrame([(name, " ".join(text)) for name, text in texts.items()], "name string, text string")
    made = fingerprints.with_fingerprint(docs, "text", "print")
    base = made.where("name = 'base'").select(F.col("print").alias("base"))
    like = {row.name: row.like for row in made.crossJoin(base).select("name", fingerprints.likeness("print", "base").alias("like")).collect()}
    assert like["same"] == 1
    assert like["edited"] > 0.7 > like["swapped"] > like["shuffled"]
    prints = {row.name: row.print for row in made.collect()}
    assert prints["none"] == prints["blank"] != prints["base"]


def test_fingerprints_follow_the_order_and_number_of_repeated_passages(spark):
    words, sentences = [f"w{i}" for i in range(400)], [" ".join(f"s{i}x{j}" for j in range(10)) for i in range(60)]
    twice = [sentence for sentence in sentences for _ in range(2)]
    pairs = [("often", " ".join(words * 3), " ".join(words * 30)), ("moved", " ".join(twice), " ".join(twice[::7] + [
        sentence for place, sentence in enumerate(twice) if place % 7][::-1])), ("same", " ".join(twice), " ".join(twice))]
    docs = spark.createDataFrame(pairs, "name string, one string, other string")
    made = fingerprints.with_fingerprint(fingerprints.with_fingerprint(docs, "one", "a"), "other", "b")
    like = {row.name: row.like for row in made.select("name", fingerprints.likeness("a", "b").alias("like")).collect()}
    assert like["same"] == 1
    assert like["often"] < 0.3 and like["moved"] < 0.5
