import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import clusters, queries, repeats, whitening


def without_repeats(texts, length):
    """Words, removed word positions and kept text of each text, by looking at every window."""
    words = [(text or "").encode().split() for text in texts]
    windows = lambda own: (tuple(own[i : i + length]) for i in range(len(own) - length + 1))
    starts = Counter(window for own in words for window in windows(own))
    found = []
    for own in words:
        removed = {i + j for i, window in enumerate(windows(own)) if starts[window] > 1 for j in range(length)}
        found.append((len(own), sorted(removed), b" ".join(word for i, word in enumerate(own) if i not in removed).decode()))
    return found


@pytest.mark.parametrize("length", [1, 2, 5, 35])
def test_repeats_equal_looking_at_every_window(odd_documents, length):
    rows = odd_documents.select("doc_id", "text").collect()
    expected = [(row.doc_id, *found) for row, found in zip(rows, without_repeats([row.text for row in rows], length))]
    found = [(row.doc_id, row.n_words, [i for part in row.repeats for i in range(part.start, part.end)], row.kept)
             for row in repeats.remove_repeats(odd_documents, length).collect()]
    assert sorted(found) == sorted(expected)


def test_a_repeat_is_extended_to_both_sides(spark):
    # Made-up texts: a passage of 50 words between other words, and one of 34 words that is too short.
    passage, short = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 50), ("q", 34))]
    texts = [f"a b {passage} c", f"d {passage} e {short}", f"{short} f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in repeats.remove_repeats(docs).collect()}
    assert [[tuple(part) for part in found[key].repeats] for key in range(3)] == [[(2, 52)], [(1, 51)], []]
    assert [found[key].kept for key in range(3)] == ["a b c", f"d e {short}", f"{short} f"]


def test_no_documents_have_no_repeats(odd_documents):
    assert repeats.remove_repeats(odd_documents.where("false")).count() == 0


def test_documents_without_repeats_over_a_whole_table(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = {row.doc_id: (n, len(removed), hashlib.sha256(kept.encode()).hexdigest())
                for row, (n, removed, kept) in zip(rows, without_repeats([row.text for row in rows], 35))}
    found = queries.documents_without_repeats(spark, sf0001).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_sha256) for row in found} == expected
    assert len(found) == len(rows) and any(row.n_removed for row in found)


def usable(rows, dims=None):
    return [row for row in rows if row.embedding is not None and dims in (None, len(row.embedding))
            and all(x is not None and np.isfinite(x) for x in row.embedding)]


def clusters_by_hand(rows, count, rounds):
    vectors = [[int(np.floor(np.float64(x) * 64)) for x in row.embedding] for row in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i].vec_id}".encode()).hexdigest(), vectors[i]))
    centroids = [vectors[i] for i in order[:count]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        chosen = [min((away(vector, centre), i) for i, centre in enumerate(centroids)) for vector in vectors]
        for i in range(len(centroids)) if turn < rounds else ():
            own = [vector for vector, (_, cluster) in zip(vectors, chosen) if cluster == i]
            centroids[i] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[i]
    return vectors, centroids, chosen


def test_clusters_equal_comparing_every_centroid(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        rows = usable(spark.read.parquet(f"{path}/embeddings.parquet").collect(), 64)
        _, centroids, chosen = clusters_by_hand(rows, 16, 3)
        total = lambda number: sum(distance for distance, cluster in chosen if number in (None, cluster))
        digest = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids]
        expected = sorted((row.vec_id, cluster, distance, total(cluster), total(None), digest[cluster])
                          for row, (distance, cluster) in zip(rows, chosen))
        assert sorted(tuple(row) for row in queries.clustered_vectors(spark, path).collect()) == expected


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Made-up vectors: ties, repeats, nulls, non-finite and missing components, and a clashing extra column."""
    rows = [(1, [0.5, 0.0, 0.0]), (2, [0.0, 0.5, 0.0]), (3, [0.25, 0.25, 0.0]), (3, [0.25, 0.25, 0.0]), (4, None), (5, [None, 1.0, 1.0]),
            (6, [float("nan"), 0.0, 0.0]), (7, [float("inf"), 0.0, 0.0]), (8, [1.0, 1.0]), (9, []), (10, [-3.0, 2.0, 0.0])]
    return spark.createDataFrame([(*row, 5) for row in rows], "vec_id long, embedding array<float>, cluster int")


def test_clusters_of_odd_vectors(odd_vectors):
    rows = usable(odd_vectors.collect(), 3)
    for count in (1, 2, 9):
        _, _, chosen = clusters_by_hand(rows, count, 2)
        found = clusters.cluster_vectors(odd_vectors, dims=3, clusters=count, rounds=2).collect()
        assert sorted((row.vec_id, row.cluster, row.distance) for row in found) == sorted(
            (row.vec_id, cluster, distance) for row, (distance, cluster) in zip(rows, chosen))
    assert clusters.cluster_vectors(odd_vectors.where("false")).collect() == []


def test_bounds_rule_out_most_centroids_and_never_the_nearest():
    random = np.random.default_rng(3)
    centroids = random.integers(-60, 60, (16, 64))
    vectors = centroids[random.integers(0, 16, 200)] + random.integers(-12, 13, (200, 64))
    simplex = clusters.Simplex(np.vstack([centroids[:8], centroids[:2]]))  # repeated pivots add nothing
    mask = clusters.possible(simplex.apexes(vectors), simplex.apexes(centroids))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert len(simplex.pivots) == 8 and mask[distances == distances.min(axis=1, keepdims=True)].all()
    assert mask.mean() < 0.5


def test_whitened_vectors_equal_a_dense_eigendecomposition(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        rows = usable(spark.read.parquet(f"{path}/embeddings.parquet").collect())
        x = np.floor(np.array([row.embedding for row in rows], dtype=np.float64) * 64).astype(np.int64) + 1_000_000
        away = len(x) * x - x.sum(axis=0)
        values, axes = np.linalg.eigh(away.T / len(x) @ (away / len(x)) / len(x))
        scores = (away / len(x) @ axes / np.sqrt(values))[:, ::-1][:, :32]
        found = queries.whitened_vectors(spark, path).toPandas()
        assert found.groupby("vec_id")["component"].apply(list).tolist() == [list(range(1, 33))] * len(rows)
        table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[row.vec_id for row in rows]].to_numpy()
        assert np.allclose(table * np.sign((table * scores).sum(axis=0)), scores, atol=1e-7)
        assert found.set_index("vec_id")["deviation"].to_dict() == dict(zip([row.vec_id for row in rows], (away**2).sum(axis=1)))
        assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:32] / values.sum())
        assert set(found["n"]) == {len(rows)} and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_whitening_of_odd_vectors(odd_vectors):
    vectors = whitening.whole_vectors(odd_vectors)
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model)
    assert sorted(row.vec_id for row in found.collect()) == [1, 2, 3, 3, 8, 9, 10]
    # The third component never varies, so only two can be scaled to unit variance.
    assert {tuple(x is None for x in row.whitened) for row in found.collect()} == {(False, False, True)}
    assert whitening.identity_error(found, model) < 1e-9
    empty = whitening.whole_vectors(odd_vectors.where("false"))
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).collect() == []


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 0, 0], [1e9, 1, 1e-3, 1e-3], [3], [0, 0, 0], [4, 4 - 1e-13, 4 - 1e-9, 1]])
def test_spectrum_with_repeated_and_close_eigenvalues(values):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = axes * values @ axes.T
    spectrum = whitening.Spectrum((matrix + matrix.T) / 2, len(values))
    assert np.allclose(spectrum.values, sorted(values, reverse=True), atol=1e-12 * max(1, *values))
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(len(values)), atol=1e-9)
