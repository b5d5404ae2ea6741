import hashlib
import math
import os

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import preferences, quality, vectors, warc
from pitwall.session import run_folder


def test_archive_returns_every_record(spark):
    long = "é" * 600
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (2, "http://b\r\nX: y", long), (3, None, "short"),
             (4, "http://d", "short"), (5, "http://e", None), (6, "http://f", ""), (None, "http://g", long)]
    path = run_folder(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    rows = warc.read_archive(spark, path).withColumn("kind", warc.header_field("WARC-Type")).withColumn(
        "refers_to", warc.header_field("WARC-Refers-To")).collect()
    assert sorted((str(row.page_id), row.kind, row.refers_to) for row in rows) == sorted(
        [("1", "revisit", "<urn:page:2>"), ("2", "response", None), ("2", "response", None), ("3", "response", None),
         ("4", "response", None), ("5", "response", None), ("6", "response", None), ("None", "revisit", "<urn:page:2>")])
    html = {str(key): (text or "").encode() for key, _, text in pages}
    for row in rows:
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert bytes(row.payload) == html[str(row.page_id)]
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(row.payload).hexdigest()
        assert len(block) == int(fields["Content-Length"]) + 4
        assert block.endswith((b"" if row.kind == "revisit" else bytes(row.payload)) + b"\r\n\r\n")


def best_by_hand(rows, every, k):
    whole = {key: [math.floor(64 * float(x)) for x in vector] for key, vector in rows.items()
             if vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = []
    for key in (key for key in whole if key % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[key], other)), name) for name, other in whole.items() if name != key)
        found += [(key, nth, name, -score) for nth, (score, name) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_nearest_equal_brute_force(spark, data_root, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATE_ROWS", 90)
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    rows = {row.vec_id: row.embedding for row in table.collect()}
    found = vectors.nearest(table, F.col("vec_id") % 20 == 0, 20).collect()
    assert sorted(map(tuple, found)) == best_by_hand(rows, 20, 20)


def test_nearest_with_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = {key: [float(x) for x in rng.integers(-2, 3, 4)] for key in range(40)}
    rows |= {key: [1.0, 1.0, 1.0, 1.0] for key in range(40, 70)}
    rows |= {100: None, 101: [1.0, None, 0.0, 0.0], 102: [float("nan")] * 4, 103: [float("inf")] * 4, 104: [3e7, 3e7, 3e7, 3e7]}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found = vectors.nearest(table, F.col("vec_id") % 10 == 0, 5).collect()
    assert sorted(map(tuple, found)) == best_by_hand(rows, 10, 5)
    assert vectors.nearest(table.where("vec_id = 0"), F.col("vec_id") % 10 == 0, 5).count() == 0
    assert vectors.nearest(table.where("false"), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_preferences_share_their_first_turns(spark):
    # Made-up conversations.
    turns = [(1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello"), (1, True, 2, "user", "Sum?"), (1, True, 3, "assistant", "Four"),
             (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "Hello"), (1, False, 2, "user", "Sum?"), (1, False, 3, "assistant", "Five"),
             (1, False, 3, "assistant", "Five"), (2, True, 0, "user", None), (3, True, 0, "user", "x"), (3, False, 0, "user", "x"), (None, True, 0, "user", "x")]
    table = spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")
    rows = {row.pair_id: row for row in preferences.format_preferences(table).collect()}
    first = rows[1]
    assert first.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nSum?<|end|>\n"
    assert (first.prompt_turns, first.chosen, first.rejected) == (3, "<|assistant|>\nFour<|end|>\n", "<|assistant|>\nFive<|end|>\n")
    learned = lambda text, spans: [text[span.start : span.end] for span in spans]
    assert learned(first.chosen, first.chosen_mask) == ["Four<|end|>\n"]
    assert learned(first.rejected, first.rejected_mask) == ["Five<|end|>\n"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("", "<|user|>\n<|end|>\n", "")
    assert (rows[3].prompt, rows[3].chosen, rows[3].rejected) == ("<|user|>\nx<|end|>\n", "", "")
    assert len(rows) == 3


def test_turns_that_share_a_number_all_stay(spark):
    # Made-up conversation: two turns of the chosen side have number 1.
    turns = [(1, True, 0, "user", "Hi"), (1, True, 1, "user", "More"), (1, True, 1, "assistant", "Yes"), (1, True, 1, "assistant", "Yes"),
             (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "No")]
    row = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")).first()
    assert (row.prompt_turns, row.chosen) == (1, "<|assistant|>\nYes<|end|>\n<|user|>\nMore<|end|>\n")


def test_quality_on_documents_it_never_saw(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 4 <> 0"))
    rows = quality.with_quality(docs.where("doc_id % 4 = 0"), model).join(labels, "doc_id").select("quality", "accepted").collect()
    good, bad = ([row.accepted for row in rows if row.quality == value] for value in (1, 0))
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.3 * len(bad)


def test_quality_without_labels_accepts_all(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.fit_quality(odd_documents, labels) is None
    scored = quality.with_quality(odd_documents, None)
    assert scored.where("accepted").count() == odd_documents.count()


def test_quality_scores_odd_documents(spark, odd_documents):
    labels = spark.createDataFrame([(key, key % 2) for key in range(1, 15)], "doc_id long, quality int")
    scored = quality.with_quality(odd_documents, quality.fit_quality(odd_documents, labels)).collect()
    assert len(scored) == odd_documents.count()
    assert all(0 <= row.quality_score <= 1 for row in scored)
