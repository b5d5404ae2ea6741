"""The operations over whole tables return what plain Python works out row by row."""

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm import queries
from tests.llm.test_duplicates_and_fingerprints import groups_by_hand
from tests.llm.test_personal_data_and_mixing import CHECKS, targets_by_hand

SECRET = re.compile(r'token = "([0-9a-f]{40})"|\b(AKIA[0-9A-Z]{16})\b')


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoded_documents(spark, folder, texts):
    library = Tokenizer.from_file(queries.vocabulary_path())
    rows = queries.encoded_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids))))
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False))


def test_archived_pages(spark, folder):
    pages = {row.page_id: (row.html or "").encode() for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    latest = {}
    for page, html in pages.items():
        latest[html] = max(page, latest.get(html, page))
    expected = {(page, len(html), hashlib.sha1(html).hexdigest(), *(("revisit", latest[html]) if len(html) >= 1000 and latest[html] != page else ("response", None)))
                for page, html in pages.items()}
    rows = queries.archived_pages(spark, folder).collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == len(pages)


def test_near_duplicate_documents(spark, folder, texts):
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert sorted((row.doc_id, row.n_shingles, row.component_id) for row in rows) == groups_by_hand(list(texts.items()), 3, 85)


def test_personal_data_spans(spark, folder, texts):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        base = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m[0])] for kind, (pattern, valid) in CHECKS.items()}
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, base.values()))
        assert row.base_sha256 == sha256(",".join(span for spans in base.values() for span in spans))
        for secret in SECRET.finditer(text):
            group = secret.lastindex
            assert f"secret:{secret.start(group)}:{secret.end(group)}" in row.spans.split(",")


def test_mixed_documents(spark, folder, texts):
    sources = {row.doc_id: row.source for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    sizes = {key: len(text.encode().split()) for key, text in texts.items()}
    totals = {}
    for key, source in sources.items():
        totals[source] = totals.get(source, 0) + sizes[key]
    targets, taken = targets_by_hand(totals), dict.fromkeys(totals, 0)
    for row in queries.mixed_documents(spark, folder).collect():
        source = sources[row.doc_id]
        assert (row["size"], row.source_size) == (sizes[row.doc_id], totals[source]) and abs(row.target - targets[source]) < 1e-6
        assert row.taken <= 3 * row["size"]
        taken[source] += row.taken
    for source, target in targets.items():
        largest = max(size for key, size in sizes.items() if sources[key] == source)
        assert abs(taken[source] - target) <= 0.2 * target + 2 * largest


def test_document_languages(spark, folder, texts):
    rows = queries.document_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {key: zlib.crc32(str(key).encode()) % 5 == 0 for key in texts}
    assert all((row.lang_pred == "und") == (not any(map(str.isalpha, texts[row.doc_id]))) for row in rows)


def test_document_fingerprints(spark, folder, texts):
    order = sorted(texts)
    own, following = {}, dict(zip(order, order[1:] + order[:1]))
    for row in queries.document_fingerprints(spark, folder).collect():
        text, after = texts[row.doc_id], texts[following[row.doc_id]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited))
        assert own.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert edited != text or row.near_edited == 1
    assert len(own) == len(set(texts.values()))


def test_pipeline_masks_secrets_and_personal_data(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert sum(bool(SECRET.search(row.text or "")) for row in documents.collect()) > 5
    for row in corpus_pipeline.mask_personal_data(spark, documents, data_root).collect():
        assert not SECRET.search(row.text or "")
        assert not any(valid(m[0]) for pattern, valid in CHECKS.values() for m in re.finditer(pattern, row.text or ""))


def test_pipeline_encodes_every_document_it_keeps(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(row.n_tokens == len(row.ids) for row in rows)
    counts = spark.read.parquet(f"{folder}/documents.parquet").groupBy("doc_id").count().count()
    assert 0.3 * counts < len({row.doc_id for row in rows}) < counts
