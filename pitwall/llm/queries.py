"""The operations applied to whole tables of a folder, each ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    bpe, clusters, fingerprints, language, mixing, near_duplicates, personal_data, quality, repeats, vectors, warc, whitening,
)
from pitwall.llm.storage import stored
from pitwall.session import run_folder


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and decoded text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, vocabulary_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the records back: size, digest and kind of each."""
    path = run_folder(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    refers_to = F.regexp_extract(F.coalesce(warc.header_field("WARC-Refers-To"), F.lit("")), r"^<urn:page:(-?[0-9]+)>$", 1)
    return warc.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), width=3, percent=85)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All personal data in every document, with counts of the exactly defined kinds."""
    spotted = stored(personal_data.with_candidates(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "spans")
    found = personal_data.find_personal_data(spotted, personal_data.fit_spans(spotted))
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE],
                        F.sha2(listed(of(*personal_data.BASE)), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    sizes = stored(mixing.sized(_table(spark, data_dir, "documents")), "mix-sizes")
    return mixing.with_copies(sizes, mixing.mixing_rates(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return vectors.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model fitted on four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, and how alike they are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprints.with_next(fingerprints.with_fingerprint(docs, "text", "own"), ["text", "own"])
    edited = own.select("doc_id", F.length("text").cast("long").alias("n_chars"), "own", F.col("next.own").alias("following"),
                        fingerprints.half_edited(F.col("text"), F.col("next.text")).alias("edited_text"))
    edited = fingerprints.with_fingerprint(edited, "edited_text", "edited")
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.as_text("own").alias("fingerprint"), fingerprints.as_text("edited").alias("edited_fingerprint"),
        fingerprints.likeness("own", "edited").alias("near_edited"), fingerprints.likeness("own", "following").alias("near_next"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether a corpus should accept it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return quality.with_quality(docs, model).select("doc_id", "quality_score", "accepted")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, and what is left without passages of 35 words that occur elsewhere."""
    cleaned = repeats.remove_repeats(_table(spark, data_dir, "documents"), result=F.sha2("kept", 256))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.col("kept").alias("kept_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, and how tight the clusters are."""
    found = clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 32 leading components, scaled to unit variance."""
    vectors = whitening.whole_vectors(_table(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error(found, model)).alias("identity_error"))
