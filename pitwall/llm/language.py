"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, a naive Bayes over
hashed byte trigrams, says how strongly a text speaks for 1 or 0, and the text gets the
language whose codeword loses least. Bits that separated the training texts well weigh
more, so single wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.batches import text_blocks

BUCKETS = 1 << 15
BLOCK_BYTES = 1_000_000
#: Training documents per language, drawn by a hash of ``doc_id``; the bound on what is fitted.
TRAINING_DOCUMENTS = 20_000
#: Trigrams needed for full confidence, and the lead below which a text is ambiguous.
FULL_EVIDENCE = 40
AMBIGUOUS_LEAD = 0.5

_TABLES = np.random.default_rng(7).integers(0, BUCKETS, (3, 256), dtype=np.uint16)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint8)


def codewords(languages: int) -> np.ndarray:
    """One row of -1/+1 bits per language.

    Up to seven languages get every way of parting them into two groups; more get
    columns from a seeded generator, enough to keep the codewords far apart.
    """
    if languages <= 7:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return 1 - 2 * ((splits[None, :] >> np.arange(languages)[:, None]) & 1).astype(np.int64)
    columns = np.random.default_rng(languages).permuted(
        np.tile(np.arange(languages) % 2, (int(np.ceil(10 * np.log2(languages))), 1)), axis=1)
    return 1 - 2 * columns.T


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts (letters only, other ASCII as spaces) and each text's begin."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = _LOWER[np.frombuffer(b"  ".join([b"", *encoded, b""]), dtype=np.uint8)]
    grams = _TABLES[0][data[:-2]] ^ _TABLES[1][data[1:-1]] ^ _TABLES[2][data[2:]]
    grams[(data[:-2] == 32) & (data[1:-1] == 32)] = 0
    return grams, np.cumsum([0] + [len(part) + 2 for part in encoded])


def _gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over all rows of ``text``, ``lang``, summed per task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in text_blocks(batch, 0, BLOCK_BYTES):
                grams, bounds = trigrams(texts)
                for nth, lang in enumerate(part.column(1).to_pylist()):
                    own = grams[bounds[nth] : bounds[nth + 1]]
                    np.add.at(totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64)), own, 1)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])],
                names=["lang", "gram", "n"])

    return labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Weights of every bit's classifier, fitted from trigram counts per language."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages, self.codes = languages, codewords(len(languages))
        counts = counts.astype(np.float64)
        counts[:, 0] = 0
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        ones, zeros = ((self.codes == sign).astype(float) for sign in (1, -1))
        per = lambda side: (side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None]
        self.weights = np.log(per(ones) / per(zeros)).T.astype(np.float32) if len(languages) > 1 else np.zeros((BUCKETS, 1), np.float32)
        self.weights[0] = 0
        # A bit's weight is the mean margin by which its own training languages get it right.
        margins = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) @ self.weights * self.codes
        self.bit_weights = np.maximum(margins.min(axis=0), 0.01)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index, confidence (0 to 1) and lead over the runner-up of each text."""
        grams, bounds = trigrams(texts)
        sums = np.add.reduceat(self.weights[grams], bounds[:-1], axis=0)
        used = np.add.reduceat((grams != 0).astype(np.int64), bounds[:-1])
        margins = sums / np.maximum(used, 1)[:, None] / self.bit_weights
        agreement = margins[:, None, :] * self.codes[None, :, :]
        losses = (np.logaddexp(0, -3 * agreement) * self.bit_weights).sum(axis=2) / self.bit_weights.sum()
        scores = -losses * (8 * np.minimum(1, used / FULL_EVIDENCE))[:, None]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if chance.shape[1] > 1 else 0)
        return chance.argmax(axis=1), ranked[:, -1], lead


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on rows of ``doc_id``, ``text`` and non-null ``lang``; None if there are none.

    At most about ``TRAINING_DOCUMENTS`` per language are used. The driver receives one
    count per language and trigram bucket.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, TRAINING_DOCUMENTS / n)])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) / F.lit(float(2**30))
    counts = _gram_counts(labelled.where(draw < share).select("text", "lang")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((len(languages), BUCKETS), dtype=np.int64)
    np.add.at(table, (np.searchsorted(languages, counts["lang"]) if len(counts) else [], counts["gram"].to_numpy(dtype=np.int64)), counts["n"])
    return LanguageModel(languages, table)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id`` with ``lang_pred``, ``score`` and whether the text is ``ambiguous``.

    Only ``text`` is read for the prediction. Texts that are null or hold no letter, and
    all texts if there is no model, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    schema = T.StructType([texts.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part, texts in text_blocks(batch, 1, BLOCK_BYTES):
                known = np.array([text is not None and model is not None for text in texts])
                best, score, lead = model.predict(texts) if model else (np.zeros((3, len(texts)), dtype=int))
                names = [model.languages[nth] if yes else "und" for nth, yes in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()),
                     pa.array(~known | (lead < AMBIGUOUS_LEAD))], names=schema.names)

    return texts.mapInArrow(predict, schema)
