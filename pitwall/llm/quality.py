"""Quality classifier by co-training on two views of a document.

One classifier reads the text (characters, repetition, line structure), the other the
page's metadata (source, language, length). Over several rounds each labels the documents
it is surest of for the other to learn from. Both are then calibrated on labelled
documents held back from training and combined into one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.batches import text_blocks
from pitwall.llm.shingles import scramble, word_hashes
from pitwall.llm.storage import stored

#: Bounds on what is fitted: labelled documents, and unlabelled ones for pseudo-labels.
LABELLED, UNLABELLED = 10_000, 10_000
ROUNDS = 5
#: Share of held-back good documents that the rejection threshold may cost at most.
MOST_GOOD_LOST = 0.002

BLOCK_BYTES = 1_000_000
_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", "!?", "|", "#$%&*@~^=<>{}[]\\/_+"]
_CLASSES = np.zeros(256, dtype=np.int64)
for _nth, _chars in enumerate(_KINDS, 1):
    _CLASSES[list(_chars.encode())] = _nth
TEXT_FEATURES = 2 * len(_KINDS) + 4
_HASHED = 64
PAGE_FEATURES = 2 * _HASHED + 20


def text_view(texts: list[str | None]) -> np.ndarray:
    """Features of whole texts, one row each; all rates, so that length matters little."""
    rows = np.zeros((len(texts), TEXT_FEATURES))
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    words, bounds = word_hashes([text or "" for text in texts])
    repeated = np.concatenate(([False], words[1:] == words[:-1]))
    for nth, data in enumerate(encoded):
        own = words[bounds[nth] : bounds[nth + 1]]
        shares = np.bincount(_CLASSES[np.frombuffer(data, dtype=np.uint8)], minlength=len(_KINDS) + 1)[1:] / max(1, len(data))
        distinct = len(np.unique(own)) / len(own) if len(own) else 1.0
        rows[nth, : len(_KINDS)] = shares
        rows[nth, len(_KINDS) : 2 * len(_KINDS)] = np.sqrt(shares)
        rows[nth, -4:] = (repeated[bounds[nth] : bounds[nth + 1]].mean() if len(own) else 0.0, distinct,
                          distinct * np.log1p(len(own)), min(len(data) / max(1, len(own)), 40) / 10)
    return rows


def page_view(sources: list[str | None], langs: list[str | None], texts: list[str | None]) -> np.ndarray:
    """Features of the metadata: hashed source and language, and the length's magnitude."""
    rows = np.zeros((len(texts), PAGE_FEATURES))
    nth = np.arange(len(texts))
    for shift, values in ((0, sources), (_HASHED, langs)):
        codes = {value: int(scramble(word_hashes([f"x{value}"])[0][:1])[0] % np.uint64(_HASHED)) for value in set(values)}
        rows[nth, [shift + codes[value] for value in values]] = 1
    rows[nth, [2 * _HASHED + min(19, len(text or "").bit_length()) for text in texts]] = 1
    return rows


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> Logistic:
        mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        design = np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
        ridge = np.diag([penalty] * rows.shape[1] + [1e-3])
        weights = np.zeros(design.shape[1])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            slope = design.T @ (chance - labels) + ridge @ weights
            curve = (design * (chance * (1 - chance) + 1e-6)[:, None]).T @ design + ridge
            step = np.linalg.solve(curve, slope)
            weights -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(((rows - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    """Both views' classifiers, the calibrated combination, and the rejection threshold."""

    views: list[Logistic]
    combined: Logistic
    threshold: float

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        odds = np.column_stack([model.odds(rows) for model, rows in zip(self.views, views)])
        return 1 / (1 + np.exp(-self.combined.odds(odds)))


def cotrain(views: list[np.ndarray], labels: np.ndarray) -> QualityModel | None:
    """Train on the rows of both views; ``labels`` are 0, 1, or NaN where unknown.

    Returns None if the labels don't hold both classes.
    """
    known = np.flatnonzero(~np.isnan(labels))
    if len(set(labels[known])) < 2:
        return None
    held = known[np.arange(len(known)) % 4 == 0]
    train = np.setdiff1d(known, held)
    if len(set(labels[train])) < 2 or len(set(labels[held])) < 2:
        held = train = known
    taught = [labels.copy(), labels.copy()]
    for own in taught:
        own[held] = np.nan
    pool = np.isnan(labels)
    fit = lambda nth: Logistic.fit(views[nth][~np.isnan(taught[nth])], taught[nth][~np.isnan(taught[nth])])
    if held is train:
        taught = [labels.copy(), labels.copy()]
    for _ in range(ROUNDS):
        for nth, model in enumerate([fit(0), fit(1)]):
            other = taught[1 - nth]
            chance = 1 / (1 + np.exp(-model.odds(views[nth])))
            free = np.flatnonzero(pool & np.isnan(other))
            share = max(1, len(free) // 20)
            sure = free[np.argsort(-np.abs(chance[free] - 0.5), kind="stable")[:share]]
            sure = sure[np.abs(chance[sure] - 0.5) > 0.45]
            other[sure] = chance[sure] > 0.5
    models = [fit(0), fit(1)]
    odds = np.column_stack([model.odds(rows[held]) for model, rows in zip(models, views)])
    combined = Logistic.fit(odds, labels[held])
    model = QualityModel(models, combined, 0.5)
    good = model.score([rows[held] for rows in views])[labels[held] == 1]
    model.threshold = float(min(0.5, np.quantile(good, MOST_GOOD_LOST)))
    return model


def _views(part: pa.RecordBatch, texts: list[str | None]) -> list[np.ndarray]:
    column = lambda name: part.column(part.schema.names.index(name)).to_pylist()
    return [text_view(texts), page_view(column("source"), column("lang"), texts)]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on documents with a ``quality`` of 0 or 1 in ``labels`` and on some without.

    Both samples are drawn by a hash of ``doc_id`` and bounded (``LABELLED``,
    ``UNLABELLED``); the driver receives their features only. A document with several
    labels gets the majority's. None if the labels lack one of the classes.
    """
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("mean")).select("doc_id", (F.col("mean") >= 0.5).cast("double").alias("quality"))
    draw = lambda most, n: F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2**30)) < int(2**30 * min(1.0, most / max(1, n)))
    marked = stored(marked.where(draw(LABELLED, marked.count())), "quality-labels")
    docs = docs.select("doc_id", "text", "source", "lang")
    sampled = docs.where(draw(UNLABELLED, docs.count())).join(marked, "doc_id", "left_anti").withColumn("quality", F.lit(None).cast("double"))
    sample = docs.join(marked, "doc_id").unionByName(sampled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch, 1, BLOCK_BYTES):
                both = np.column_stack(_views(part, texts)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(4), pa.array(list(both), pa.list_(pa.float32()))],
                                                 names=["doc_id", "quality", "features"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("quality", T.DoubleType()),
                           T.StructField("features", T.ArrayType(T.FloatType()))])
    found = sample.mapInArrow(features, schema).toPandas().sort_values("doc_id", kind="stable")
    if found.empty:
        return None
    rows = np.stack(found["features"].to_numpy()).astype(np.float64)
    return cotrain([rows[:, :TEXT_FEATURES], rows[:, TEXT_FEATURES:]], found["quality"].to_numpy(dtype=np.float64))


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``accepted`` for every row.

    Null and empty texts are scored like any other. Without a model the score is null
    and every document is accepted. Columns of these names are replaced.
    """
    docs = docs.drop("quality_score", "accepted")
    if model is None:
        return docs.withColumns({"quality_score": F.lit(None).cast("double"), "accepted": F.lit(True)})
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")
    added = [T.StructField("quality_score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch, column, BLOCK_BYTES):
                chance = shared.value.score(_views(part, texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance), pa.array(chance >= shared.value.threshold)],
                                                 names=[*part.schema.names, "quality_score", "accepted"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added]))
