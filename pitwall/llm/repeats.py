"""Passages that occur more than once in a corpus, found by seed and extend.

Seeds are winnowed: of the short runs of words in every window of the wanted length, the
one with the smallest hash. Equal windows choose equal seeds, so a window can only repeat
where its seed does, and most seeds of a corpus occur once. Around the others, the match
is extended to both sides, to every window that chose the seed. Windows meet by a 128-bit
hash of their words, and those that overlap join into maximal repeats.

Seeds and windows are counted before they move, and no two occurrences are paired, so a
passage that a third of all documents hold costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import text_blocks
from pitwall.llm.shingles import scramble, word_hashes
from pitwall.llm.storage import stored

#: Words of the shortest repeat that counts, and of a seed at most.
LENGTH, SEED = 35, 12
BLOCK_BYTES = 1_000_000

_LEFT, _RIGHT, _SECOND = (np.uint64(odd) for odd in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words, put together from runs of half the size."""
    if size == 1:
        return words
    half = _runs(words, size // 2)
    runs = scramble(half[: len(half) - size // 2] * _LEFT + half[size // 2 :] * _RIGHT)
    return scramble(runs[:-1] * _LEFT + words[size - 1 :] * _RIGHT) if size % 2 else runs


def _of_each(pick: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


class Windows:
    """The windows of ``length`` words of several texts, each with the seed it chose."""

    def __init__(self, texts: list[str | None], length: int) -> None:
        self.words, self.bounds = word_hashes([text or "" for text in texts], lower=False)
        self.length, seed = length, min(SEED, length)
        self.reach = length - seed + 1
        self.seeds = self.runs(seed)
        self.chosen = _of_each(np.minimum, self.seeds, self.reach) if len(self.words) >= length else self.words[:0]
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(self.chosen)]
        self.chosen = np.where(np.arange(len(ends)) + length <= ends, self.chosen, 0)

    def runs(self, size: int, second: bool = False) -> np.ndarray:
        words = self.words ^ _SECOND if second else self.words
        return _runs(words, size) if len(words) >= size else words[:0]

    def within(self) -> Iterator[slice]:
        """Where each text's words, and the windows that start there, are."""
        return (slice(first, last) for first, last in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()))

    def all_seeds(self) -> Iterator[np.ndarray]:
        """Every occurrence of a chosen seed, text by text."""
        used = self._covering(self.chosen, self.reach)
        used = (used == self.seeds[: len(used)]) & (used > 0)
        return (self.seeds[part][: len(used[part])][used[part]] for part in self.within())

    def near(self, seeds: list[np.ndarray]) -> np.ndarray:
        """Mask of the windows that chose one of their own text's ``seeds``."""
        found = [np.isin(self.chosen[part], own) for part, own in zip(self.within(), seeds)]
        return np.concatenate([np.zeros(0, dtype=bool), *found]) & (self.chosen > 0)

    def words_of(self, windows: np.ndarray) -> np.ndarray:
        """Mask of the words that the given windows cover."""
        return self._covering(windows, self.length) if len(windows) else np.zeros(len(self.words), dtype=bool)

    @staticmethod
    def _covering(windows: np.ndarray, size: int) -> np.ndarray:
        """For each place, the largest value of the windows of that size over it."""
        return _of_each(np.maximum, np.pad(windows, size - 1), size) if len(windows) else windows


def _values(column: pa.Array) -> list[np.ndarray]:
    """A column of number lists as arrays (null: empty)."""
    return [np.asarray(values.values, dtype=np.int64).view(np.uint64) if values.is_valid else np.zeros(0, dtype=np.uint64)
            for values in column]


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([values.view(np.int64) for values in arrays], pa.list_(pa.int64()))


def _with_seeds(docs: DataFrame, length: int) -> DataFrame:
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, n_words long, kept string, seeds array<long>"
    names = ["doc_id", "key", "n_words", "kept", "seeds"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch, 2, BLOCK_BYTES):
                windows = Windows(texts, length)
                whole = [b" ".join((text or "").encode().split()).decode() for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(windows.bounds), pa.int64()), pa.array(whole, pa.string()),
                     _longs(list(windows.all_seeds()))], names=names)

    return docs.mapInArrow(scan, schema)


def _extended(near: DataFrame, length: int) -> DataFrame:
    """A 128-bit hash of every window around the shared seeds."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch, 1, BLOCK_BYTES):
                windows = Windows(texts, length)
                found = windows.near(_values(part.column(2)))
                keys = np.repeat(part.column(0).to_numpy(), np.diff(windows.bounds))[: len(found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[found]), *[pa.array(windows.runs(length, second)[found].view(np.int64)) for second in (False, True)]],
                    names=["key", "window", "second"])

    return near.select("key", "text", "seeds").mapInArrow(extend, "key long, window long, second long")


def _without_repeats(near: DataFrame, length: int) -> DataFrame:
    schema = (f"doc_id {near.schema['doc_id'].dataType.simpleString()}, n_words long, kept string, "
              "repeats array<struct<start:int,end:int>>")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch, 1, BLOCK_BYTES):
                windows = Windows(texts, length)
                hashes = windows.runs(length)
                single = [np.isin(hashes[own], alone) for own, alone in zip(windows.within(), _values(part.column(3)))]
                covered = windows.words_of(windows.near(_values(part.column(2))) & ~np.concatenate(single))
                kept, repeats = [], []
                for text, own in zip(texts, windows.within()):
                    kept.append(b" ".join(compress((text or "").encode().split(), ~covered[own])).decode())
                    edges = np.flatnonzero(np.diff(np.pad(covered[own].astype(np.int8), 1))).tolist()
                    repeats.append([{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(windows.bounds), pa.int64()), pa.array(kept, pa.string()),
                     pa.array(repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=["doc_id", "n_words", "kept", "repeats"])

    return near.select("doc_id", "text", "seeds", "single").mapInArrow(clean, schema)


def _single(found: DataFrame, *hashes: str) -> DataFrame:
    """For each ``key``, the hashes that occur nowhere else; those of one occurrence name its key."""
    once = found.groupBy(*hashes).agg(F.count("*").alias("n"), F.bit_xor("key").alias("key")).where("n = 1")
    return once.groupBy("key").agg(F.collect_list(hashes[0]).alias("single"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, result: Column | None = None) -> DataFrame:
    """Every document without its passages of ``length`` words or more that occur elsewhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space. A passage is repeated if all its windows of
    ``length`` words start at two places or more, in one document or in several; every
    occurrence is removed. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``repeats`` (the maximal repeats as word positions, end exclusive) and ``kept``, the
    other words joined by one space. Repeated rows are copies of each other. Null and
    blank texts have no words.

    ``result`` is an expression over ``kept`` to return in its place. With a digest or a
    length, the cleaned texts need not be stored on the way.
    """
    result = (F.col("kept") if result is None else result).alias("kept")
    # Texts are matched by a key. Two texts that share one also share their lists of seeds
    # and single windows, which does no harm: neither holds what is single in the other.
    docs = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    scanned = stored(_with_seeds(docs, length).select("doc_id", "key", "n_words", result, "seeds"), "passages")
    seeds = scanned.select("key", F.explode("seeds").alias("seed"))
    own = scanned.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("seeds"))).alias("seeds"))
    shared = own.join(_single(seeds, "seed"), "key", "left").select(
        "key", F.when(F.col("single").isNull(), F.col("seeds")).otherwise(F.array_except("seeds", "single")).alias("seeds"))
    seeded = stored(shared.where(F.size("seeds") > 0), "shared-seeds")
    near = stored(docs.join(seeded, "key"), "seeded-texts")
    single = _single(_extended(near, length), "window", "second")
    cleaned = _without_repeats(near.join(single, "key", "left"), length).select("doc_id", "n_words", "repeats", result)
    untouched = scanned.join(seeded.select("key"), "key", "left_anti")
    nothing = F.array().cast(cleaned.schema["repeats"].dataType).alias("repeats")
    return cleaned.unionByName(untouched.select("doc_id", "n_words", nothing, "kept"))
