"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct runs of ``width`` words; a text with fewer words is
one shingle, and a text without words has no shingle.

All texts of a block are hashed together: with ``p`` the base of a polynomial hash, the
sums of ``byte[i] * p**i`` over the block give every word's hash by one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Characters hashed in one numpy pass; a longer text is a block of its own.
BLOCK_CHARS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLACES = [np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]
_powers = np.ones((2, 1), dtype=np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_up_to(length: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < length:
        steps = np.full((2, length), 1, dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def word_hashes(texts: list[str], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the first word's index of each text."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    encoded = [text.lower() for text in encoded] if lower else encoded
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = _powers_up_to(len(data))
    sums = np.cumsum(_BYTE_VALUES[data] * powers[0, : len(data)])
    hashes = scramble((sums[ends - 1] - sums[starts - 1]) * powers[1, starts])
    text_starts = 1 + np.cumsum([0] + [len(part) + 1 for part in encoded])
    return hashes, np.searchsorted(starts, text_starts)


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield block


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each whole text, in order (null: none)."""
    for block in _blocks(text or "" for text in texts):
        words, bounds = word_hashes(block)
        runs = {size: _runs(words, size) for size in {width}}
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            size = min(width, last - first)
            if size == width:
                found = np.sort(runs[width][first : last - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield _runs(words[first:last], size) if size else words[:0]


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words; runs of other sizes hash differently."""
    total = np.full(max(0, len(words) - size + 1), size, dtype=np.uint64)
    for offset in range(size):
        total = scramble(total * _PLACES[0] + words[offset : len(words) - size + 1 + offset] * _PLACES[1])
    return total
