"""Byte-pair encoding and decoding with a word-level vocabulary file.

Texts are split into words, and the distinct words not seen before are merged together:
the symbols of all of them lie in one flat array, and every round finds each word's
lowest-ranked pair by binary search over the sorted pair keys and joins its occurrences.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pitwall.llm.batches import text_blocks

#: Characters encoded in one go, and distinct pieces of text, and their characters, remembered per worker.
BLOCK_CHARS = 2_000_000
MEMO_PIECES, MEMO_CHARS = 700_000, 20_000_000

_NO_RANK = np.int64(2**62)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary whose words end in a suffix symbol.

    ``definition`` is the parsed vocabulary file: lower-casing after NFC, words by the
    file's split pattern, merges by rank, and added tokens that are matched in the text
    before anything else.
    """

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *added.values()])
        self.tokens = np.full(self.size, "", dtype=object)
        for token, number in [*vocab.items(), *added.items()]:
            self.tokens[number] = token
        pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern + r"|\n")
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
        symbols = byte_symbols()
        self.inner = np.array([vocab[symbol] for symbol in symbols], dtype=np.int64)
        self.final = np.array([vocab[symbol + suffix] for symbol in symbols], dtype=np.int64)

        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, joined = (np.array(part, dtype=np.int64) for part in zip(
            *[(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]))
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int64), joined
        # All occurrences of a pair may be joined at once unless its result takes part in an
        # earlier merge, which then comes before the pair's next occurrence.
        first_use = np.full(self.size, len(pairs), dtype=np.int64)
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        self.at_once = first_use[joined] > np.arange(len(pairs))
        self.added_ids = added
        self.forget()

    def forget(self) -> None:
        """Empty the memo of encoded pieces of text."""
        self.index: dict[str, int] = {}
        self.remembered = 0
        self.ids = np.empty(0, dtype=np.int32)
        self.starts, self.lengths = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def split(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all ``pieces`` (free of line feeds), and where each piece's begin."""
        text = "\n".join(pieces) + "\n"
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        words = self.words.findall(text.lower())
        ends = np.flatnonzero(np.fromiter(map("\n".__eq__, words), dtype=bool, count=len(words)))
        return [word for word in words if word != "\n"], np.append(0, ends - np.arange(len(ends)))

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one array, and the number of tokens of each."""
        encoded = [word.encode("utf-8", "surrogatepass") for word in words]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        symbols = self.inner[data]
        if not len(symbols):
            return np.empty(0, dtype=np.int32), lengths
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(words)), lengths)
        rank = self.pair_ranks(symbols, owner, np.arange(len(symbols)))
        done_symbols, done_owner = [], []
        while len(symbols):
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(heads, len(owner)))
            lowest = np.minimum.reduceat(rank, heads)
            active = np.repeat(lowest < _NO_RANK, sizes)
            if not active.all():
                done_symbols.append(symbols[~active])
                done_owner.append(owner[~active])
                symbols, owner, rank = symbols[active], owner[active], rank[active]
                sizes, lowest = sizes[lowest < _NO_RANK], lowest[lowest < _NO_RANK]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, sizes))
            nth = np.arange(len(chosen))
            fresh = np.concatenate(([True], np.diff(chosen) != 1))
            since = nth - np.maximum.accumulate(np.where(fresh, nth, 0))
            first = np.concatenate(([True], np.diff(owner[chosen]) != 0))
            chosen = chosen[np.where(self.at_once[rank[chosen]], since % 2 == 0, first)]
            symbols[chosen] = self.joined[rank[chosen]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[chosen + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            chosen = chosen - np.arange(len(chosen))
            for changed in (chosen, np.maximum(chosen - 1, 0)):
                rank[changed] = self.pair_ranks(symbols, owner, changed)
        owners = np.concatenate(done_owner)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), np.bincount(owners, minlength=len(words))

    def pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Merge rank of the pair that begins at each of ``places``, or ``_NO_RANK``."""
        after = np.minimum(places + 1, len(symbols) - 1)
        keys = symbols[places] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (owner[places] == owner[after]) & (after > places)
        return np.where(known, self.ranks[found], _NO_RANK)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of text that the memo lacks and add them to it."""
        words, bounds = self.split(pieces)
        ids, lengths = self.merge(words)
        self.remember(pieces, ids, np.append(0, np.cumsum(lengths))[bounds])

    def learn_with_added(self, piece: str) -> None:
        """The same for one piece that may hold added tokens, which are found first."""
        parts = self.added.split(piece)
        found = [self.merge(self.split([part])[0])[0] if nth % 2 == 0 else np.array([self.added_ids[part]], dtype=np.int32)
                 for nth, part in enumerate(parts)]
        ids = np.concatenate(found)
        self.remember([piece], ids, np.array([0, len(ids)]))

    def remember(self, pieces: list[str], ids: np.ndarray, bounds: np.ndarray) -> None:
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces))))
        self.remembered += sum(map(len, pieces))
        self.starts = np.concatenate((self.starts, len(self.ids) + bounds[:-1]))
        self.lengths = np.concatenate((self.lengths, np.diff(bounds)))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``texts`` in one array, and where each text's begin and end.

        No word or added token holds a space or line feed, so texts are cut there and each
        distinct piece is encoded once.
        """
        pieces: list[str] = []
        counts = [0]
        for text in texts:
            pieces += text.replace("\n", " ").split(" ")
            counts.append(len(pieces))
        if len(self.index) > MEMO_PIECES or self.remembered > MEMO_CHARS:
            self.forget()
        new = set(pieces).difference(self.index)
        special = [piece for piece in new if self.added.search(piece)] if any(map(self.added.search, texts)) else []
        for piece in special:
            self.learn_with_added(piece)
        if new := list(new.difference(special)):
            self.learn(new)
        used = np.fromiter(map(self.index.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        sizes = self.lengths[used]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        places = np.arange(ends[-1]) + np.repeat(self.starts[used] - ends[:-1], sizes)
        return self.ids[places], ends[np.array(counts)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings joined by a space, as the vocabulary file defines no decoder."""
        return " ".join(self.tokens[ids].tolist())


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` (the tokens of the whole ``text``) and ``decoded`` to every row.

    ``vocabulary`` is the path of a vocabulary file on the driver; its content is
    broadcast (a few MB, whatever the corpus). Null and empty texts have no tokens.
    Columns of these names are replaced, all others are kept.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("ids", "decoded")
    column = docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(json.loads(shared.value))
        for batch in batches:
            for part, texts in text_blocks(batch, column, BLOCK_CHARS):
                ids, bounds = bpe.encode([text or "" for text in texts])
                decoded = [bpe.decode(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(decoded, pa.string())],
                                                 names=[*part.schema.names, "ids", "decoded"])

    return docs.mapInArrow(encoded, schema)
