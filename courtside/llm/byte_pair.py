"""Byte-pair encoding and decoding with a lower-casing word vocabulary.

A word's adjacent symbol pairs are the leaves of a segment tree, valued by merge rank and then position. The root is
the leftmost pair of lowest rank. A merge changes three leaves at most, each updated in logarithmic time, until no
pair is mergeable. Encoded chunks between spaces are kept per Python worker, since most words repeat.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import slices

KEPT_CHUNKS = 1 << 19
LONGEST_TOGETHER = 64

# Contractions, runs of letters, single digits, runs of other characters; white space separates.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# A word always ends before these marks. A space put there makes the word a chunk of its own, which repeats more often.
_WORD_END = re.compile(r"(?<=[^\W\d_])(?=[.,])")
_NO_PAIR = 1 << 62


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals, until no pair is in `merges`.

    merges: (left, right) -> (rank, merged symbol).
    """
    n = len(symbols)
    if n < 2:
        return symbols
    ids = list(symbols)
    leaves = 1 << (n - 2).bit_length() if n > 2 else 1
    none = (_NO_PAIR, 0)
    tree = [_NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = merges.get((ids[i], ids[i + 1]), none)[0]
        if rank != _NO_PAIR:
            tree[leaves + i] = (rank << 32) | i
    for i in range(leaves - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right

    def put(i: int, value: int) -> None:
        i += leaves
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            value = value if value < other else other
            i >>= 1
            if tree[i] == value:
                break
            tree[i] = value

    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    while (best := tree[1]) != _NO_PAIR:
        i = best & 0xFFFFFFFF
        j = after[i]
        ids[i] = merges[ids[i], ids[j]][1]
        ids[j] = -1
        k = after[i] = after[j]
        if j < n - 1:
            put(j, _NO_PAIR)
        if k < n:
            before[k] = i
            rank = merges.get((ids[i], ids[k]), none)[0]
            put(i, _NO_PAIR if rank == _NO_PAIR else (rank << 32) | i)
        else:
            put(i, _NO_PAIR)
        h = before[i]
        if h >= 0:
            rank = merges.get((ids[h], ids[i]), none)[0]
            put(h, _NO_PAIR if rank == _NO_PAIR else (rank << 32) | h)
    return [x for x in ids if x >= 0]


class PairRanks:
    """Merge ranks of symbol pairs, looked up for whole arrays. A merged symbol follows from its rank."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        keys = np.array([(a << 32) | b for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], _NO_PAIR)
        self.ranks = np.append(np.array([r for r, _ in merges.values()], dtype=np.int64)[order], _NO_PAIR)
        self.symbols = np.zeros(len(merges), dtype=np.int64)
        self.symbols[[r for r, _ in merges.values()]] = [s for _, s in merges.values()]

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree values (rank, then position `at`) of the pairs; a symbol of -1 pairs with nothing."""
        key = (left << 32) | right
        found = np.searchsorted(self.keys, key)
        found[(self.keys[found] != key) | (left < 0) | (right < 0)] = len(self.keys) - 1
        rank = self.ranks[found]
        return np.where(rank == _NO_PAIR, _NO_PAIR, (rank << 32) | at)


def merged_together(symbols: np.ndarray, lengths: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """`merged` for many short words at once, a segment tree in each row; unused places hold -1.

    symbols: those of all words end to end.
    """
    width = 1 << max(1, int(lengths.max() - 1).bit_length())
    count = len(lengths)
    # Column `width` of the symbols stands for "no neighbour" on either side.
    ids = np.full((count, width + 1), -1, dtype=np.int64)
    ids[:, :width][np.arange(width) < lengths[:, None]] = symbols
    after = np.tile(np.append(np.arange(1, width + 1), width), (count, 1))
    before = np.tile(np.append(np.arange(-1, width - 1), width), (count, 1))
    before[:, 0] = width
    tree = np.full((count, 2 * width), _NO_PAIR, dtype=np.int64)
    tree[:, width:] = pairs.leaves(ids[:, :width], ids[:, 1:], np.broadcast_to(np.arange(width), (count, width)))
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
    while len(rows):
        best = tree[rows, 1]
        i = best & 0xFFFFFFFF
        symbol = pairs.symbols[best >> 32]
        j = after[rows, i]
        k, h = after[rows, j], before[rows, i]
        ids[rows, j] = -1
        ids[rows, i] = symbol
        after[rows, i] = k
        before[rows, k] = i
        before[rows, width] = width
        changed = [(i, pairs.leaves(symbol, ids[rows, k], i)), (j, np.full(len(rows), _NO_PAIR)), (h, pairs.leaves(ids[rows, h], symbol, h))]
        places = []
        for at, value in changed:
            real = at < width
            tree[rows[real], width + at[real]] = value[real]
            places.append((rows[real], (width + at[real]) >> 1))
        for _ in range(width.bit_length() - 1):
            for who, at in places:
                tree[who, at] = np.minimum(tree[who, 2 * at], tree[who, 2 * at + 1])
            places = [(who, at >> 1) for who, at in places]
        rows = rows[tree[rows, 1] != _NO_PAIR]
    return ids[:, :width]


class WordEncoder(dict):
    """Maps a chunk of lower-cased text without spaces to its ids, as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        vocabulary = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pairs = PairRanks(self.merges)
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[symbols[b]] for b in range(256)])
        self.last = np.array([vocabulary[symbols[b] + end] for b in range(256)])
        self.special = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in stated["added_tokens"]}
        self.names = {i: name for name, i in vocabulary.items()} | {t["id"]: t["content"] for t in stated["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words: short ones together by length, long ones one by one."""
        if not words:
            return {}
        encoded = [w.encode("utf-8", "replace") for w in words]
        raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        ends = np.cumsum(lengths)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        out = {}
        low = 0
        for high in (4, 8, 16, LONGEST_TOGETHER):
            group = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(group):
                ids = merged_together(symbols[np.repeat((lengths > low) & (lengths <= high), lengths)], lengths[group], self.pairs)
                some = ids >= 0
                flat = ids[some].astype("<u4").tobytes()
                stops = np.cumsum(4 * some.sum(axis=1)).tolist()
                out.update(zip(map(words.__getitem__, group.tolist()), (flat[a:b] for a, b in zip([0, *stops], stops))))
            low = high
        for i in np.flatnonzero(lengths > LONGEST_TOGETHER).tolist():
            ids = merged(symbols[ends[i] - lengths[i] : ends[i]].tolist(), self.merges)
            out[words[i]] = np.array(ids, dtype="<u4").tobytes()
        return out

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """The ids of chunks that are not kept yet; keeps them while there is room."""
        words = {chunk: _WORDS.findall(chunk) for chunk in chunks}
        coded = self._words(list({w for found in words.values() for w in found}))
        new = {chunk: b"".join([coded[w] for w in found]) for chunk, found in words.items()}
        if len(self) < KEPT_CHUNKS:
            self.update(new)
        return new

    @staticmethod
    def _chunks(text: str) -> list[str]:
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ")
        return _WORD_END.sub(" ", plain).split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = []
        for text in texts:
            split = self.split_special.split(text) if "<|" in text else [text]
            # Lower-casing is per character: a capital sigma has one small form, wherever it stands. Special tokens
            # stand between the other parts, at odd places.
            parts.append([x if k % 2 else self._chunks(x) for k, x in enumerate(split)])
        new = self._learn({c for split in parts for part in split[::2] for c in part if c not in self})
        find = self.__getitem__ if new.keys() <= self.keys() else lambda c: self.get(c) or new.get(c, b"")
        return [b"".join([self.special[x] if k % 2 else b"".join(map(find, x)) for k, x in enumerate(split)]) for split in parts]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return WordEncoder(path)


def _coded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = word_encoder(path)
    for batch in batches:
        for start, end in slices(batch.column(1)):
            ids = coder.encode([text or "" for text in batch.column(1)[start:end].to_pylist()])
            decoded = pa.array([coder.decode(x) for x in ids], type=pa.string())
            yield pa.record_batch(
                [batch.column(0)[start:end], pa.array([len(x) // 4 for x in ids], type=pa.int64()), pa.array(ids, type=pa.binary()), decoded],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text of `docs` (doc_id, text, any other columns) and decode the ids again.

    Returns a row per document: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers in one binary value) and
    decoded, the tokens' names separated by spaces. Null and empty texts have no ids and decode to an empty text.
    `vocabulary` is the path of the tokenizer file, present on every machine.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _coded(batches, vocabulary), "doc_id long, n_tokens long, ids binary, decoded string"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
