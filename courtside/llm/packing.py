"""Harmonic packing of tokenized documents into training sequences of a fixed length.

Class k holds pieces longer than capacity / (k + 1) and no longer than capacity / k, and each of its sequences takes
exactly k of them. A piece that would leave much of its slot empty is cut at the slot size of the next class. Every
worker fills its own sequences, so nothing is shuffled. At its end, a worker joins what its unfilled sequences hold and
cuts that into full sequences and, for the rest, sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import slices

CAPACITY = 2048
END_OF_TEXT = "<|endoftext|>"

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a file of byte-pair ranks, loaded once in each Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encoded(coder: tiktoken.Encoding, text: str) -> bytes:
    """The ids of a text, as little-endian 32-bit integers."""
    return coder.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


class Packer:
    """One worker's sequences. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        while left := total - start:
            k = max(1, self.capacity // left)
            slot = self.capacity // k
            if left > slot or slot - left > max(2, slot >> 6):
                size = slot if left > slot else self.capacity // (k + 1)
                k = self.capacity // size
            else:
                size = left
            held = self.open.setdefault(k, [])
            held.append((doc_id, start, ids[4 * start : 4 * (start + size)], total))
            if len(held) == k:
                self._close(self.open.pop(k))
            start += size

    def finish(self) -> None:
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        self.open = {}
        left = sum(len(p[2]) // 4 for p in pieces)
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            held = []
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                taken = min(room, len(ids) // 4)
                held.append((doc_id, start, ids[: 4 * taken], total))
                if 4 * taken < len(ids):
                    pieces.insert(0, (doc_id, start + taken, ids[4 * taken :], total))
                room -= taken
            self._close(held)
            left -= size

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        return pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=names)


def _packed(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    coder, end = byte_encoder(path), np.array([end_id], dtype="<u4").tobytes()
    packer = Packer(capacity, TaskContext.get().partitionId() << 33)
    for batch in batches:
        for first, last in slices(batch.column(1)):
            for doc_id, text in zip(batch.column(0)[first:last].to_pylist(), batch.column(1)[first:last].to_pylist()):
                packer.add(doc_id, encoded(coder, text or "") + end)
            yield packer.batch()
    packer.finish()
    yield packer.batch()


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Tokenize `docs` (doc_id, text, any other columns) and pack them into sequences of at most `capacity` tokens.

    Returns a row per piece of a document: doc_id, start (its place in the document's tokens), length, ids
    (little-endian unsigned 32-bit integers in one binary value), doc_tokens, sequence_id and offset (its place in the
    sequence). Each document ends with `end_id`; null and empty texts consist of that id alone. Each token lies in
    exactly one piece. Rows that repeat a doc_id are packed as documents of their own. `vocabulary` is the path of a
    file of byte-pair ranks, present on every machine.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _packed(batches, vocabulary, capacity, end_id), COLUMNS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
