"""How document filters interact: what each one removes, in every order of applying them.

Each document becomes a 32-bit word with one bit per subset of the five filters, set if the document survives that
subset. How many documents survive a subset is the number of words with its bit set, so one positional popcount answers
the question for all subsets and thereby for all orders. The counts are made with carry-save adders: three words of the
same weight become a word of sums and a word of carries, without looking at single bits.

Whether a text repeats an earlier document is a matter of the whole table. Every document is first counted as a repeat.
The first document of each text then adds the subsets that it survives for being the first. No text's documents are ever
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import settled
from courtside.llm.words import distinct_values, hashed_words, occurrences, slices, text_bytes

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = "#$%&*|"
REPEATED = 1 << FILTERS.index("E")

_SUBSETS = np.arange(1 << len(FILTERS))
# The survival word of each combination of failed filters.
_SURVIVES = np.array([sum(1 << int(s) for s in _SUBSETS if not s & failed) for failed in _SUBSETS], dtype=np.uint32)
# So many groups of a worker are counted before they are handed on.
_GROUPS = 10_000


def failed_filters(texts: pa.Array) -> np.ndarray:
    """For each text a number with a bit for each failed filter, A to D, that looks at one text alone.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3% of the characters are A-Z. D: holds any
    of # $ % & * |. Words are separated by ASCII white space and keep their case. Null counts as empty.
    """
    out = np.zeros(len(texts), dtype=np.int32)
    for start, end in slices(texts):
        hashes, first, _, _ = hashed_words(texts[start:end], fold=False)
        words = np.diff(first)
        distinct, _ = distinct_values(hashes, first)
        raw, at = text_bytes(texts[start:end])

        capitals = occurrences((raw >= ord("A")) & (raw <= ord("Z")), at)
        characters = occurrences((raw & 0xC0) != 0x80, at)
        failed = (
            words < LEAST_WORDS,
            100 * distinct < LEAST_DISTINCT_PERCENT * words,
            100 * capitals > MOST_CAPITALS_PERCENT * characters,
            occurrences(np.isin(raw, np.frombuffer(MARKUP.encode(), dtype=np.uint8)), at) > 0,
        )
        out[start:end] = sum(f.astype(np.int32) << k for k, f in enumerate(failed))
    return out


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, lowest bit first."""
    total, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * n :]])
        total += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([*batch.columns[:3], pa.array(failed_filters(batch.column(3)))], names=["doc_id", "part", "same", "failed"])


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A worker's survivors of each subset by part, for all, good and toxic documents."""
    counts: dict[str, np.ndarray] = {}

    def counted() -> pa.RecordBatch:
        kept = np.concatenate([*counts.values()], axis=1)
        names = pa.array([part for part in counts for _ in _SUBSETS])
        return pa.record_batch([names, pa.array(np.tile(_SUBSETS, len(counts))), *map(pa.array, kept)], names=["part", "subset", "kept", "good", "toxic"])

    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        part, good, toxic, failed, first = (parts.indices.to_numpy(), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic", "failed", "first")))
        words = np.where(first, _SURVIVES[failed] & ~_SURVIVES[failed | REPEATED], _SURVIVES[failed | REPEATED])
        for i, name in enumerate(parts.dictionary.to_pylist()):
            own = part == i
            counts.setdefault(name, np.zeros((3, len(_SUBSETS)), dtype=np.int64))
            counts[name] += np.stack([positional_popcount(words[own & chosen]) for chosen in (True, good, toxic)])
        if len(counts) > _GROUPS:
            yield counted()
            counts.clear()
    if counts:
        yield counted()


def subset_survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents survive each subset of the filters.

    docs: doc_id, text, lang and any other columns. labels: doc_id, quality, toxic and any others. Returns a row per part
    (a value of lang; null counts as the empty string) and subset (a number with a bit for each filter, A lowest): kept,
    good (of these, labelled quality 1) and toxic (labelled toxic 1).

    A null text is an empty one. Filter E fails if a document with a smaller doc_id has the same text; a null doc_id is
    the smallest. Of several rows with the same doc_id and text, all but one fail it. Where labels repeat a doc_id, any 1
    counts. An empty table of documents has no parts.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"), text.alias("text")).mapInArrow(
        _judged, "doc_id long, part string, same binary, failed int"
    )
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    marked = judged.join(marks, "doc_id", "left").select("doc_id", "part", "same", "failed", *(F.coalesce(m, F.lit(False)).alias(m) for m in ("good", "toxic")))
    marked = settled(marked)
    columns = ["part", "good", "toxic", "failed"]
    first = marked.groupBy("same").agg(F.min(F.struct("doc_id", *columns)).alias("d")).select(*(f"d.{c}" for c in columns), F.lit(True).alias("first"))
    counts = marked.select(*columns, F.lit(False).alias("first")).unionAll(first).mapInArrow(_survivors, "part string, subset long, kept long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("kept", "good", "toxic")))


_ORDERS = ["".join(order) for order in permutations(FILTERS)]
_OWN = np.array([[1 << FILTERS.index(f) for f in order] for order in _ORDERS])
_AFTER = np.cumsum(_OWN, axis=1)
_BEFORE = _AFTER - _OWN


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, after, before = (a.ravel() for a in (_OWN, _AFTER, _BEFORE))
    every = _SUBSETS[-1]
    for batch in batches:
        for part, subsets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            kept, good, toxic = np.array([[s[c] for s in subsets] for c in ("kept", "good", "toxic")])
            removed = kept[before] - kept[after]
            total = np.zeros(len(_SUBSETS), dtype=np.int64)
            np.add.at(total, own, removed)
            columns = [
                kept[after], removed, kept[0] - kept[own] - removed, kept[every - own] - kept[every],
                good[before] - good[after], toxic[before] - toxic[after], total[own],
            ]
            yield pa.record_batch(
                [pa.array([part] * len(own)), pa.array(np.repeat(_ORDERS, len(FILTERS)).tolist()), pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(_ORDERS))), *map(pa.array, columns)],
                names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"],
            )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, by part. Takes the tables of `subset_survivors`.

    Returns part, filter_order (such as BADCE), step (from 1; its filter is that letter), kept (after the step), removed,
    redundant (fail the filter, but were removed earlier), unique_fails (fail this filter only), good_lost and toxic_lost
    (removed here, by label), and shapley (what the filter removes, summed over all orders).
    """
    counts = subset_survivors(docs, labels)
    whole = counts.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("subsets"))
    longs = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return whole.mapInArrow(_steps, f"part string, filter_order string, step int, {longs}")


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Filter interactions over the documents table, by language, with the labels table."""
    return filter_interactions(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
