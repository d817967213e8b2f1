"""Document quality by a regularised quadratic discriminant over statistics of the text.

Each text becomes a short vector of statistics, transformed towards a normal distribution: logarithms of sizes, arcsines
of shares. Each quality class is a normal distribution with its own mean and covariance; the covariance is shrunk towards
a diagonal, the more so the fewer texts the class has. The score is the probability of the good class by the difference of
the two log densities. A covariance's Cholesky factor is computed once, when the model is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import settled
from courtside.llm.words import distinct_values, hashed_words, largest, occurrences, slices, text_bytes

STATISTICS = [
    "words", "word_length", "longest_word", "distinct_words", "commonest_word", "repeated_pairs",
    "capitals", "digits", "punctuation", "symbols", "other_scripts", "lines", "spaces",
]
# A class of as many texts as statistics times this is shrunk half-way.
SHRINKAGE = 1.0
# Every variance is at least this, so that a statistic that never changes within a class decides nothing by itself.
LEAST_VARIANCE = 1e-4

_KINDS = {
    "capitals": range(ord("A"), ord("Z") + 1),
    "digits": range(ord("0"), ord("9") + 1),
    "punctuation": b".,;:!?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "lines": b"\n",
    "spaces": b" \t\r",
}
_KIND = np.zeros((len(_KINDS), 256), dtype=bool)
for _row, _characters in enumerate(_KINDS.values()):
    _KIND[_row, list(_characters)] = True


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """An arcsine-transformed share, which spreads small and large shares alike; 0 of 0 is 0."""
    return np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """STATISTICS of each text, a row each. Null counts as empty; an empty text has zeros only."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for start, end in slices(texts):
        hashes, first, begins, ends = hashed_words(texts[start:end])
        words = np.diff(first)
        longest = largest(ends - begins, first)
        distinct, commonest = distinct_values(hashes, first)
        pairs = hashes * np.uint64(3)
        pairs[:-1] += hashes[1:]
        pairs[first[1:][words > 0] - 1] = 0  # a text's last word has no partner
        repeated = words - distinct_values(pairs, first)[0]
        raw, at = text_bytes(texts[start:end])

        size = np.diff(at)
        kinds = dict(zip(_KINDS, (occurrences(kind[raw], at) for kind in _KIND)))
        sized = size - kinds["spaces"] - kinds["lines"]
        columns = [
            np.log1p(words), np.log1p(sized / np.maximum(words, 1)), np.log1p(longest),
            _share(distinct, words), _share(commonest, words), _share(repeated, words),
            *(_share(kinds[k], size) for k in ("capitals", "digits", "punctuation", "symbols")),
            _share(occurrences(raw >= 0x80, at), size), _share(kinds["lines"], size), _share(kinds["spaces"], size),
        ]
        out[start:end] = np.stack(columns, axis=1)
    return out


@dataclass
class _Density:
    mean: np.ndarray
    whiten: np.ndarray  # inverse of the covariance's Cholesky factor
    level: float  # log of the class's share, less half the log determinant

    def log(self, x: np.ndarray) -> np.ndarray:
        apart = (x - self.mean) @ self.whiten.T
        return self.level - 0.5 * np.einsum("ij,ij->i", apart, apart)


class QualityModel:
    """Two normal densities, learned from each class's count, sum and sum of products of the statistics."""

    def __init__(self, moments: dict[int, tuple[int, np.ndarray, np.ndarray]]):
        moments = {label: m for label, m in moments.items() if m[0]}
        self.only = next(iter(moments)) if len(moments) == 1 else None
        self.classes: dict[int, _Density] = {}
        if len(moments) < 2:
            return
        total = sum(n for n, _, _ in moments.values())
        within = sum(products - np.outer(sums, sums) / n for n, sums, products in moments.values()) / total
        target = np.diag(np.maximum(np.diag(within), LEAST_VARIANCE))
        for label, (n, sums, products) in moments.items():
            mean = sums / n
            own = products / n - np.outer(mean, mean)
            share = SHRINKAGE * len(mean) / (SHRINKAGE * len(mean) + n)
            covariance = (1 - share) * own + share * target + LEAST_VARIANCE * np.eye(len(mean))
            factor = np.linalg.cholesky(covariance)
            self.classes[label] = _Density(mean, np.linalg.inv(factor), float(np.log(n / total) - np.log(np.diag(factor)).sum()))

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row. With texts of one class only it is that class; without any, 0.5."""
        if not self.classes:
            return np.full(len(statistics), 0.5 if self.only is None else float(self.only))
        apart = self.classes[1].log(statistics) - self.classes[0].log(statistics)
        return 1 / (1 + np.exp(-np.clip(apart, -700, 700)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and statistics (a list of doubles) of every row of `docs` (doc_id, text and any other columns)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(STATISTICS), dtype=np.int32), pa.array(rows.ravel()))
            yield pa.record_batch([batch.column(0), lists], names=["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(each, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(STATISTICS) + 1
    sums = np.zeros((2, width, width))
    for batch in batches:
        x = np.insert(_matrix(batch.column(1)), 0, 1.0, axis=1)
        for label in (0, 1):
            own = x[batch.column(0).to_numpy() == label]
            sums[label] += own.T @ own
    label, row, column = (a.ravel() for a in np.indices(sums.shape))
    yield pa.record_batch([pa.array(label), pa.array(row), pa.array(column), pa.array(sums.ravel())], names=["label", "row", "column", "total"])


def learn_quality(labelled: DataFrame) -> QualityModel:
    """Learn from all rows of `labelled` (statistics, quality); rows whose quality is neither 0 nor 1 are left out.

    Only the classes' moments reach the driver: some 400 numbers.
    """
    parts = labelled.where("quality IN (0, 1)").select(F.col("quality").cast("long"), "statistics").mapInArrow(_moments, "label long, row long, column long, total double")
    width = len(STATISTICS) + 1
    sums = np.zeros((2, width, width))
    for r in parts.groupBy("label", "row", "column").agg(F.sum("total").alias("total")).collect():
        sums[r.label, r.row, r.column] = r.total
    return QualityModel({label: (int(s[0, 0]), s[0, 1:], s[1:, 1:]) for label, s in enumerate(sums)})


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text with these statistics is of good quality."""
    return F.arrow_udf(lambda column: pa.array(model.scores(_matrix(column))), "double")(statistics)


def scored_documents(spark: SparkSession, folder: str, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every document's quality; the labels of one fold of the documents take no part in the model.

    Empty and null texts get a score like any other. The score depends on the text and the learned labels alone.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    measured = settled(with_statistics(docs))
    model = learn_quality(measured.join(labels.where(fold != held_out).select("doc_id", "quality"), "doc_id"))
    scored = measured.select("doc_id", (fold == held_out).alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
