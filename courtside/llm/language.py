"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector is the product of its letters' vectors, each
rotated by its place. A text is the sum of its trigrams' vectors, a language the sum of its texts. The prediction is
the language whose profile has the largest cosine with the text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import slices

WIDTH = 512
LETTERS = 40
UNKNOWN = "und"
_AT_ONCE = 2048  # trigrams whose vectors are multiplied at once


@functools.cache
def _letter_codes() -> np.ndarray:
    """A code for each Unicode character: 0 for what is no letter, 1-26 for a-z, and the rest shared by the others."""
    codes = np.array([1 + 26 + c % (LETTERS - 27) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint8)
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return codes


@functools.cache
def _trigram_vectors() -> np.ndarray:
    letters = np.random.default_rng(11).choice(np.array([-1, 1], dtype=np.float32), size=(LETTERS, WIDTH)).astype(np.int8)
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None, :]).reshape(-1, WIDTH)


def trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The trigram numbers of each text; what stands between words counts as one character."""
    for start, end in slices(texts):
        lowered = [(t or "").lower() for t in texts[start:end].to_pylist()]
        codes = _letter_codes()[np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32)]
        at = 0
        for text in lowered:
            own = codes[at : at + len(text)].astype(np.int32)
            at += len(text)
            if not own.any():
                yield own[:0]
                continue
            own = np.concatenate([[0], own, [0]])
            own = own[np.append(True, (own[1:] > 0) | (own[:-1] > 0))]
            yield (own[:-2] * LETTERS + own[1:-1]) * LETTERS + own[2:]


def bundled(counts: np.ndarray) -> np.ndarray:
    """The sum of the trigrams' vectors, each as often as it occurs."""
    some = np.flatnonzero(counts)
    total = np.zeros(WIDTH)
    for at in range(0, len(some), _AT_ONCE):
        own = some[at : at + _AT_ONCE]
        total += counts[own].astype(np.float32) @ _trigram_vectors()[own].astype(np.float32)
    return total


def text_vectors(texts: pa.Array) -> np.ndarray:
    """The bundled trigram vectors of each text; zero for texts without letters."""
    out = np.zeros((len(texts), WIDTH), dtype=np.float32)
    for i, grams in enumerate(trigrams(texts)):
        if len(grams):
            out[i] = bundled(np.bincount(grams))
    return out


def _profile_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A worker's trigram counts by language, bundled at its end into one vector a language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, grams in zip(batch.column(0).to_pylist(), trigrams(batch.column(1))):
            own = counts.setdefault(lang, np.zeros(LETTERS**3, dtype=np.int64))
            np.add.at(own, grams, 1)
    for lang, own in counts.items():
        yield pa.record_batch([pa.array([lang] * WIDTH), pa.array(np.arange(WIDTH)), pa.array(bundled(own))], names=["lang", "place", "total"])


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Learn a unit vector for every non-null `lang` of `labelled` (text, lang), from all its texts.

    Only WIDTH numbers a language reach the driver. Languages whose texts have no letters get no profile.
    """
    parts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(_profile_parts, "lang string, place long, total double")
    profiles: dict[str, np.ndarray] = {}
    for row in parts.groupBy("lang", "place").agg(F.sum("total").alias("total")).collect():
        profiles.setdefault(row.lang, np.zeros(WIDTH))[row.place] = row.total
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of lang (the nearest profile's) and score (its cosine with the text, 0 at least).

    Null, empty and letterless texts, and all texts if there are no profiles, have lang `und` and score 0. Equal
    cosines go to the language that sorts first.
    """
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values()], dtype=np.float32).reshape(-1, WIDTH)

    def predict(texts: pa.Array) -> pa.Array:
        vectors = text_vectors(texts)
        length = np.linalg.norm(vectors, axis=1)
        best = np.full(len(vectors), len(matrix))
        score = np.zeros(len(vectors))
        if len(matrix):
            near = vectors @ matrix.T / np.maximum(length, 1e-9)[:, None]
            best = np.where(length > 0, near.argmax(axis=1), best)
            score = np.where(length > 0, near.max(axis=1).clip(0, 1), 0.0)
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], type=pa.string()), pa.array(score.astype(np.float64))], names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def predicted_languages(spark: SparkSession, folder: str, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Predict the language of every document; the documents of one fold take no part in the profiles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    profiles = language_profiles(docs.where(fold != held_out))
    return (
        docs.select("doc_id", (fold == held_out).alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
    )
