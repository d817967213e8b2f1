"""Prepare a corpus for training: from raw documents to packed token sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.language import UNKNOWN, language_of, language_profiles
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.packing import pack_documents
from courtside.llm.personal_data import train_tagger, without_personal_data
from courtside.llm.repeated_passages import without_repeats
from courtside.workspace import new_location

# Below this likeness to every learned language, a text is noise. Shorter texts have too few letters to tell; they stay.
LEAST_LIKENESS = 0.05
LEAST_CHARACTERS = 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the corpus."""
    found = docs.select(F.struct("*").alias("document"), language_of(F.col("text"), language_profiles(docs)).alias("found"))
    likely = (F.col("found.score") >= LEAST_LIKENESS) | (F.length("document.text") < LEAST_CHARACTERS)
    return found.where((F.col("found.lang") != UNKNOWN) & likely).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one row of each id and text; rows with a null id stay."""
    gone = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    kept = docs.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).unionAll(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each passage of 50 words or more in the first document that holds it."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def cover_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the name of its kind in place of each piece of personal data."""
    covered = docs.withColumn("text", without_personal_data(F.col("text"), train_tagger(docs)))
    return covered.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", cover_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
