"""Document fingerprints from spot signatures.

Common words are the spots. Each one that a content word follows forms a signature with the next two content words; boilerplate that
holds few common words leaves few. A document's fingerprint is the set of its signatures. Documents are compared by the
overlap of their sets, and only where their sizes allow the wanted similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for on was be as with by this are at from an or "
    "der die das und den von zu ist ein eine sich nicht mit auf für "
    "de la le les des et un une que en est pour qui dans du par avec sur "
    "el los las del y se no es por con para como más"
).split()

# These end a common word and a content word while a text is regrouped; its own words cannot hold them.
_SPOT, _CONTENT = "\x01", "\x02"


def with_signatures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array column `name`: the sorted distinct signatures of the column `text`.

    A text without a signature, be it null, empty, short or free of common words, is represented by one hash of its
    whole: it is like equal texts only.
    """
    groups = f"{name}_groups"
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = lambda w: F.when(w.isin(COMMON_WORDS), F.concat(w, F.lit(_SPOT))).when(w != "", F.concat(w, F.lit(_CONTENT))).otherwise("")
    words = F.split(F.lower(whole), r"[^\p{L}\p{N}]+")
    content = lambda group: F.substring_index(group, _SPOT, -1)

    def signature(group: Column, following: Column) -> Column:
        after = content(following)
        return F.when(F.contains(group, F.lit(_SPOT)) & (after != ""), F.xxhash64(F.substring_index(group, _SPOT, -2), after))

    # A group is a content word and the common words before it; the last group has no content word.
    grouped = docs.withColumn(groups, F.split(F.array_join(F.transform(words, marked), ""), _CONTENT))
    found = F.sort_array(F.array_distinct(F.array_compact(F.zip_with(groups, F.slice(groups, 2, F.size(groups)), signature))))
    return (
        grouped.withColumn(name, found)
        .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.xxhash64(whole))))
        .drop(groups)
    )


def fingerprint(signatures: Column) -> Column:
    """A short text that is equal for equal sets of signatures."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), ","), 256)


def likeness(a: Column, b: Column) -> Column:
    """The share of two sets' union that both hold, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) with a < b of `docs` (doc_id, text) whose fingerprints are alike to at least `least`.

    Documents with equal fingerprints are represented by their smallest doc_id; null ids take no part. Sets are
    partitioned by length, so that a set meets only its own and the next longer partition. Of each set, only as many
    of its rarest signatures are looked up as similar sets must share one of.
    """
    sets = with_signatures(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), "text", "signatures").groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
    sets = sets.withColumn("n", F.size("signatures")).withColumn("part", F.floor(F.log("n") / -math.log(least) + 1e-9))
    each = sets.select("doc_id", "n", "part", F.explode("signatures").alias("signature"))
    rare = Window.partitionBy("doc_id").orderBy("uses", "signature")
    looked_up = (
        each.join(each.groupBy("signature").agg(F.count("*").alias("uses")), "signature")
        .withColumn("place", F.row_number().over(rare))
        .where(F.col("place") <= F.col("n") - F.ceil(least * F.col("n") - 1e-9) + 1)
        .where("uses > 1")
        .select("doc_id", "n", "part", "signature")
    )
    longer = looked_up.select(F.col("doc_id").alias("other"), F.col("n").alias("other_n"), F.col("part").alias("other_part"), "signature")
    pairs = (
        looked_up.withColumn("other_part", F.explode(F.array("part", F.col("part") + 1)))
        .join(longer, ["signature", "other_part"])
        .where((F.col("doc_id") != F.col("other")) & (F.col("n") <= F.col("other_n")) & (F.col("n") >= least * F.col("other_n") - 1e-9))
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .distinct()
    )
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("signatures").alias(f"of_{side}")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", likeness(F.col("of_a"), F.col("of_b")).alias("likeness")).where(F.col("likeness") >= least - 1e-9)
