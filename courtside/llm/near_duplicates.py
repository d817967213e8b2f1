"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. Each text is reduced to its set of word shingles. One hash orders the shingles; the sketch holds the least hash in
   each of BANDS * ROWS equal ranges, and empty ranges borrow from a full one picked by a fixed random order (optimal
   densification).
2. Documents with equal sets form a class at once, without any comparison. The smallest id stands for the class.
3. Representatives with an equal band share a bucket. In a bucket, candidates are drawn as a star: each member is
   paired with the centre only, so a bucket of n members yields n - 1 pairs.
4. Candidates are confirmed by the exact overlap of their sets, and links are joined into components.
5. Where a bucket still holds several components, all its members are compared with each other: in buckets of up to SMALL
   members pair by pair, in larger ones by an exact similarity join on each set's rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.storage import settled
from courtside.llm.words import hashed_words, mix, shingles, slices

BANDS = 24
ROWS = 4
SMALL = 17
# Bits of a set's parity sketch, in words of 64.
PARITY_WORDS = 8
# Sets are dealt into classes of size, each this much larger than the one before.
SIZE_STEP = 1.1

_BINS = BANDS * ROWS
_LOWER = np.array([-(-(i << 64) // _BINS) for i in range(_BINS)], dtype=np.uint64)
_BORROW = np.argsort(np.random.default_rng(7).random((_BINS, _BINS)), axis=1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, end in slices(texts):
        words, first, _, _ = hashed_words(texts[start:end])
        for i in range(end - start):
            yield np.unique(shingles(words[first[i] : first[i + 1]], size))


def band_values(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS band hashes of each set; all sets must have members."""
    sketch = np.empty((len(sets), _BINS), dtype=np.uint64)
    full = np.empty((len(sets), _BINS), dtype=bool)
    for i, members in enumerate(sets):
        at = np.searchsorted(members, _LOWER)
        full[i] = np.diff(at, append=len(members)) > 0
        sketch[i] = members[np.minimum(at, len(members) - 1)]
    rows, bins = np.nonzero(~full)
    for attempt in range(_BINS):
        source = _BORROW[bins, attempt]
        found = full[rows, source]
        sketch[rows[found], bins[found]] = sketch[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]
        if not len(rows):
            break
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + sketch[:, k::ROWS])
    return out


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, end in slices(texts):
            sets = list(shingle_sets(texts[start:end], size))
            lengths = np.array([len(s) for s in sets])
            some = np.flatnonzero(lengths)
            # Two independent sums over the set: equal for equal sets, and for others with a chance of 2**-128.
            sums = np.zeros((len(sets), 2), dtype=np.uint64)
            for i in some:
                sums[i] = sets[i].sum(), mix(sets[i]).sum()
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
            if len(some):
                bands[some] = band_values([sets[i] for i in some])
            flat = pa.array(bands.view(np.int64).ravel())
            yield pa.record_batch(
                [ids[start:end], pa.array(lengths), pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)), pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat)],
                names=["doc_id", "n_shingles", "sum1", "sum2", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, end in slices(texts):
            sets = list(shingle_sets(texts[start:end], size))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            members = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))
            odd = [np.bincount((s % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1 for s in sets]
            parity = np.packbits(np.array(odd, dtype=np.uint8), axis=1).view(np.int64)
            parity = pa.ListArray.from_arrays(np.arange(0, parity.size + 1, PARITY_WORDS, dtype=np.int32), pa.array(parity.ravel()))
            yield pa.record_batch([ids[start:end], members, parity], names=["node", "members", "parity"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap in at least `percent` hundredths of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def _pairs(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of a bucket's members with its centres; sets too unequal in size to be similar are left out."""
    return (
        members.join(centres, "bucket")
        .where("node <> centre")
        .where(100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n"))
        .select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
        .distinct()
    )


def _pairs_by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of `members` (node, n, component) of different components that can be similar enough. None is missed.

    Shingles are ordered from rare to frequent. Two sets of sizes n and m that share at least k shingles share one among
    the first n - k + 1 of one and the first m - k + 1 of the other. As k depends on both sizes, a set is listed once for
    each class of sizes that its partner can have, with only as many shingles as that class calls for. What all texts of
    one template share comes too late in the order to be listed. In each group the largest component is compared with
    the others only, never with itself.
    """
    held = sets.join(members, "node").select("node", "n", "component", "parity", F.explode("members").alias("shingle"))
    across = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    ordered = (
        held.join(across, "shingle")
        .groupBy("node")
        .agg(*(F.first(c).alias(c) for c in ("n", "component", "parity")), F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("across"))
    )

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) / math.log(SIZE_STEP)).cast("int")

    n = F.col("n")
    smallest = F.ceil(n * percent / 100)
    listed = ordered.withColumn("own", size_class(n)).withColumn("other", F.explode(F.sequence(size_class(smallest), size_class(n * 100 / percent))))
    least_partner = F.greatest(smallest, F.floor(F.pow(F.lit(SIZE_STEP), "other")))
    shared = F.ceil((n + least_partner) * percent / (100 + percent) - 1e-6)
    # Shingles that only one component holds come first of all, and need no partner.
    first = F.greatest(F.lit(0), F.size("across") - shared + 1).cast("int")
    parity = [f"parity{i}" for i in range(PARITY_WORDS)]
    listed = settled(
        listed.select(
            "node", "n", "component", "own", "other", (n - F.size("across")).alias("before"),
            *(F.col("parity")[i].alias(c) for i, c in enumerate(parity)),
            F.posexplode(F.slice("across.shingle", F.lit(1), first)).alias("place", "shingle"),
        ).withColumn("left", F.col("n") - F.col("before") - F.col("place")).drop("before", "place")
    )
    group = [F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "shingle"]
    largest = listed.groupBy(*group, "component").count().groupBy("x", "y", "shingle").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1")
    rest = listed.select("*", *group[:2]).join(largest, ["x", "y", "shingle"]).where("component <> largest")
    # Sets that differ in few shingles also differ in few bits of their parities, whatever they share. And of two sets
    # whose first common shingle comes late, too few are left to be similar.
    apart = " + ".join(f"bit_count(a.{c} ^ b.{c})" for c in parity)
    likely = f"""
        a.own = b.other AND a.other = b.own AND a.shingle = b.shingle AND a.component <> b.component
        AND 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)
        AND {100 + percent} * least(a.left, b.left) >= {percent} * (a.n + b.n)
        AND {100 + percent} * ({apart}) <= {100 - percent} * (a.n + b.n)
    """
    return (
        rest.alias("a").join(listed.alias("b"), F.expr(likely))
        .select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of `docs` (doc_id, text, any other columns) whose shingle sets are similar.

    Returns a row per document: doc_id, n_shingles (size of its set), component_id (the smallest doc_id that a chain
    of links reaches, itself included) and kept (doc_id = component_id). Two documents are linked if their sets share
    at least `percent` hundredths of their union. A text with fewer words than a shingle is one shingle. Null, empty
    and blank texts have no shingles and no links. A null doc_id is passed through, unlinked, with kept true. Rows
    that repeat a doc_id keep their own n_shingles and share one component.
    """
    spark = docs.sparkSession
    signed = settled(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>",
        )
    )
    same = ["n_shingles", "sum1", "sum2"]
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands"))
    banded = classes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    star = banded.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("bucket", "node"), F.col("node").alias("centre"), F.col("n").alias("centre_n"))).alias("c"),
        F.count("*").alias("size"),
    )
    buckets = settled(banded.join(star.where("size > 1"), "bucket").select("bucket", "node", "n", "c.centre", "c.centre_n"))
    first = _pairs(buckets.select("bucket", "node", "n"), buckets.select("bucket", "centre", "centre_n").distinct(), percent)
    wanted = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = settled(
        docs.select("doc_id", "text")
        .join(wanted, "doc_id", "left_semi")
        .mapInArrow(lambda batches: _sets(batches, shingle_words), "node long, members array<long>, parity array<long>")
    )
    links = settled(_confirmed(first, sets, percent))
    # Documents that repeat an id with another text are linked through that id.
    repeated = filled.join(classes.select(*same, "node"), same).where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links)

    member = buckets.select("bucket", "node", "n").join(found, "node", "left").select("bucket", "node", "n", F.coalesce("component", "node").alias("component"))
    split = member.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low <> high AND size > 2")
    member = settled(member.join(split.select("bucket", "size"), "bucket"))
    small, large = member.where(F.col("size") <= SMALL), member.where(F.col("size") > SMALL)
    others = small.select("bucket", F.col("node").alias("centre"), F.col("n").alias("centre_n"), F.col("component").alias("centre_component"))
    second = (
        small.join(others, "bucket")
        .where("component <> centre_component AND node > centre")
        .where(100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n"))
        .select(F.col("node").alias("a"), F.col("centre").alias("b"))
        .unionAll(_pairs_by_rare_shingles(large.select("node", "n", "component").distinct(), sets, percent))
        .distinct()
    )
    more = _confirmed(second.join(first, ["a", "b"], "left_anti"), sets, percent)
    found = connected_components(links.unionAll(more).unionAll(repeated))
    return signed.join(found, signed.doc_id == found.node, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table, by sets of two-word shingles and a similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2, percent=80)
