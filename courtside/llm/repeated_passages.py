"""Passages that repeat across documents, found with compact windows.

Every stretch of SPAN runs of SEED words has a run of least hash, the seed. The stretches that share it lie side by side
and form one compact window. Two texts that share RUN words have a seed in common there. Of a passage of PASSAGE_WORDS
words that agrees to SIMILARITY, at least RUN words in a row are unchanged, so every such passage has a common seed.

1. Each seed's holders are compared with its first document only.
2. Holders outside the passages found so are compared with all holders of their seed, on the words around it.
3. Seeds of two documents that lie close together make one stretch. Its equal runs are joined across changed, inserted
   and deleted words, as far as the whole still agrees to SIMILARITY.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import settled
from courtside.llm.words import hashed_words, mix, shingles, slices

SHINGLE = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
RUN = 24
SEED = 12
SPAN = RUN - SEED + 1
# More words than this cannot be inserted between two runs that are too short to be passages themselves.
DRIFT = 14
# Words around a seed that its passage can take up before the next seed.
MARGIN = 2 * RUN + DRIFT + 2
# Words on each side of a seed that decide whether two documents share a passage there.
AROUND = 98
BLOCK = 2048
# Bits of the filters that keep most seeds of a single document, and texts that are not needed, out of the shuffle: 16 MB
# each, whatever the input's size.
FILTER_BITS = 1 << 27

_PART = pa.list_(pa.struct([(c, pa.int32()) for c in ("a_low", "a_high", "b_low", "b_high", "least", "most")]))


def compact_windows(hashes: np.ndarray, doc: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, place of the least hash, and last place of each compact window: what the stretches of `span` places
    with the same least hash cover.

    doc: which text each place belongs to, in order; no window crosses texts. The windows are the runs of equal sliding
    minima, so the tree itself need not be built.
    """
    n = len(hashes) - span + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3
    low, size = hashes, 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:n], low[span - size : span - size + n])
    inside = doc[:n] == doc[span - 1 :]
    new = np.append(True, (low[1:] != low[:-1]) | (doc[1:n] != doc[: n - 1]))
    first = np.flatnonzero(new & inside)
    stop = np.append(new | ~inside, True)
    ends = np.flatnonzero(stop)
    last = ends[np.searchsorted(ends, first, side="right")] - 1
    least = first + np.lib.stride_tricks.sliding_window_view(hashes, span)[first].argmin(axis=1)
    return first, least, last + span - 1


def _may_hold(wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value's bit is set in a filter made by `_filter_of`."""
    bit = values.view(np.uint64) % np.uint64(FILTER_BITS)
    return (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _seeds(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Each text's seeds: doc_id, hash and place. With a filter `wanted`, only those whose hash may be in it; without, each
    hash once a text."""
    for batch in batches:
        for start, end in slices(batch.column(1)):
            words, first, _, _ = hashed_words(batch.column(1)[start:end])
            rows = np.flatnonzero(np.diff(first) >= PASSAGE_WORDS)
            if not len(rows):
                continue
            runs = [shingles(words[first[i] : first[i + 1]], SEED) for i in rows]
            sizes = np.array([len(r) for r in runs])
            doc, hashes = np.repeat(rows, sizes), np.concatenate(runs)
            _, least, _ = compact_windows(hashes, doc, SPAN)
            least = np.unique(least)
            if wanted is None:
                order = least[np.lexsort((hashes[least], doc[least]))]
                least = order[np.append(True, (hashes[order[1:]] != hashes[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]]))[: len(order)]]
            else:
                least = least[_may_hold(wanted, hashes[least])]
            place = least - np.repeat(np.cumsum(sizes) - sizes, sizes)[least]
            columns = [batch.column(0)[start:end].take(pa.array(doc[least])), pa.array(hashes[least].view(np.int64)), pa.array(place.astype(np.int32))]
            yield pa.record_batch(columns, names=["doc_id", "hash", "place"])


def _filter_of(rows: DataFrame, column: str) -> np.ndarray:
    """A bitmap of FILTER_BITS bits in which the bit of every value of the column is set."""
    bit = F.pmod(column, F.lit(FILTER_BITS)) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for r in parts.collect():
        own = np.frombuffer(r.bits, dtype=np.uint8)
        out[(r.part - 1) * len(own) : r.part * len(own)] = own
    return out


def common_seeds(docs: DataFrame) -> DataFrame:
    """The seeds (doc_id, hash, place) that several rows of `docs` have.

    Few seeds have more than one holder. Their hashes are found first, from the hashes alone; then the texts are read
    again, and only seeds that pass a filter of these hashes are moved.
    """
    kinds = "doc_id long, hash long, place int"
    several = settled(docs.mapInArrow(_seeds, kinds).groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1").select("hash"))
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_of(several, "hash"))
    return settled(docs.mapInArrow(lambda batches: _seeds(batches, wanted.value), kinds).join(several, "hash").select("doc_id", "hash", "place"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes, shortened to 32 bits, of the wanted stretches (low, high) of each row's text."""
    for batch in batches:
        texts = batch.column("text")
        for start, end in slices(texts):
            words, first, _, _ = hashed_words(texts[start:end])
            short = (words >> np.uint64(32)).astype("<u4")
            wanted = batch.column("wanted")[start:end]
            row = pc.list_parent_indices(wanted).to_numpy()
            flat = wanted.flatten()
            low, high = (pc.struct_field(flat, c).to_numpy() for c in ("low", "high"))
            own = [short[first[i] + max(0, a) : min(first[i + 1], first[i] + b)].tobytes() for i, a, b in zip(row.tolist(), low.tolist(), high.tolist())]
            yield pa.record_batch([batch.column("doc_id")[start:end].take(pa.array(row)), pc.struct_field(flat, "key"), pa.array(own, type=pa.binary())], names=["doc_id", "key", "words"])


def with_stretches(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is in `wanted`, and few others. No row is moved for it."""
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(wanted, "doc_id"))
    held = F.arrow_udf(lambda ids: pa.array(_may_hold(bits.value, pc.fill_null(ids, 0).to_numpy())), "boolean")
    return docs.where(held("doc_id"))


def _words_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id, key and words of each stretch of `wanted` (doc_id, key, low, high), whose rows are read twice."""
    docs = with_stretches(wanted, docs)
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "low", "high")).alias("wanted"))
    return lists.join(docs.dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "text", "wanted").mapInArrow(_pieces, "doc_id long, key long, words binary")


def stretches(places: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Join common seeds (place in a, place in b) that lie close together: the words to compare, and the least and
    greatest shift of a against b."""
    out: list[list[int]] = []
    last: dict[int, int] = {}
    shifts = sorted(range(-DRIFT, DRIFT + 1), key=abs)
    for a, b in sorted(places):
        near = next((last[a - b + d] for d in shifts if a - b + d in last and a - out[last[a - b + d]][1] <= MARGIN), None)
        if near is None:
            near = len(out)
            out.append([a, a, b, b, a - b, a - b])
        last[a - b] = near
        s = out[near]
        s[1:] = a, min(s[2], b), max(s[3], b), min(s[4], a - b), max(s[5], a - b)
    return [
        {"a_low": max(0, a - MARGIN), "a_high": b + SEED + MARGIN, "b_low": max(0, c - MARGIN - DRIFT), "b_high": d + SEED + MARGIN + DRIFT, "least": e, "most": f}
        for a, b, c, d, e, f in out
    ]


def equal_runs(a: np.ndarray, b: np.ndarray, least: int, most: int) -> list[tuple[int, int, int]]:
    """Runs of equal shingles (first, end, shift) with a[i] = b[i - shift], least <= shift <= most, in order.

    Runs inside a longer run of another shift are left out.
    """
    found = []
    for low in range(least, most + 1, 64):
        shift = np.arange(low, min(low + 64, most + 1))
        at = np.arange(len(a))[None, :] - shift[:, None]
        same = (a == b[at.clip(0, len(b) - 1)]) & (at >= 0) & (at < len(b))
        n = len(a) - SHINGLE + 1
        edges = np.zeros((len(shift), n + 2), dtype=bool)
        edges[:, 1:-1] = same[:, :n]
        for k in range(1, SHINGLE):
            edges[:, 1:-1] &= same[:, k : k + n]
        row, place = np.nonzero(edges[:, 1:] != edges[:, :-1])
        found += zip(place[::2].tolist(), place[1::2].tolist(), shift[row[::2]].tolist())
    out: list[tuple[int, int, int]] = []
    for run in sorted(found, key=lambda r: (r[0], -r[1])):
        if not out or run[1] > out[-1][1]:
            out.append(run)
    return out


def common_passages(a: np.ndarray, b: np.ndarray, least: int, most: int) -> list[tuple[int, int]]:
    """Word ranges of `a` (end exclusive) that `b` holds too, shifted by `least` to `most` words.

    Runs of equal shingles are joined if the whole keeps SIMILARITY: if it has at least four times as many equal shingles
    as there are others on both sides together.
    """
    if min(len(a), len(b)) < SHINGLE:
        return []
    runs = equal_runs(a, b, least, most)
    links: list[tuple[int, int]] = []
    value: list[int] = []
    highest = 0
    out: list[tuple[int, int]] = []
    for k, (low, high, shift) in enumerate(runs):
        link, cost = -1, 0
        for p in range(k - 1, -1, -1):
            gap = low - runs[p][1], low - shift - runs[p][1] + runs[p][2]
            if 4 * gap[0] > highest + high - low:
                break
            # What repeats at the place of an inserted or deleted word belongs to both runs.
            over = max(0, -gap[0], -gap[1])
            if over < high - low:
                price = 4 * (sum(gap) + 2 * over) + over
                if link < 0 or value[p] - price > value[link] - cost:
                    link, cost = p, price
        links.append((link, cost))
        value.append(high - low + (max(0, value[link] - cost) if link >= 0 else 0))
        highest = max(highest, value[-1])
        total, first, at = high - low, low, k
        while links[at][0] >= 0:
            total -= links[at][1]
            at = links[at][0]
            total += runs[at][1] - runs[at][0]
            if total >= 0:
                first = runs[at][0]
        if high + SHINGLE - 1 - first >= PASSAGE_WORDS:
            if out and out[-1][0] >= first:
                out = [s for s in out if s[0] < first]
            out.append((first, high + SHINGLE - 1))
    return out


def _whole(words: bytes | None) -> np.ndarray:
    return np.frombuffer(words or b"", dtype="<u4")


def _confirmed(a: pa.Array, b: pa.Array, least: pa.Array, most: pa.Array) -> pa.Array:
    found = [
        [{"low": s, "high": e} for s, e in common_passages(_whole(x), _whole(y), low - DRIFT, high + DRIFT)]
        for x, y, low, high in zip(*(c.to_pylist() for c in (a, b, least, most)))
    ]
    return pa.array(found, type=pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))


def _passages(met: DataFrame, docs: DataFrame) -> DataFrame:
    """The common passages (doc_id, first_doc_id, start, end) of document pairs with common seeds: a, b, a_place, b_place."""
    part = "array<struct<a_low: int, a_high: int, b_low: int, b_high: int, least: int, most: int>>"
    joined = F.arrow_udf(lambda places: pa.array([stretches([(p["a_place"], p["b_place"]) for p in row]) for row in places.to_pylist()], type=_PART), part)
    pairs = met.groupBy("a", "b").agg(F.collect_list(F.struct("a_place", "b_place")).alias("places"))
    pairs = settled(pairs.select("a", "b", F.explode(joined("places")).alias("s")).select("a", "b", "s.*", F.monotonically_increasing_id().alias("pair")))
    sides = [pairs.select(F.col(s).alias("doc_id"), (2 * F.col("pair") + i).alias("key"), F.col(f"{s}_low").alias("low"), F.col(f"{s}_high").alias("high")) for i, s in enumerate("ab")]
    words = _words_of(sides[0].unionAll(sides[1]), docs).groupBy(F.expr("key div 2").alias("pair")).agg(
        *(F.max(F.when(F.col("key") % 2 == i, F.col("words"))).alias(f"of_{s}") for i, s in enumerate("ab"))
    )
    shift = F.col("b_low") - F.col("a_low")
    spans = F.arrow_udf(_confirmed, "array<struct<low: int, high: int>>")("of_a", "of_b", F.col("least") + shift, F.col("most") + shift)
    found = pairs.join(words, "pair").select("a", "b", "a_low", F.explode(spans).alias("s"))
    return found.select(F.col("a").alias("doc_id"), F.col("b").alias("first_doc_id"), (F.col("a_low") + F.col("s.low")).alias("start"), (F.col("a_low") + F.col("s.high")).alias("end")).distinct()


def _around(rows: pa.Table, empty: int) -> np.ndarray:
    """The words around each row's seed, which stands at AROUND; `empty` where the text has none."""
    out = np.full((rows.num_rows, 2 * AROUND + SEED), empty, dtype=np.int64)
    for i, (place, words) in enumerate(zip(rows["place"].to_pylist(), rows["words"].to_pylist())):
        own = _whole(words)
        begin = max(0, AROUND - place)
        out[i, begin : begin + len(own)] = own
    return out


def first_holders(members: pa.Table, holders: pa.Table) -> pa.Table:
    """For each member, the first earlier document among the holders of its seed that shares a passage around it."""
    kinds = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("a_place", pa.int32()), ("b_place", pa.int32())])
    holders = holders.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    # Of holders with the same words around the seed, only the first can be the first that matches.
    alike: dict[tuple[bytes, int], int] = {}
    for i, held in enumerate(zip(holders["words"].to_pylist(), pc.min_element_wise(holders["place"], AROUND).to_pylist())):
        alike.setdefault(held, i)
    holders = holders.take(pa.array(list(alike.values()), type=pa.int64()))
    x, y = _around(members, -1), _around(holders, -2)
    ids = holders["doc_id"].to_numpy()
    sx, sy = (np.stack([shingles(r.astype(np.uint64), SHINGLE) for r in z]) if len(z) else z for z in (x, y))
    found = []
    for i, (doc, place) in enumerate(zip(members["doc_id"].to_pylist(), members["place"].to_pylist())):
        n = int(np.searchsorted(ids, doc))
        same = y[:n] == x[i]
        left = np.logical_and.accumulate(same[:, AROUND - 1 :: -1], axis=1).sum(axis=1)
        right = np.logical_and.accumulate(same[:, AROUND + SEED :], axis=1).sum(axis=1)
        run = left + right + SEED
        near = np.flatnonzero((run >= RUN) & (run < PASSAGE_WORDS))
        likely = run >= PASSAGE_WORDS
        for d in range(-DRIFT, DRIFT + 1) if len(near) else ():
            # Equal shingles at this shift, besides the run itself, must make up for the least change that causes it.
            equal = (sy[near, max(0, -d) : sy.shape[1] - max(0, d)] == sx[i, max(0, d) : sx.shape[1] - max(0, -d)]).sum(axis=1)
            likely[near] |= (equal > run[near] - SHINGLE + 1 if d == 0 else equal > 0) & (equal + (run[near] - SHINGLE + 1 if d else 0) >= 4 * (abs(d) + 8 if d else 10))
        for j in np.flatnonzero(likely).tolist():
            if run[j] >= PASSAGE_WORDS or any(s <= AROUND and AROUND + SEED <= e for s, e in common_passages(x[i], y[j], -DRIFT, DRIFT)):
                found.append((doc, int(ids[j]), place, holders["place"][j].as_py()))
                break
    return pa.table([list(c) for c in zip(*found)], schema=kinds) if found else kinds.empty_table()


def _later_holders(seeds: DataFrame, keepers: DataFrame, found: DataFrame, docs: DataFrame) -> DataFrame:
    """Common seeds of documents that share no passage with the first document of the seed, but with another."""
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    covered = F.coalesce(F.exists("spans", lambda s: (s["start"] <= F.col("place")) & (s["end"] >= F.col("place") + SEED)), F.lit(False))
    others = seeds.join(keepers.where("holders > 2"), "hash").where("doc_id > k.doc_id").select("doc_id", "hash", "place")
    others = others.join(spans, "doc_id", "left").select("doc_id", "hash", "place", (~covered).alias("open"))
    groups = others.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("high"), F.count("*").alias("size"))
    others = settled(others.join(groups.where("low < high"), "hash").select("doc_id", "hash", "place", "open", "size", F.monotonically_increasing_id().alias("key")))
    words = _words_of(others.select("doc_id", "key", (F.col("place") - AROUND).alias("low"), (F.col("place") + SEED + AROUND).alias("high")), docs)
    rows = others.join(words.select("key", "words"), "key")
    # Large groups are dealt out in blocks: every block of members meets every block of holders.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own, every = F.pmod(F.xxhash64("key"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    members = rows.where("open").select("doc_id", "hash", "place", "words", own.alias("m"), every.alias("h"))
    holders = rows.select(*(F.col(c).alias(c) for c in ("doc_id", "hash", "place", "words")), own.alias("h"), every.alias("m"))
    return members.groupBy("hash", "m", "h").cogroup(holders.groupBy("hash", "m", "h")).applyInArrow(first_holders, "a long, b long, a_place int, b_place int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of `docs` (doc_id, text and any other columns) that an earlier document holds too.

    Returns doc_id, first_doc_id (a document with a smaller id that holds the passage), start and end: places of words
    in the text, end exclusive. Passages have at least PASSAGE_WORDS words. Their shingles agree to SIMILARITY or more;
    most agree fully. Passages of one document may overlap if several documents hold them. Where a third document holds
    up to RUN words more of a passage than the first one, these may be missing. Null ids and texts, and shorter texts,
    have no passages. Rows that repeat a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    seeds = common_seeds(docs)
    keepers = (
        seeds.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "place")).alias("k"), F.max("doc_id").alias("last"), F.count("*").alias("holders"))
        .where("k.doc_id < last")
    )
    met = seeds.join(keepers, "hash").where("doc_id > k.doc_id").select(F.col("doc_id").alias("a"), F.col("k.doc_id").alias("b"), F.col("place").alias("a_place"), F.col("k.place").alias("b_place"))
    found = settled(_passages(met, docs))
    return found.unionAll(_passages(_later_holders(seeds, keepers, found, docs), docs)).distinct()


def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for text, low, high in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        if text is None or not low:
            out.append(text)
            continue
        _, _, begin, end = hashed_words(pa.array([text]))
        raw, kept, at = text.encode(), [], 0
        for a, b in sorted(zip(low, high)):
            if begin[a] > at:
                kept.append(raw[at : begin[a]])
            at = max(at, int(end[b - 1]))
        out.append(b"".join([*kept, raw[at:]]).decode())
    return pa.array(out, type=pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with each repeated passage left only in the first document that holds it; all rows and columns stay."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.join(spans, docs["doc_id"] == spans["found_in"], "left")
    own = spans["spans"]
    text = F.when(own.isNull(), docs["text"]).otherwise(F.arrow_udf(_without, "string")(docs["text"], own["start"], own["end"]))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])


def passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the documents table that an earlier document holds too."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
