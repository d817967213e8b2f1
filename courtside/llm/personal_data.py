"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find the base spans. A character tagger, trained on windows that the patterns have labelled, adds spans
that look alike but break a pattern's rule. It reads every text in overlapping windows; each character takes the tag
of the window in whose middle it stands, and equal neighbours form one span.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tagger import Weights, decode, train
from courtside.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LABELLED_DOCUMENTS = 2000
LABELLED_WINDOWS = 6000
TRAINED_WIDTH = 64
WIDTH, MARGIN = 272, 16
WINDOWS_AT_ONCE = 4096
SHORTEST_ADDED = 7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[^0-9]+")
_SHOWN = "@.-+() \n_%:/=\"'!?,;|#"
ALPHABET = 5 + len(_SHOWN)

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) by start and then kind; leftmost matches of each kind, less those that fail its check."""
    out = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = start < at and _DOMAIN.match(text, at + 1)
        if match:
            out.append((start, match.end(), 0))
            last = match.end()
        at = text.find("@", max(last, at + 1))
    out += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), m.end(), 2))
    if "+" in text:
        out += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


@functools.cache
def _classes() -> np.ndarray:
    """A class for each Unicode character: 0 outside the text, letters by case, digits, some marks, anything else."""
    out = np.full(0x110000, 4, np.uint8)
    out[ord("0") : ord("9") + 1] = 1
    out[ord("a") : ord("z") + 1] = out[0xDF:0x250] = 2
    out[ord("A") : ord("Z") + 1] = 3
    for i, mark in enumerate(_SHOWN):
        out[ord(mark)] = 5 + i
    return out


def _class_codes(text: str) -> np.ndarray:
    return _classes()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]


def _labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around each base span, and as many elsewhere, as bytes of classes and of tags."""
    half = TRAINED_WIDTH // 2
    for batch in batches:
        classes, tags = [], []
        for text in batch.column(0).to_pylist():
            codes = np.pad(_class_codes(text), TRAINED_WIDTH)
            marked = np.zeros_like(codes)
            spans = base_spans(text)
            for start, end, kind in spans:
                marked[TRAINED_WIDTH + start : TRAINED_WIDTH + end] = kind + 1
            for n, (start, end, _) in enumerate(spans):
                shift = (start * 7) % half
                for at in (TRAINED_WIDTH + start - shift, TRAINED_WIDTH + (start * 31 + n * 97) % max(1, len(text) - half)):
                    classes.append(codes[at : at + TRAINED_WIDTH].tobytes())
                    tags.append(marked[at : at + TRAINED_WIDTH].tobytes())
        yield pa.record_batch([pa.array(classes, type=pa.binary()), pa.array(tags, type=pa.binary())], names=["classes", "tags"])


def train_tagger(docs: DataFrame) -> Weights | None:
    """Fit the tagger to windows from at most LABELLED_DOCUMENTS texts of `docs` (text) that hold a digit or an @.

    Texts and windows are picked by their hashes, so equal tables give equal weights. None if there is no base span.
    """
    marked = docs.select("text").where(F.col("text").rlike("[0-9@]")).orderBy(F.xxhash64("text")).limit(LABELLED_DOCUMENTS)
    rows = marked.mapInArrow(_labelled_windows, "classes binary, tags binary").orderBy(F.xxhash64("classes"), "tags").limit(LABELLED_WINDOWS).collect()
    if not rows:
        return None
    shaped = lambda name: np.frombuffer(b"".join(bytes(r[name]) for r in rows), np.uint8).reshape(-1, TRAINED_WIDTH)
    return train(shaped("classes"), shaped("tags"), kinds=len(KINDS) + 1, alphabet=ALPHABET)


def tags_of(texts: list[str], weights: Weights) -> np.ndarray:
    """The tagger's tag for every character of all texts end to end."""
    step = WIDTH - 2 * MARGIN
    counts = [-(-len(t) // step) for t in texts]
    windows = np.zeros((sum(counts), WIDTH), np.uint8)
    kept = np.zeros((sum(counts), step), bool)
    row = 0
    for text, count in zip(texts, counts):
        if count:
            padded = np.zeros(count * step + 2 * MARGIN, np.uint8)
            padded[MARGIN : MARGIN + len(text)] = _class_codes(text)
            windows[row : row + count] = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::step]
            kept[row : row + count].reshape(-1)[: len(text)] = True
        row += count
    tags = np.empty((len(windows), step), np.uint8)
    for i in range(0, len(windows), WINDOWS_AT_ONCE):
        tags[i : i + WINDOWS_AT_ONCE] = decode(weights, np.ascontiguousarray(windows[i : i + WINDOWS_AT_ONCE].T))[MARGIN:-MARGIN].T
    return tags[kept]


def _added(text: str, tags: np.ndarray, base: list[Span]) -> list[Span]:
    """Runs of one tag that are long enough, hold a digit or an @ and touch no base span."""
    cut = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    out = []
    for start, end in zip(cut[:-1].tolist(), cut[1:].tolist()):
        kind = int(tags[start])
        if kind and all(end <= s or e <= start for s, e, _ in base):
            found = text[start:end]
            start, end = start + len(found) - len(found.lstrip()), end - len(found) + len(found.rstrip())
            if end - start >= SHORTEST_ADDED and re.search("[0-9@]", found):
                out.append((start, end, kind - 1))
    return out


def _found(texts: pa.Array, weights: Weights | None) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text with its base spans and with all its spans."""
    for first, last in slices(texts):
        own = [t or "" for t in texts[first:last].to_pylist()]
        tags = tags_of(own, weights) if weights else np.zeros(sum(map(len, own)), np.uint8)
        at = 0
        for text in own:
            part, base = tags[at : at + len(text)], base_spans(text)
            at += len(text)
            yield text, base, sorted(base + _added(text, part, base), key=lambda s: (s[0], s[2])) if part.any() else base


def personal_spans(text: Column, weights: Weights | None) -> Column:
    """A struct of base and all: arrays of (start, end, kind) in code points, end exclusive, by start and then kind.

    `all` holds the base spans and those that the tagger adds beside them. Null and empty texts have no spans.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    shaped = lambda own: [{"start": s, "end": e, "kind": KINDS[k]} for s, e, k in own]

    def find(texts: pa.Array) -> pa.Array:
        found = [(shaped(base), shaped(every)) for _, base, every in _found(texts, weights)]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], type=span) for i in (0, 1)], names=["base", "all"])

    spans = "array<struct<start: int, end: int, kind: string>>"
    return F.arrow_udf(find, f"base {spans}, all {spans}")(text)


def without_personal_data(text: Column, weights: Weights | None) -> Column:
    """The text with the name of its kind, such as [email], in place of each span. Null stays null."""

    def cover(texts: pa.Array) -> pa.Array:
        out = []
        for text, _, spans in _found(texts, weights):
            kept, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    kept += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            out.append("".join([*kept, text[at:]]))
        return pa.array(out, type=pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(cover, "string")(text)


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: base spans counted by kind and digested, and all spans written out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", personal_spans(F.col("text"), train_tagger(docs)).alias("found")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"), listed(F.col("found.all")).alias("spans")
    )
