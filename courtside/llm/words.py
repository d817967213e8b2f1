"""Vectorised word and shingle hashing over Arrow string columns.

Words are maximal runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with A-Z lower-cased if wanted. A whole
batch is hashed at once with prefix sums of a polynomial modulo 2**64, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODE = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _CODE.copy()
_FOLDED[ord("A") : ord("Z") + 1] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about `size` bytes of text each; a longer text has a range of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield start, i
            start, held = i, 0
        held += int(n)
    if start < len(lengths):
        yield start, len(lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offset in them (one more offset than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return raw, at - at[0]


def hashed_words(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts end to end, each text's first index in them, and each word's byte range in its text.

    Null counts as empty. Without `fold`, words that differ in the case of A-Z are different.
    """
    raw, at = text_bytes(texts)
    n = len(raw)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[raw]
    edge = np.zeros(n + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _CODE)[raw] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])
    first = np.searchsorted(starts, at)
    base = np.repeat(at[:-1], np.diff(first))
    return hashes, first, starts - base, ends - base


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words; fewer words make one shingle, none make none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - size + 1 + k]
    return mix(out + np.uint64(size))


def largest(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The largest of each text's values, which lie end to end from `first` on; 0 for a text without any."""
    out = np.zeros(len(first) - 1, dtype=np.int64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.maximum.reduceat(values, first[some])
    return out


def distinct_values(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different values each text has, and how often its commonest one occurs."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    new[first[:-1][np.diff(first) > 0]] = True
    starts = np.flatnonzero(new)
    runs = np.searchsorted(starts, first)
    return np.diff(runs), largest(np.diff(starts, append=len(values)), runs)


def occurrences(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many places of each text are marked in `found`."""
    return np.diff(np.searchsorted(np.flatnonzero(found), first))
