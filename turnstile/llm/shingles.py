"""Hashed word shingles of whole texts, computed for a batch of texts at once.

Words are the runs between the six ASCII white-space characters, with A to Z in lower
case. Every word gets a 64-bit hash from running sums over the batch's bytes, so there is
no Python work per word; a shingle's hash mixes those of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
CHUNK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_KNOWN_POWERS: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a base. Those for a chunk of usual size are kept, as every chunk needs them."""
    known = _KNOWN_POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(((n >> 16) + 1) << 16, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n < 3 * CHUNK_BYTES:
            _KNOWN_POWERS[base] = known
    return known[:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in a buffer of bytes."""
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.add(data, np.uint64(1), out=sums[1:])
    sums[1:] *= _powers(BASE, len(data))
    np.cumsum(sums, out=sums)
    return starts, ends, mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(data) + 1)[starts])


def run_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of every run of `words` words, from running sums over the words' hashes."""
    n = len(hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, n), out=sums[1:])
    return mix((sums[words:] - sums[:-words]) * _powers(BASE_INVERSE, n + 1)[:max(0, n + 1 - words)])


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """The shingle of every run of `words` words."""
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = mix(rolled * BASE + hashes[k:k + len(rolled)])
    return rolled


def _sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; bounds are the texts' ends in data."""
    starts, _, hashes = word_hashes(LOWER[data])
    first = np.searchsorted(starts, bounds)
    rolled = _rolled(hashes, words)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            yield np.unique(rolled[a:b - words + 1])
        elif b > a:  # too few words: the whole sequence is the one shingle
            yield _rolled_whole(hashes[a:b])
        else:
            yield np.zeros(0, np.uint64)


def _rolled_whole(hashes: np.ndarray) -> np.ndarray:
    whole = np.array([len(hashes)], np.uint64)
    for h in hashes:
        whole = mix(whole * BASE + h)
    return whole


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that what is made of one slice takes little memory."""
    for batch in batches:
        yield from (batch.slice(k, rows) for k in range(0, len(batch), rows))


def joined_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes, a bounded number at a time or one long text, with a space after each text.

    With them come the places where texts start, and the end. A null is an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    k, n = 0, len(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    while k < n:
        m = max(k + 1, int(np.searchsorted(ends, ends[k] + CHUNK_BYTES, "right")) - 1)
        part = np.full(ends[m] - ends[k] + m - k, 32, np.uint8)
        bounds = ends[k:m + 1] - ends[k] + np.arange(m - k + 1)
        if m - k == 1:
            part[:-1] = data[ends[k]:ends[m]]
        else:
            keep = np.ones(len(part), bool)
            keep[bounds[1:] - 1] = False
            part[keep] = data[ends[k]:ends[m]]
        yield part, bounds
        k = m


def pieces(data: np.ndarray, words: int, gaps: np.ndarray = SPACE) -> Iterator[tuple[int, int]]:
    """Where to cut one text so that each run of `words` words lies in exactly one piece, as start and end.

    So the first `words` - 1 words of a later piece end the one before it. `gaps` says which bytes part words.
    Pieces have about the size of a chunk, unless their words are longer than that.
    """
    at, size = 0, CHUNK_BYTES
    while len(data) - at > 2 * size:
        gap = gaps[data[at:at + size]]
        last = size - 1 - int(np.argmax(gap[::-1])) if gap.any() else 0
        starts = np.flatnonzero(np.diff(gap[:last], prepend=True) & ~gap[:last])
        if len(starts) <= words:
            size *= 2
            continue
        yield at, at + last
        at, size = at + (int(starts[1 - words]) if words > 1 else last), CHUNK_BYTES
    yield at, len(data)


def text_parts(texts: pa.Array, words: int, gaps: np.ndarray = SPACE) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """As joined_texts, but a long text comes in pieces that hold each run of `words` words once.

    With bytes and bounds come the number of the first text, and where in it the bytes begin.
    """
    k = 0
    for data, bounds in joined_texts(texts):
        for a, b in pieces(data, words, gaps) if len(bounds) == 2 else [(0, len(data))]:
            yield data[a:b], bounds if b - a == len(data) else np.array([0, b - a]), k, a
        k += len(bounds) - 1


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """One sorted array of distinct 64-bit shingle hashes per text, in order (null: empty)."""
    for data, bounds in joined_texts(texts):
        cuts = list(pieces(data, words)) if len(bounds) == 2 else []
        if len(cuts) > 1:
            yield np.unique(np.concatenate([
                np.unique(_rolled(word_hashes(LOWER[data[a:b]])[2], words)) for a, b in cuts]))
        else:
            yield from _sets(data, bounds, words)
