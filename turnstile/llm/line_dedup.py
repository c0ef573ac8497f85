"""Removing passages that occurred before: three lines in a row, or more than 50 words anywhere.

Runs of 51 words are compared wherever they begin. Most of them occur once, so a first pass finds those
that can't repeat: of the 20-word runs inside, the one with the smallest hash would have to repeat too, and
neighbouring runs share it, so there are few to count. Only the others are compared.
"""

from __future__ import annotations

import array
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.shingles import in_slices, run_hashes, text_parts, word_hashes

WINDOW = 3
WORDS = 51
SPREAD = 32  # 20-word runs in one of 51 words; a power of two
FILTER_BITS = 27
PAGE_BITS = 15  # of the filter in one row, as bitmap_construct_agg has it


def line_windows(text: str, lines: int = WINDOW) -> Iterator[tuple[int, int, str]]:
    """First byte, end and content of every run of `lines` lines, blank lines left out."""
    full, at = [], 0
    for line in text.split("\n"):
        end = at + len(line.encode())
        if line.strip():
            full.append((at, end, line))
        at = end + 1
    for k in range(len(full) - lines + 1):
        run = full[k:k + lines]
        yield run[0][0], run[-1][1], "\n".join(line for *_, line in run)


def _spread(x: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every SPREAD values in a row."""
    step = 1
    while step < SPREAD:
        x = pick(x[:-step], x[step:])
        step *= 2
    return x


def _word_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words' starts, ends, hashes and texts; hashes of 20-word runs; where 51 words lie in one text, and their least."""
    starts, ends, hashes = word_hashes(data)
    text = np.searchsorted(bounds, starts, "right") - 1
    short = run_hashes(hashes, WORDS - SPREAD + 1)
    whole = text[:1 - WORDS] == text[WORDS - 1:]
    return starts, ends, hashes, text, short, whole, _spread(short, np.minimum)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every 20-word run that is the least in some run of 51 words."""
    for batch in in_slices(batches):
        for data, bounds, *_ in text_parts(batch.column("text"), WORDS):
            *_, short, whole, least = _word_runs(data, bounds)
            if len(whole):
                edge = np.zeros(SPREAD - 1, np.uint64)
                chosen = short == _spread(np.concatenate([edge, np.where(whole, least, np.uint64(0)), edge]), np.maximum)
                yield pa.RecordBatch.from_arrays([pa.array(short[chosen].view(np.int64))], ["anchor"])


def _repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the last bits of every anchor with several places."""
    bit = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1)
    pages = (docs.select("text").mapInArrow(_anchors, "anchor long").groupBy("anchor").count().where("count > 1")
             .groupBy(F.shiftright(bit, PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(bit.bitwiseAND((1 << PAGE_BITS) - 1)).alias("bits")))
    out = np.zeros((1 << FILTER_BITS - PAGE_BITS, 1 << PAGE_BITS - 3), np.uint8)
    for page, bits in pages.collect():
        out[page] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _windows(texts: pa.Array, repeated: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each text, keys (two columns), places, first bytes and ends of every three lines and every 51 words.

    Runs of words that can't repeat are left out. Those of lines have places below zero.
    """
    done = 0
    parts: list[tuple[np.ndarray, ...]] = []  # of the text after those that are done
    for data, bounds, number, offset in text_parts(texts, WORDS):
        if number > done:
            yield _with_lines(texts[done], parts)
            done, parts = number, []
        starts, ends, hashes, text, _, whole, least = _word_runs(data, bounds)
        at = np.zeros(0, np.int64)
        if len(whole):
            bit = least & np.uint64((1 << FILTER_BITS) - 1)
            at = np.flatnonzero(whole & (repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1))
        key = run_hashes(hashes, WORDS)[at].view(np.int64)
        first, last = starts[at], ends[at + WORDS - 1] if len(at) else at
        cuts = np.searchsorted(text[at], np.arange(len(bounds)))
        for k, (a, b) in enumerate(itertools.pairwise(cuts)):
            if k:
                yield _with_lines(texts[done], parts)
                done, parts = done + 1, []
            parts.append((key[a:b], first[a:b] - bounds[k] + offset, last[a:b] - bounds[k] + offset))
    if parts:
        yield _with_lines(texts[done], parts)


def _with_lines(text: pa.StringScalar, runs: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """A text's runs of lines, and then of words."""
    key, first, last = (np.concatenate(x) for x in zip(*runs, strict=True))
    digests, spans = bytearray(), array.array("q")
    for a, b, content in line_windows(text.as_py() or ""):
        digests += xxhash.xxh3_128_digest(content)
        spans.extend((a, b))
    lines = np.array(spans, np.int64).reshape(-1, 2)
    keys = np.zeros((len(lines) + len(key), 2), np.int64)
    keys[:len(lines)] = np.frombuffer(digests, np.int64).reshape(-1, 2)
    keys[len(lines):, 0] = key
    firsts = np.concatenate([lines[:, 0], first])
    places = firsts.copy()
    places[:len(lines)] -= 1 << 31
    return keys, places, firsts, np.concatenate([lines[:, 1], last])


def _cut(text: str, firsts: np.ndarray, lasts: np.ndarray) -> str:
    """Drop the bytes from each first to its last, and lines of which nothing is left."""
    data = text.encode()
    order = np.argsort(firsts)
    firsts, lasts = firsts[order], np.maximum.accumulate(lasts[order])
    new = np.append(True, firsts[1:] > lasts[:-1])  # spans that touch are one
    gone = np.zeros(len(data) + 2, bool)
    for a, b in zip(firsts[new].tolist(), lasts[np.append(new[1:], True)].tolist(), strict=True):
        gone[a:b] = True
    out, at = [], 0
    for line in data.split(b"\n"):
        own = gone[at:at + max(1, len(line))]
        if not own.any():
            out.append(line)
        elif not own.all():
            edges = np.flatnonzero(np.diff(own, prepend=True, append=True)).tolist()
            left = b" ".join(x for a, b in zip(edges[::2], edges[1::2], strict=True) if (x := line[a:b].strip()))
            if left:
                out.append(left if own[0] else line[:len(line) - len(line.lstrip())] + left)
        at += len(line) + 1
    return b"\n".join(out).decode()


def _first_places(found: DataFrame, least: int | None, most: int | None) -> DataFrame:
    """The smallest doc_id and place of every passage (high, low), given the least and the largest doc_id.

    As one number they are compared in a hash table. Ids too far apart for that are compared as pairs, which takes sorting.
    """
    passages = found.groupBy("high", "low")
    if least is None or most - least >= 1 << 31:
        return passages.agg(F.min(F.struct("doc_id", "place")).alias("origin")).select("origin.*")
    number = (F.col("doc_id") - least) * (1 << 32) + F.col("place") + (1 << 31)
    return passages.agg(F.min(number).alias("origin")).select(
        (F.shiftright("origin", 32) + least).alias("doc_id"),
        (F.col("origin").bitwiseAND((1 << 32) - 1) - (1 << 31)).cast("int").alias("place"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id: integer, text: string, others) with each repeated passage left in one place.

    Every three lines in a row count as a passage, blank lines left out, and so does every run of 51 words,
    wherever in a line it begins and however it is wrapped. The first place by doc_id and position keeps it;
    every later one, in the same document too, loses what such passages cover, save what the first place
    itself has of it. So each word stays somewhere among the same neighbours. Null texts and rows without a
    doc_id stay as they are, and so do other columns. Rows that repeat as a whole share their place, so they
    are treated alike. A new column windows_removed says how many such runs of lines or words a text lost.
    """
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(known))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 500):
            keys, places, *_ = zip(*_windows(part.column("text"), shared.value), strict=True)
            key, ids = np.concatenate(keys), np.repeat(part.column("doc_id").to_numpy(), [len(x) for x in places])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[:, 0]), pa.array(key[:, 1]), pa.array(ids), pa.array(np.concatenate(places).astype(np.int32))],
                ["high", "low", "doc_id", "place"])

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 500):
            out, removed, texts = [], [], part.column("text")
            for t, own, (keys, places, firsts, lasts) in zip(
                    texts, part.column("_kept"), _windows(texts, shared.value), strict=True):
                t, later = t.as_py(), np.zeros(0, bool)
                if own.is_valid:
                    later = ~np.isin(places, own.values.to_numpy())
                if later.any():
                    _, origin, which = np.unique(keys[:, 0], return_index=True, return_inverse=True)
                    origin = origin[which]  # the first place in this text
                    firsts = np.where(later & ~later[origin], np.maximum(firsts, lasts[origin]), firsts)
                    t = _cut(t, firsts[later], lasts[later])
                out.append(t)
                removed.append(int(later.sum()))
            new = {"text": pa.array(out, pa.string()), "windows_removed": pa.array(removed, pa.int32())}
            names = [f.name for f in schema]
            yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in names], names)

    # Only first places travel back to the texts; all other windows found there again are later ones.
    found = known.mapInArrow(windows, "high long, low long, doc_id long, place int")
    origins = _first_places(found, *known.agg(F.min("doc_id"), F.max("doc_id")).first()).groupBy(
        F.col("doc_id").alias("_id")).agg(F.collect_list("place").alias("_kept"))
    marked = docs.join(origins, F.col("doc_id") == F.col("_id"), "left")
    kept = F.when(F.col("doc_id").isNotNull(), F.coalesce("_kept", F.array().cast("array<int>")))
    schema = T.StructType([f for f in docs.schema if f.name != "windows_removed"]).add("windows_removed", T.IntegerType())
    return marked.select(*docs.columns, kept.alias("_kept")).mapInArrow(without, schema)
