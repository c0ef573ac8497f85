"""Drawing documents that resemble a target text collection.

Runs of one and two words fall into a fixed number of buckets by checksum. A bucket's gain says how much more
often the target uses it than the corpus does, a document's weight is its mean gain, and a random number from its
id (Gumbel noise) turns the highest scores into a random draw by weight.

The score of the last drawn document is found without sorting: groups of scores send their medians, weighted by
their sizes. On each side of the median of these lie at least a quarter of all scores, so each round discards a
quarter or more, until few are left. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.shingles import LOWER, in_slices, text_parts
from turnstile.sources.scratch import Scratch

BUCKETS = 10_000
GROUP = 1 << 20  # scores with one median
FEW = 100_000  # scores that are compared at once
LONG_WORD = 64

_GAP = np.ones(256, bool)  # bytes that are in no word
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of every slice of a buffer, going on from those in `before`, all slices a byte at a time."""
    order = np.argsort(starts - ends, kind="stable")
    start, length = starts[order], (ends - starts)[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32) if before is None else ~before[order]
    for k in range(min(LONG_WORD, int(length.max(initial=0)))):
        n = int(np.searchsorted(-length, -k))  # slices of more than k bytes come first
        crc[:n] = _CRC[(crc[:n] ^ data[start[:n] + k]) & 0xFF] ^ (crc[:n] >> np.uint32(8))
    crc = ~crc
    for k in range(int(np.searchsorted(-length, -LONG_WORD))):
        crc[k] = zlib.crc32(data[start[k] + LONG_WORD:start[k] + length[k]], int(crc[k]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the texts: the text of each feature, its bucket, and the text of each word."""
    for data, bounds, number, at in text_parts(texts, 2, _GAP):
        data = LOWER[data]
        edges = np.flatnonzero(np.diff(_GAP[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        text = number + np.searchsorted(bounds, starts, "right") - 1
        one = checksums(data, starts, ends)
        pairs = np.flatnonzero(text[1:] == text[:-1])
        space = _CRC[(~one[pairs] ^ 32) & 0xFF] ^ (~one[pairs] >> np.uint32(8))
        two = checksums(data, starts[pairs + 1], ends[pairs + 1], ~space)
        one, own = (one[1:], text[1:]) if at else (one, text)  # a later piece begins with the last word before it
        yield np.concatenate([own, text[pairs]]), np.concatenate([one, two]) % np.uint32(BUCKETS), own


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in in_slices(batches):
        for _, buckets, _ in _features(batch.column("text")):
            counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    out = np.zeros(BUCKETS, np.int64)
    for r in docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[r[0]] = r[1]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target uses each bucket, rounded down."""
    s_all, t_all = (int(x.sum()) + BUCKETS for x in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _median(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """The middle one of pairs in ascending order."""
    k = len(a) // 2
    first = np.partition(a, k)[k]
    at = k - int((a < first).sum())
    return int(first), int(np.partition(b[a == first], at)[at])


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([np.asarray(x.column(k)) for x in parts]) for k in (0, 1))
        return pa.RecordBatch.from_pydict(dict(zip(("a", "b", "n"), ([x] for x in (*_median(a, b), len(a))), strict=True)))

    parts, n = [], 0
    for batch in batches:
        if len(batch):
            parts.append(batch)
            n += len(batch)
        if n >= GROUP:
            yield out(parts)
            parts, n = [], 0
    if parts:
        yield out(parts)


def _before(pair: tuple[int, int]) -> Column:
    return (F.col("a") < pair[0]) | ((F.col("a") == pair[0]) & (F.col("b") < pair[1]))


def nth_pair(pairs: DataFrame, n: int, scratch: Scratch, few: int = FEW) -> tuple[int, int]:
    """The n-th smallest (from 1) of the rows (a: long, b: long), of which there must be that many."""
    left = written = pairs.count()
    rounds = 0
    while left > few:
        medians = sorted(tuple(r) for r in pairs.mapInArrow(_medians, "a long, b long, n long").collect())
        half = np.cumsum([m[2] for m in medians])
        middle = medians[int(np.searchsorted(half, half[-1] / 2))][:2]
        counts = pairs.agg(F.count_if(_before(middle)).alias("before"),
                           F.count_if((F.col("a") == middle[0]) & (F.col("b") == middle[1])).alias("ties")).first()
        if n <= counts["before"]:
            pairs, left = pairs.where(_before(middle)), counts["before"]
        elif n <= counts["before"] + counts["ties"]:
            return middle
        else:
            gone = counts["before"] + counts["ties"]
            pairs = pairs.where(~_before(middle) & ~((F.col("a") == middle[0]) & (F.col("b") == middle[1])))
            n, left = n - gone, left - gone
        rounds += 1
        if left * 8 < written:  # later rounds don't read the discarded ones again
            pairs, written = scratch.keep(pairs, f"left-{rounds}"), left
    return tuple(sorted(tuple(r) for r in pairs.collect())[n - 1])


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             few: int = FEW) -> DataFrame:
    """Draw `percent` in a hundred of the documents with `least_words` words or more, by likeness to `target`.

    From `docs` (doc_id: integer, text: string) and `target` (text) to a row per row of `docs`: doc_id,
    n_features, weight, score and rank (from 1 by score, ties by doc_id; null if not drawn). Words are runs of
    letters, digits and characters beyond ASCII, with A to Z in lower case. A null or empty text has no
    features and weight 0. Rows without a doc_id have no score and are never drawn; those that share one may
    tie, and then any of them takes the lower rank. Other columns aren't read. The draw depends on `seed`.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sums, features, words = np.zeros((3, len(batch)), np.int64)
            for text, buckets, word_text in _features(batch.column("text")):
                np.add.at(sums, text, gains.value[buckets])
                features += np.bincount(text, minlength=len(batch))
                words += np.bincount(word_text, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(sums // np.maximum(features, 1))],
                ["doc_id", "words", "n_features", "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = scratch.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, words long, n_features long, weight long").withColumn("score", F.col("weight") + noise), "scores")
    able = (F.col("words") >= least_words) & F.col("score").isNotNull()
    pairs = scored.where(able).select((-F.col("score")).alias("a"), F.col("doc_id").alias("b"))
    wanted = pairs.count() * percent // 100
    if not wanted:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    last = nth_pair(pairs, wanted, scratch, few)
    drawn = able & ((-F.col("score") < last[0]) | ((-F.col("score") == last[0]) & (F.col("doc_id") <= last[1])))
    order = [F.desc("score"), F.asc("doc_id")]
    winners = scratch.keep(scored.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", 33)
    sizes = winners.groupBy(part.alias("part")).agg(F.count("*").alias("n"))  # one row for each sorted part
    before = sizes.selectExpr("part", "sum(n) over (order by part) - n as before")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = winners.join(F.broadcast(before), part == F.col("part")).withColumn("rank", F.when(rank <= wanted, rank))
    others = scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(others.select(columns))
