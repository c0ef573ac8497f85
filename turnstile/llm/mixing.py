"""Mixing sources to target weights by copying documents a planned number of times.

Each source has a budget of words. Whole copies of the source come first; the rest of the budget
is met by a subset of its documents, planned over the histogram of their lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.sources.scratch import Scratch

WEIGHTS = (5, 2, 1)
REPEATS = 3
EXACT_WORDS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space characters (null: 0)."""
    space = r"[\x20\x09-\x0D]+"
    return F.coalesce(F.size(F.array_remove(F.split(text, space), "")), F.lit(0)).cast("long")


def share_budget(sizes: Sequence[int], weights: Sequence[float], repeats: int) -> list[float]:
    """Share the sum of all sizes by weight, at most `repeats` times a source's own size each.

    What a full source can't take is shared again by weight among the others.
    """
    targets, total = [0.0] * len(sizes), float(sum(sizes))
    open_ = [k for k, s in enumerate(sizes) if s]
    while open_:
        unit = (total - sum(targets)) / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] >= repeats * sizes[k]]
        for k in full or open_:
            targets[k] = float(repeats * sizes[k]) if full else unit * weights[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum up to `budget`, or nearly.

    Every length gives its even share, rounded down. What then remains is filled from the longest
    length that fits to the shortest, down to a small sum, which a bounded knapsack solves as
    exactly as the documents left allow.
    """
    total = int(lengths @ counts)
    take = np.array([c * budget // total for c in counts.tolist()], np.int64) if total else np.zeros_like(counts)
    rest = budget - int(lengths @ take)
    for k in np.argsort(-lengths):
        if rest > EXACT_WORDS:
            more = min(int(counts[k] - take[k]), (rest - EXACT_WORDS) // int(lengths[k]))
            take[k] += more
            rest -= more * int(lengths[k])
    # used[k, s]: documents of length k in the first found way to reach the sum s with lengths up to k
    small = np.flatnonzero((lengths <= rest) & (counts > take))
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    last: dict[int, tuple[int, int]] = {}
    for k in small:
        length, spare = int(lengths[k]), int(counts[k] - take[k])
        if reached[rest]:
            break
        start = reached.copy()
        for copies in range(1, min(spare, rest // length) + 1):
            start[length:] = start[:-length].copy()
            start[:length] = False
            fresh = np.flatnonzero(start & ~reached)
            if not start.any():
                break
            last.update(dict.fromkeys(fresh.tolist(), (int(k), copies)))
            reached[fresh] = True
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, copies = last[at]
        take[k] += copies
        at -= copies * int(lengths[k])
    # If only long documents are left for a wide gap, one of them may come nearer from above.
    gap = budget - int(lengths @ take)
    spare = np.flatnonzero((counts > take) & (lengths < 2 * gap))
    if len(spare):
        take[spare[np.argmin(np.abs(lengths[spare] - gap))]] += 1
    return take


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS,
                seed: int = 0) -> DataFrame:
    """Add to `docs` how often the mix takes each document, so that sources come near their targets.

    `docs` has doc_id, text and source; other columns stay, and these are added or replaced: size (words), source_size
    (words of the source), target (words that the mix wants of it) and copies (0 to `repeats`). Sources
    in code point order, null last, weigh as in `weights`, over and over, and share as many words as there
    are. A source gives each document at most `repeats` times; what it can't give is shared among the
    others. Which documents are taken once more depends on `seed` and doc_id only. Rows that repeat are
    taken alike. Documents without words never matter to a target and are taken like their source's others,
    without the extra copy. The sources are listed on the driver, so there should be thousands at most.
    """
    added = ["size", "source_size", "target", "copies"]
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.struct(*[c for c in docs.columns if c not in added]).alias("row"))
    key = F.xxhash64(F.lit(seed), "doc_id")
    own_bin, own_key = F.shiftrightunsigned(key, 54), key.bitwiseAND(F.lit((1 << 54) - 1))
    rows = Scratch(docs.sparkSession, "mixing").keep(
        sized.select("source", "size", own_bin.alias("bin"), own_key.alias("key")), "rows")
    histogram = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = sorted(((r["source"], r["words"]) for r in histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("words")).collect()), key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [words for _, words in sources]
    targets = share_budget(sizes, [weights[k % len(weights)] for k in range(len(sizes))], repeats)
    whole = [int(t // s) if s else 0 for t, s in zip(targets, sizes, strict=True)]
    goals = F.broadcast(docs.sparkSession.createDataFrame(
        [(name, s, t, w, round(t - w * s)) for (name, s), t, w in zip(sources, targets, whole, strict=True)],
        "source string, source_size long, target double, whole long, budget long"))

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths["take"] = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["budget"].iloc[0]))
        return lengths[["source", "size", "take"]]

    take = _with(histogram.where("size > 0"), goals, "source").groupBy("source").applyInPandas(
        plan, "source string, size long, take long").where("take > 0")
    # The last key that is taken, by length: first its bin, then its rank there, so no length is ranked in one task.
    bins = _with(rows.groupBy("source", "size", "bin").agg(F.count("*").alias("n")), take, "source", "size")
    bins = bins.selectExpr("*", "take - sum(n) over (partition by source, size order by bin) + n as rank")
    last = bins.where("rank between 1 and n").select("source", "size", "bin", "rank")
    last = _with(rows, last, "source", "size", "bin").selectExpr(
        "source", "size", "bin", "key", "rank",
        "row_number() over (partition by source, size, bin order by key) as place")
    last = last.where("place = rank").select("source", "size", F.col("bin").alias("last_bin"), F.col("key").alias("last"))
    mixed = _with(_with(sized, goals, "source"), last, "source", "size", how="left")
    extra = F.coalesce((own_bin < F.col("last_bin")) | (own_bin == F.col("last_bin")) & (own_key <= F.col("last")),
                       F.lit(False))
    return mixed.withColumn("copies", F.col("whole") + extra.cast("long")).select("row.*", *added)


def _with(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on keys that may be null, and keep the left ones."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return left.join(right, same, how).drop(*(f"_{k}" for k in keys))
