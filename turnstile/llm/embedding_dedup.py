"""Near-duplicate embeddings: every pair whose cosine reaches a threshold, and the groups they form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.vectors import blocks, is_complete, matrix
from turnstile.sources.scratch import Scratch

BLOCK = 8192
STRIP = 256
PAIRS = 1 << 15  # computed in full at a time


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per unit vector: 8-bit components, their scale, and the length of what rounding changed."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(unit - small * scale, axis=1) + 1e-12


def linked_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two matrices whose cosine is at least `cosine`, some at a time.

    Products of the 8-bit components come first. With v = v' + e and w = w' + f, the product v·w differs
    from v'·w' by at most |e| + |f| (1 + |e|), so only pairs within that of the threshold are computed in
    full. (The integers are multiplied as floats, which hold every such sum exactly up to 1,000 components;
    longer vectors lose less than the small margin.)
    """
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    qb = qb.astype(np.float32).T
    for k in range(0, len(a), STRIP):
        strip = slice(k, k + STRIP)
        near = qa[strip].astype(np.float32) @ qb
        # near * sa * sb + ea + eb * (1 + ea) >= cosine, arranged so that each pair costs one comparison
        worst = ea[strip].max(initial=0)
        low = ((cosine - worst - eb * (1 + worst) - 1e-6) / sb).astype(np.float32)
        near *= sa[strip, None].astype(np.float32)
        x, y = np.nonzero(near >= low)
        for m in range(0, len(x), PAIRS):
            p, q = x[m:m + PAIRS] + k, y[m:m + PAIRS]
            keep = np.einsum("ij,ij->i", a[p], b[q]) >= cosine
            yield p[keep], q[keep]


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to count - 1 with links a-b, the smallest node that each one reaches."""
    label = np.arange(count)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        np.minimum.at(label, before, label.copy())  # what a node learnt, its old label learns too
        label = label[label]
        if (label == before).all():
            return label


def _links(cosine: float):
    def join(cell: pa.Table) -> pa.Table:
        """One pair of blocks: per vector its number of links, and one link into its group."""
        cell = cell.sort_by("vec_id")
        ids, part = np.asarray(cell["vec_id"]), np.asarray(cell["part"])
        vectors = matrix(cell["embedding"])
        low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in linked_pairs(vectors[left], vectors[right], cosine):
            a, b = left[a], right[b]
            if low == high:
                a, b = a[a != b], b[a != b]
            links += np.bincount(a, minlength=len(ids))
            if low != high:
                links += np.bincount(b, minlength=len(ids))
            new = group[a] != group[b]  # links within a group add nothing to it
            if new.any():
                group = smallest_reachable(len(ids), np.append(group, a[new]), np.append(np.arange(len(ids)), b[new]))
        own = np.flatnonzero(links)
        return pa.table({"vec_id": ids[own], "links": links[own], "group": ids[group[own]]})
    return join


def link_embeddings(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of `embeddings` (vec_id: integer, embedding: array of numbers): vec_id, n_links,
    component_id, kept.

    Two vectors link when their cosine is at least `cosine` in double precision. n_links counts the other
    vectors linked directly, component_id is the smallest vec_id that links reach, and the vector with this
    id is kept. Vectors that are null, zero or incomplete link with nothing, nor do vectors of different
    lengths. All pairs are compared, by blocks of vectors: every block meets every other in one task, so
    the work grows with the square of the table, and memory doesn't grow. vec_ids must be distinct.
    """
    whole = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    scratch = Scratch(embeddings.sparkSession, "embeddings")
    usable = whole.where(is_complete(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
                         & F.col("vec_id").isNotNull())
    part, count = blocks(usable, "vec_id", BLOCK)
    cells = (usable.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other"),
                           "length": F.size("embedding")}))
    found = scratch.keep(cells.groupBy("length", "low", "high").applyInArrow(
        _links(cosine), "vec_id long, links long, group long"), "links")
    groups = connected_components(found.where("vec_id != group").select(
        F.greatest("vec_id", "group").alias("a"), F.least("vec_id", "group").alias("b")), scratch, "groups")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (whole.select("vec_id").join(links, "vec_id", "left")
            .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))
