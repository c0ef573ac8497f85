"""Exact similarity join of documents by the Jaccard distance of their word shingles.

The distance is a metric, so a few measured distances say much about the rest:

1. Documents with equal sets are one point. Each point enters the regions of its rarest
   shingles, as many as it could lack in common with a linked document. So two linked
   points meet in the region of the rarest shingle that they share. (Whole documents alone
   can't cut up a corpus: unrelated texts are all at distance 1 from each other.)
2. Regions of a few points are joined outright. Every larger one takes its most typical point
   as pivot, the distances to the pivots are measured, and linked points merge. Regions within
   one component are finished; the others go on without their pivots.
3. What is left of a region is joined to the end in cells of bounded size. A hash deals its
   points into parts, and every two parts make a cell, so each point meets all others of the
   region. Within a cell, triangle-inequality windows around its pivots skip points whose
   distances to a pivot differ by too much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components, in_few_parts
from turnstile.llm.shingles import in_slices, shingle_sets
from turnstile.sources.scratch import Scratch

COUNTERS = 1 << 20  # shingles are counted by the first 20 bits of their hash: 8 MB in all
PIECES = 64
SLOTS = 1 << 26  # of a bitmap with the documents whose sets are needed: 8 MB
PIVOT_ROUNDS = 2
FEW = 12  # points that a region may have to be joined outright, so there are at most 6 pairs for each point
CELL_SHINGLES = 400_000

Batches = Iterator[pa.RecordBatch]


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each of some classes, about four in each, up to 255."""
    classes = 1 << max(4, (len(shingles) >> 2).bit_length())
    return np.minimum(np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes),
                      255).astype(np.uint8)


def may_link(x: np.ndarray, y: np.ndarray, sizes: int, percent: int) -> bool:
    """Whether two sets can be similar, by their sketches and the sum of their sizes.

    Classes whose counts differ by d have at least d shingles that only one of the sets holds.
    """
    classes = min(len(x), len(y))
    x, y = (v.astype(np.int64).reshape(-1, classes).sum(axis=0) for v in (x, y))
    return (100 + percent) * int(np.abs(x - y).sum()) <= (100 - percent) * sizes


def _profiles(words: int) -> Callable[[Batches], Batches]:
    """Per document the size and a digest of its set; at the end the partition's shingle counts."""
    def run(batches: Batches) -> Batches:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in in_slices(batches):
            sizes, digests, sketches = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                sketches.append(sketch(s).tobytes())
                counts[_slot(s)] += 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "size": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()), "sketch": pa.array(sketches, pa.binary()), "piece": pa.nulls(len(sizes), pa.int32()),
                "counts": pa.nulls(len(sizes), pa.binary())})
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(PIECES, pa.int64()), "size": pa.nulls(PIECES, pa.int64()),
            "digest": pa.nulls(PIECES, pa.binary()), "sketch": pa.nulls(PIECES, pa.binary()), "piece": pa.array(range(PIECES), pa.int32()),
            "counts": pa.array([x.tobytes() for x in np.split(counts, PIECES)], pa.binary())})
    return run


def _sum_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
    return pd.DataFrame({"piece": rows["piece"][:1], "counts": [total.tobytes()]})


def _postings(words: int, percent: int, frequency) -> Callable[[Batches], Batches]:
    """Each set's rarest shingles with their places from 0, as far as a linked set could lack them."""
    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        counts = frequency.value
        for batch in in_slices(batches):
            out: list[list[np.ndarray]] = [[], [], [], []]
            for doc_id, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words),
                                 strict=True):
                if not len(s) or (digest := xxhash.xxh3_128_intdigest(s.tobytes())) in seen:
                    continue  # an equal set of this partition stands for it
                seen.add(digest)
                reach = len(s) - -(-percent * len(s) // 100) + 1
                rare = s[np.lexsort((s, counts[_slot(s)]))[:reach]]
                for column, x in zip(out, (rare.view(np.int64), np.full(reach, doc_id), np.full(reach, len(s)),
                                           np.arange(reach)), strict=True):
                    column.append(x)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64))
                                              for x in out], ["shingle", "doc_id", "size", "place"])
    return run


def _mark(rows: pd.DataFrame) -> pd.DataFrame:
    """One piece of the bitmap, from distinct slots."""
    bits = np.zeros(SLOTS // PIECES, bool)
    bits[rows["slot"] // PIECES] = True
    return pd.DataFrame({"piece": [rows["slot"].iloc[0] % PIECES], "bits": [np.packbits(bits).tobytes()]})


def _as_sets(words: int, bitmap) -> Callable[[Batches], Batches]:
    """The sets of the marked documents, and of the few that share a slot with one."""
    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            slot = np.asarray(batch.column("slot"))
            marks = bitmap.value[slot % PIECES, slot // PIECES // 8]
            batch = batch.filter(pa.array(marks >> (7 - slot // PIECES % 8) & 1 == 1))
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                              "shingles": pa.array(sets, pa.binary())})
    return run


def _sets_of(docs: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """Shingle sets of the needed documents, without moving any text between executors."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS)).alias("slot")
    pieces = (needed.select(slot).distinct().groupBy(F.pmod("slot", F.lit(PIECES)))
              .applyInPandas(_mark, "piece long, bits binary").collect())
    bitmap = np.zeros((PIECES, SLOTS // PIECES // 8), np.uint8)
    for r in pieces:
        bitmap[r["piece"]] = np.frombuffer(r["bits"], np.uint8)
    return docs.where("doc_id is not null").select("doc_id", "text", slot).mapInArrow(
        _as_sets(words, docs.sparkSession.sparkContext.broadcast(bitmap)), "doc_id long, shingles binary")


def _likely_pairs(percent: int) -> Callable[[Batches], Batches]:
    """Keep the pairs (a, b) whose sketches x and y allow a link."""
    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            keep = [may_link(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8), n, percent)
                    for x, y, n in zip(batch.column("x"), batch.column("y"), batch.column("sizes").to_pylist(),
                                       strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked_pairs(percent: int) -> Callable[[Batches], Batches]:
    """Keep the pairs (a, b) whose sets x and y are similar enough."""
    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _can_link(percent: int, size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether two sets whose rarest common shingle has these places can still be similar enough."""
    return ((100 + percent) * F.least(size - place, other_size - other_place) >= percent * (size + other_size))


def join_cell(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between different components of one region's cell, enough to connect what is linked.

    Each point in turn is the pivot for those after it. Distances to the first pivots are kept:
    if two points' distances to one of them differ by more than a link's length, they aren't linked.
    """
    cell = cell.sort_values(["place", "doc_id"]).drop_duplicates("doc_id")
    ids, sizes, places = (cell[k].to_numpy(np.int64) for k in ("doc_id", "size", "place"))
    left, right = ((cell["part"] == k).to_numpy() for k in (cell["low"].iloc[0], cell["high"].iloc[0]))
    sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
    component = cell["component"].to_numpy(np.int64).copy()
    pivots: list[np.ndarray] = []
    links = []
    for k in range(len(ids) - 1):
        rest = np.arange(k + 1, len(ids))
        rest = rest[(component[rest] != component[k]) & ((left[k] & right[rest]) | (right[k] & left[rest]))]
        rest = rest[(100 + percent) * np.minimum(sizes[k] - places[k], sizes[rest] - places[rest])
                    >= percent * (sizes[k] + sizes[rest])]
        for far in pivots:
            rest = rest[np.abs(far[rest] - far[k]) <= 1 - percent / 100 + 1e-9]
        if not len(rest):
            continue
        if len(pivots) < 8:  # a pivot's distances to all points after it; earlier ones never come up again
            rest = np.arange(k + 1, len(ids))
        elements = np.concatenate([sets[x] for x in rest])
        found = np.minimum(np.searchsorted(sets[k], elements), sizes[k] - 1)
        starts = np.cumsum([0, *sizes[rest][:-1]])
        common = np.add.reduceat((sets[k][found] == elements).astype(np.int64), starts)
        union = sizes[k] + sizes[rest] - common
        if len(pivots) < 8:
            pivots.append(np.concatenate([np.full(k + 1, np.nan), 1 - common / union]))
        for x in rest[100 * common >= percent * union]:
            if component[x] != component[k]:
                links.append((ids[k], ids[x]))
                component[component == component[x]] = component[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id: integer, text: string): doc_id, n_shingles, component_id.

    Two documents link when their sets of distinct shingles of `words` words share at least
    `percent` in a hundred of their union. component_id is the smallest doc_id that links
    reach, the document itself included. A text with fewer words is one shingle as a whole; a
    null or blank text has none and links with nothing. Repeated rows come back repeated, and
    texts under one doc_id count as one document's. A row without a doc_id links with nothing and has no
    component_id. Other columns of `docs` aren't read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "jaccard")
    docs = docs.select("doc_id", "text")
    profiles = scratch.keep(docs.mapInArrow(
        _profiles(words), "doc_id long, size long, digest binary, sketch binary, piece int, counts binary"), "profiles")
    pieces = {r["piece"]: r["counts"] for r in profiles.where("piece is not null").select("piece", "counts")
              .groupBy("piece").applyInPandas(_sum_counts, "piece int, counts binary").collect()}
    counts = np.frombuffer(b"".join(pieces[k] for k in sorted(pieces)) or bytes(8 * COUNTERS), np.int64)
    profiles = profiles.where("piece is null")
    points = profiles.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("point"))
    point_of = profiles.where("doc_id is not null").join(points, "digest").select("doc_id", "point")
    own = point_of.groupBy("doc_id").agg(F.min("point").alias("own"))  # texts under one id are linked
    same = point_of.join(own, "doc_id").where("point != own").select(F.col("point").alias("a"), F.col("own").alias("b"))

    postings = scratch.keep(docs.where("doc_id is not null").mapInArrow(
        _postings(words, percent, spark.sparkContext.broadcast(counts)),
        "shingle long, doc_id long, size long, place long"), "postings")
    shared = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    regions = (postings.join(shared, "shingle").join(point_of, "doc_id")
               .select("shingle", F.col("point").alias("doc_id"), "size", "place").distinct())
    regions = scratch.keep(_with_partners(regions, percent), "regions")

    entries = regions.count()
    points = regions.groupBy("shingle").count()
    few = regions.join(points.where(F.col("count") <= FEW), "shingle").drop("count")
    other = few.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "place")))
    pairs = few.join(other, "shingle").where("doc_id > other_doc_id").where(
        _can_link(percent, F.col("size"), F.col("place"), F.col("other_size"), F.col("other_place")))
    pairs = pairs.select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b"),
                         (F.col("size") + F.col("other_size")).alias("sizes")).distinct()
    pairs = scratch.keep(_with_both(pairs, profiles.select("doc_id", "sketch")).mapInArrow(
        _likely_pairs(percent), "a long, b long"), "pairs")
    regions = scratch.keep(in_few_parts(
        regions.join(points.where(F.col("count") > FEW), "shingle").drop("count"), entries), "large-regions")
    needed = regions.select("doc_id").union(pairs.select("a")).union(pairs.select("b")).distinct()
    sets = scratch.keep(_sets_of(docs, needed, words), "sets")

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    for k in range(PIVOT_ROUNDS):
        pivots = regions.groupBy("shingle").agg(F.min(F.struct("place", "doc_id", "size")).alias("pivot"))
        regions = regions.join(pivots, "shingle").where("doc_id != pivot.doc_id")
        near = regions.where(_can_link(percent, F.col("size"), F.col("place"), F.col("pivot.size"),
                                       F.col("pivot.place")))
        near = near.select(F.greatest("doc_id", "pivot.doc_id").alias("a"), F.least("doc_id", "pivot.doc_id").alias("b"))
        pairs = near.union(pairs).distinct() if k == 0 else near.distinct()
        # A table in between, as the Python step that follows would run beside this one and take as much memory again.
        found = scratch.keep(_with_both(pairs, sets).mapInArrow(_linked_pairs(percent), "a long, b long"), f"found-{k}")
        links = connected_components(found.unionByName(links), scratch, f"round-{k}")
        links = links.select(F.col("id").alias("a"), F.col("component").alias("b"))
        regions = regions.select("shingle", "doc_id", "size", "place")
        regions = scratch.keep(in_few_parts(_unfinished(_with_partners(regions, percent), links), entries), f"regions-{k}")

    cells = regions.groupBy("shingle").agg(F.ceil(F.sum("size") / CELL_SHINGLES).alias("parts"))
    cells = (regions.join(cells, "shingle")
             .withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .join(sets, "doc_id"))
    found = scratch.keep(cells.groupBy("shingle", "low", "high").applyInPandas(
        lambda cell: join_cell(cell, percent), "a long, b long"), "found")
    components = connected_components(found.unionByName(links).unionByName(same), scratch, "all")
    return (profiles.join(own, "doc_id", "left").join(components.withColumnRenamed("id", "own"), "own", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "own", "doc_id").alias("component_id")))


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add x and y to pairs (a, b): what `values` (doc_id and one more column) has for each."""
    name = next(c for c in values.columns if c != "doc_id")
    return (pairs.join(values.select(F.col("doc_id").alias("a"), F.col(name).alias("x")), "a")
            .join(values.select(F.col("doc_id").alias("b"), F.col(name).alias("y")), "b"))


def _with_partners(regions: DataFrame, percent: int) -> DataFrame:
    """Drop points that can't link with any other of their region, as far as its extremes tell.

    At its place, a point can link with sets of up to `most` shingles. In a region of two that decides; in a
    larger one, a point must allow for the smallest set, and some point for its own.
    """
    rest = F.col("size") - F.col("place")
    regions = regions.withColumn("most", F.floor((100 + percent) * rest / percent) - F.col("size"))
    ends = regions.groupBy("shingle").agg(
        F.count("*").alias("points"), F.min("size").alias("least"), F.max("most").alias("mildest"),
        ((100 + percent) * F.min(rest) >= percent * F.sum("size")).alias("both"))
    fits = F.when(F.col("points") == 2, F.col("both")).otherwise(
        (F.col("least") <= F.col("most")) & (F.col("size") <= F.col("mildest")))
    left = regions.join(ends, "shingle").where((F.col("points") > 1) & fits)
    several = left.groupBy("shingle").count().where("count > 1").select("shingle")
    return left.select("shingle", "doc_id", "size", "place").join(several, "shingle")


def _unfinished(regions: DataFrame, links: DataFrame) -> DataFrame:
    """The regions whose points still belong to several components, with those."""
    regions = (regions.drop("component").join(links.select(F.col("a").alias("doc_id"), "b"), "doc_id", "left")
               .select("shingle", "doc_id", "size", "place", F.coalesce("b", "doc_id").alias("component")))
    several = (regions.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
               .where("x != y").select("shingle"))
    return regions.join(several, "shingle")
