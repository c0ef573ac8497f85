"""Exact search for the vectors with the highest inner product, over whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.vectors import blocks, is_complete, matrix

CANDIDATES = 8192
QUERIES = 2048


def best_scores(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the places and scores of its k best candidates, best first, ties by place.

    Term at a time: a component of the query adds its weight times the component's postings (the candidates
    where it isn't zero) to an array with a score for each candidate. own is the place to leave out, or -1.
    """
    longest = [np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (queries, candidates)]
    bound = longest[0] * longest[1]  # no score or partial score exceeds this
    kind = np.int16 if bound < 2**15 else np.int32 if bound < 2**31 else np.int64
    postings = []
    for column in candidates.T.astype(kind):
        places = np.flatnonzero(column)
        # A posting list that holds most candidates is quicker to add as a whole.
        postings.append((slice(None), np.ascontiguousarray(column)) if 2 * len(places) > len(column)
                        else (places, column[places]))
    count, out = len(candidates), []
    order = np.arange(count, 0, -1)
    for query, skip in zip(queries.astype(kind), own, strict=True):
        scores = np.zeros(count, kind)
        for term in np.flatnonzero(query):
            places, weights = postings[term]
            scores[places] += query[term] * weights
        if bound * (count + 1) < 2**62:
            keys = scores.astype(np.int64) * (count + 1) + order
        else:  # places in the order of score and place, counted from the end
            keys = np.empty(count, np.int64)
            keys[np.lexsort((order, scores))] = np.arange(count)
        if skip >= 0:
            keys[skip] = -np.iinfo(np.int64).max
        wanted = min(k, count - int(skip >= 0))
        best = np.argpartition(-keys, wanted - 1)[:wanted] if wanted else np.zeros(0, np.int64)
        best = best[np.argsort(-keys[best])]
        out.append((best, scores[best].astype(np.int64)))
    return out


def _search(k: int):
    def search(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec_id")
        asks = np.asarray(cell["asks"])
        ids, vectors = np.asarray(cell["vec_id"]), matrix(cell["embedding"]).astype(np.int64)
        queries, candidates = np.flatnonzero(asks), np.flatnonzero(~asks)
        names = ids[candidates]
        own = np.searchsorted(names, ids[queries])
        own = np.where((own < len(names)) & (names[np.minimum(own, len(names) - 1)] == ids[queries]), own, -1) \
            if len(names) else np.full(len(queries), -1)
        found = best_scores(vectors[queries], vectors[candidates], own, k)
        return pa.table({
            "query_id": np.repeat(ids[queries], [len(x) for x, _ in found]),
            "vec_id": names[np.concatenate([x for x, _ in found]).astype(np.int64)] if found else ids[:0],
            "score": np.concatenate([s for _, s in found]) if found else np.zeros(0, np.int64)})
    return search


def _every(count: int) -> Column:
    """A row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k best matches of each query: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id (distinct integers) and embedding (whole numbers, whose inner products fit 64 bits).
    Rows for which `is_query` holds ask, and every row but the query's own can match. A higher inner product
    is better, then a smaller vec_id; with fewer rows there are fewer matches. Null or incomplete vectors take
    no part, and vectors only meet others of their length. Blocks of queries meet blocks of all rows.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("asks")).where(
        is_complete(F.col("embedding")) & F.col("vec_id").isNotNull())
    queries = usable.where("asks")
    query_block, query_blocks = blocks(queries, "vec_id", QUERIES)
    row_block, row_blocks = blocks(usable, "vec_id", CANDIDATES)
    cells = (queries.withColumn("low", query_block).withColumn("high", _every(row_blocks)).unionByName(
        usable.withColumn("asks", F.lit(False)).withColumn("high", row_block).withColumn("low", _every(query_blocks))))
    found = cells.withColumn("length", F.size("embedding")).groupBy("length", "low", "high").applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
