"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.sources.scratch import Scratch


ROWS = 1 << 20  # of a narrow table in each of its files


def in_few_parts(table: DataFrame, rows: int) -> DataFrame:
    """A table of at most `rows` narrow rows in as many parts as these need, however many a shuffle made.

    So a small table is written in few files, each of which costs the storage several requests.
    """
    return table.coalesce(rows // ROWS + 1)


def local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one partition's links (a, b) by one link from each node to its smallest relative."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()),
                                      "b": pa.array([root(x) for x in nodes], pa.int64())})


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _to_smallest_parent(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has a single link, to a node that has none of its own."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    moving = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("below"))
    return moving.where("up > 1 or up = 1 and below = 0").isEmpty()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Per node of `links` (a, b: long) that isn't the smallest of its component: id, component.

    component is the smallest node that can be reached. Links are first reduced to a forest
    within each partition. Then every node hooks to its smallest neighbour and to its smallest
    parent in turns until nothing changes, which takes about as many rounds as the logarithm of
    the longest chain. Each round is a table in the shared folder, so a lost executor costs no
    more than its own tasks. Nodes with very many links are summed up before any shuffle.
    """
    links = links.select("a", "b").mapInArrow(local_forest, "a long, b long")
    links, k = scratch.keep(links, f"{name}-0"), 0
    nodes = 2 * links.count()  # each has one link at the end, and seldom more on the way
    while not _settled(links):
        k += 1
        links = _to_smallest_parent(_to_smallest_neighbour(links).distinct()).distinct()
        links = scratch.keep(in_few_parts(links, nodes), f"{name}-{k}")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
