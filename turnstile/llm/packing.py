"""Best-fit packing of token sequences into fixed-length training sequences.

Packing is planned over the histogram of lengths: there are at most as many different lengths
as a sequence has places, however many documents there are. The plan says, for each length,
which ranks among the pieces of this length go where; pieces take their slots by joining on
length and rank.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.shingles import in_slices
from turnstile.llm.tokens import encoder
from turnstile.sources.scratch import Scratch

PLAN = "length int, first_rank long, last_rank long, first_sequence long, per_sequence int, first_offset int"
RANK = "rank_in_part long, part int"

Batches = Iterator[pa.RecordBatch]


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows of length, first and last rank, first sequence, pieces per sequence, offset.

    Sequences with equal room are kept as ranges. All pieces of a length are placed together,
    longest first, each time into the range with the least room that still fits. A range then
    takes as many pieces per sequence as it has room for, as best fit would one by one. Each
    visit at least halves the room, so the plan has no more than some 10 rows for each range.
    """
    plan, sequences = [], 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []  # the rooms that some range has, ascending

    def free(room: int, start: int, count: int) -> None:
        if room and count:
            if not rooms[room]:
                bisect.insort(sizes, room)
            rooms[room].append((start, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                room = sizes[at]
                start, count = rooms[room].pop()
                if not rooms[room]:
                    sizes.pop(at)
            else:
                room, start = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            each = room // length
            full = min(count, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, start, each, capacity - room))
                free(room - each * length, start, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:  # the last pieces of this length share one sequence
                plan.append((length, rank, rank + left - 1, start + full, left, capacity - room))
                free(room - left * length, start + full, 1)
                full, left = full + 1, 0
            free(room, start + full, count - full)
    return plan


PIECE = "doc_id long, piece int, start long, length long, ids binary"


def _cut(tokenizer: str, capacity: int, end_id: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        encode = encoder(tokenizer).encode
        for some in in_slices(batches, 200):
            rows = []
            for doc_id, found in zip(some.column("doc_id").to_pylist(), encode(some.column("text")), strict=True):
                ids = np.append(found.astype("<u4"), np.uint32(end_id))
                rows += [(doc_id, k, start, len(part := ids[start:start + capacity]), part.tobytes())
                         for k, start in enumerate(range(0, len(ids), capacity))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each text's token ids, with end_id after them, into pieces of at most `capacity`.

    From `docs` (doc_id: integer, text: string) to a row per piece: doc_id, piece (from 0),
    start (ids of the document before it), length, ids (binary, little-endian, four bytes each).
    A null or empty text is the end id alone. `tokenizer` is a file of the tokenizers library that
    every executor can read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer, capacity, end_id), PIECE)


def _ranked(batches: Batches) -> Batches:
    """Number each length's pieces within the partition, whose number is added too."""
    from pyspark import TaskContext

    part, seen = TaskContext.get().partitionId(), defaultdict(int)
    for batch in batches:
        ranks = []
        for length in batch.column("length").to_pylist():
            ranks.append(seen[length])
            seen[length] += 1
        yield batch.append_column("rank_in_part", pa.array(ranks, pa.int64())).append_column(
            "part", pa.array([part] * len(ranks), pa.int32()))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of `pieces` a place: adds sequence_id and offset (long) to its columns.

    `pieces` has a column `length` from 1 to `capacity`; its other columns are carried along,
    whatever their names. Rows that share a sequence_id fill it from offset 0 without
    gaps and never beyond `capacity`. Rows that repeat are packed as often as they occur. An
    empty table gives an empty one.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # One column holds all others, so their names can't clash. A table in between, as two Python steps in a row take twice
    # the memory.
    pieces = Scratch(pieces.sparkSession, "packing").keep(
        pieces.select(F.col("length").cast("long"), F.struct(*columns).alias("row")), "pieces")
    schema = f"length long, row {pieces.schema['row'].dataType.simpleString()}, {RANK}"
    return _place(pieces.mapInArrow(_ranked, schema), capacity)


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, ids: Column | None = None) -> DataFrame:
    """The pieces of token_pieces with their places as pack gives them, made in one pass over the texts.

    `ids` says what to keep of a piece's ids, such as a checksum; all of them unless given.
    """
    cut = _cut(tokenizer, capacity, end_id)
    ranked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _ranked(cut(batches)), f"{PIECE}, {RANK}")
    row = F.struct("doc_id", "piece", "start", "length", F.col("ids") if ids is None else ids)
    return _place(ranked.select("length", row.alias("row"), "rank_in_part", "part"), capacity)


def _place(ranked: DataFrame, capacity: int) -> DataFrame:
    """Plan all places by the number of pieces of each length, and join the pieces to theirs."""
    spark = ranked.sparkSession
    scratch = Scratch(spark, "packing")
    ranked = scratch.keep(ranked, "ranked")
    counts = scratch.keep(ranked.groupBy("length", "part").agg(F.count("*").alias("n")), "counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = F.broadcast(spark.createDataFrame(plan_slots(histogram, capacity), PLAN))  # its size follows `capacity` only
    before = counts.selectExpr("length", "part", "sum(n) over (partition by length order by part) - n as before")
    rank = F.col("rank_in_part") + F.col("before")
    return (ranked.join(before, ["length", "part"]).withColumn("rank", rank)
            .join(plan.withColumnRenamed("length", "planned"), F.expr(
                "length = planned and rank between first_rank and last_rank"))
            .withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence"))
            .withColumn("offset", F.expr("first_offset + (rank - first_rank) % per_sequence * length"))
            .select("row.*", "sequence_id", "offset"))
