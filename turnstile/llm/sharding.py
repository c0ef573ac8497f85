"""Placing documents in shards through a lookup table that changes little when shards do."""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # a prime, so that every step through the table visits all slots


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot.

    A shard's name gives its preference order: a start and a step through the table. The shards take
    turns, each claiming the first free slot in its order, so they get equally many, give or take one.
    A shard that joins or leaves moves few slots other than its own.
    """
    if not shards or len(set(shards)) != len(shards) or size < len(shards):
        raise ValueError("shards must be distinct, at least one, and no more than there are slots")
    table: list[str | None] = [None] * size
    turns = [(name, xxhash.xxh64_intdigest(name, 1) % (size - 1) + 1) for name in sorted(shards)]
    at = [xxhash.xxh64_intdigest(name) % size for name, _ in turns]
    free = size
    while free:
        for k, (name, step) in enumerate(turns[:free]):
            while table[at[k]] is not None:
                at[k] = (at[k] + step) % size
            table[at[k]] = name
        free -= min(free, len(turns))
    return table


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id") -> DataFrame:
    """Add slot (int) and shard (string) to `docs`: equal keys go together, whatever the other rows are.

    Rows without a key share one slot. The table goes to every executor; its size is fixed.
    """
    table = docs.sparkSession.createDataFrame(list(enumerate(lookup_table(shards))), "_slot int, _shard string")
    slots = docs.withColumn("_key", F.expr(f"cast(pmod(xxhash64(`{key}`), {TABLE_SIZE}) as int)"))
    return slots.join(F.broadcast(table), F.col("_key") == F.col("_slot")).select(
        *[slots[c] for c in docs.columns if c not in ("slot", "shard")], F.col("_slot").alias("slot"),
        F.col("_shard").alias("shard"))
