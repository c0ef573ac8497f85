"""Exact, partition-independent running counts and dense ids.

A global row_number() would pull every row through a single task, and
monotonically_increasing_id() depends on how the data happens to be split. Instead the
order column is cut into buckets of a fixed width: rows are counted per bucket, running
totals of those counts give each bucket's offset, and a window inside each bucket finishes
the count. The totals run in two levels, over groups of buckets and over the buckets of each
group, so no task holds more than one bucket or one group's totals, whatever the range of the
order column and however skewed the grouping key is. A key with no more rows than one bucket
can hold needs no totals: its rows are a single bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16  # a bucket spans 65,536 order values
GROUP_BITS = 32  # and a group 65,536 buckets


def running_sums(df: DataFrame, keys: Sequence[str], order_col: str, flags: dict[str, Column],
                 bucket_bits: int = BUCKET_BITS, group_bits: int = GROUP_BITS) -> DataFrame:
    """For each name in `flags`, add a column counting earlier rows of the same key group, in
    `order_col` order, whose flag is true; a flag that is a whole number is summed up. It replaces a column of that
    name. Order values are whole numbers, unique within a group."""
    keys = list(keys)
    tmp = {name: "_f_" + name for name in flags}
    tagged = df.withColumns(
        {tmp[n]: F.coalesce(c.cast("long"), F.lit(0)) for n, c in flags.items()})
    place = F.col(order_col).cast("long")
    split = F.lit(True)
    if keys:
        # At most one key for every bucket's worth of rows, so this side stays small.
        large = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_large")).where(F.col("_large") > (1 << bucket_bits)))
        tagged = _join_null_safe(tagged, F.broadcast(large), keys, "left")
        split = F.col("_large").isNotNull()
    tagged = tagged.withColumns({"_group": F.when(split, F.shiftright(place, group_bits)),
                                 "_bucket": F.when(split, F.shiftright(place, bucket_bits))}).drop("_large")
    per_bucket = (tagged.where(F.col("_bucket").isNotNull()).groupBy(*keys, "_group", "_bucket")
                  .agg(*[F.sum(c).alias(c) for c in tmp.values()]))
    per_group = per_bucket.groupBy(*keys, "_group").agg(*[F.sum(c).alias(c) for c in tmp.values()])
    groups = per_group.select(*keys, "_group", *_earlier(tmp, "_g_", Window.partitionBy(*keys).orderBy("_group")))
    buckets = per_bucket.select(*keys, "_group", "_bucket", *_earlier(
        tmp, "_b_", Window.partitionBy(*keys, "_group").orderBy("_bucket")))
    # Each bucket's offset goes ahead of its rows as one more row, so the rows are dealt out only once.
    offsets = _join_null_safe(buckets, groups, [*keys, "_group"]).select(
        *keys, "_bucket", *[(F.col("_g_" + n) + F.col("_b_" + n)).alias(c) for n, c in tmp.items()],
        F.lit(0).alias("_is_row"))
    rows = tagged.drop("_group").withColumn("_is_row", F.lit(1)).unionByName(offsets, allowMissingColumns=True)
    inside = _earlier(tmp, "", Window.partitionBy(*keys, "_bucket").orderBy("_is_row", order_col))
    return (rows.select(*[c for c in df.columns if c not in flags], "_is_row", *inside)
            .where(F.col("_is_row") == 1).drop("_is_row"))


def _earlier(tmp: dict[str, str], prefix: str, window) -> list[Column]:
    """The sums over the rows before the current one."""
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(prefix + n) for n, c in tmp.items()]


def running_count(df: DataFrame, keys: Sequence[str], order_col: str, flag: Column | None = None,
                  out: str = "earlier", **bits: int) -> DataFrame:
    """Add `out`: how many rows of the same key group come before this one in `order_col`
    order and satisfy `flag` (all rows when flag is None)."""
    return running_sums(df, keys, order_col, {out: F.lit(True) if flag is None else flag}, **bits)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where NULL keys match each other (a NULL group is still a group)."""
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed["_r_" + k]) for k in keys]
    return left.join(renamed, cond, how).drop(*["_r_" + k for k in keys])


def dense_ids(df: DataFrame, order_col: str, base: int, out: str = "new_id", **bits: int) -> DataFrame:
    """Add `out` = base + rank of `order_col` (1, 2, 3...) over the whole DataFrame.

    Ids are dense, unique and increasing in `order_col`, whatever the partitioning.
    """
    return running_count(df, [], order_col, out=out, **bits).withColumn(
        out, F.col(out) + F.lit(base + 1).cast("long"))


def high_water_mark(df: DataFrame, id_col: str) -> int:
    """Greatest id used so far (0 for an empty table): one scalar brought to the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
