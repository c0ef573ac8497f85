"""Helpers for tables of vectors: which ones count, and dealing out pairs of blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return np.asarray(flat, np.float64).reshape(len(column), -1)


def blocks(rows: DataFrame, key: str, size: int) -> tuple[Column, int]:
    """A block number for each row by a hash of its key, for about `size` rows in each, and how many there are."""
    count = max(1, -(-rows.count() // size))
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int"), count
