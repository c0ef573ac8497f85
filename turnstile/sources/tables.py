"""Readers with declared schemas: no type inference, ever."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.model import INTAKE_SCHEMAS, LOG_SCHEMAS, PRIMARY_KEYS, REQUIRED, SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a table: `<folder>/<name>.parquet` (a file or a folder of parts)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table, intake batch or log with its declared schema."""
    schema = (SCHEMAS | INTAKE_SCHEMAS | LOG_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_intake(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an intake batch and drop exact redelivered copies and rows without seq."""
    return read_table(spark, folder, name).where(F.col("seq").isNotNull()).dropDuplicates()


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies share every column, so any copy will do."""
    return df.where(F.col("seq").isNotNull()).dropDuplicates(["seq"])


def _file_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:  # a missing path, an unreadable footer, or parts with different types
        if any(x in str(exc) for x in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER", "MERGE_SCHEMA")):
            return None
        raise


def schema_matches(actual: T.StructType | None, declared: T.StructType) -> bool:
    """Every declared column is present with its declared type (extra columns are allowed)."""
    if actual is None:
        return False
    found = {f.name: f.dataType for f in actual.fields}
    return all(found.get(f.name) == f.dataType for f in declared.fields)


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per stored table, how many rows were read and whether the columns match.

    The footers of all parts are compared with the declared schema before anything is read, so a
    missing or mistyped column is flagged instead of turning silently into NULLs. A part that lacks a
    required column is found by its having rows but no value there.
    """
    rows = []
    for name, declared in SCHEMAS.items():
        path = table_path(folder, name)
        ok = schema_matches(_file_schema(spark, path), declared)
        if ok:
            needed = (PRIMARY_KEYS[name], *REQUIRED[name])
            parts = read_table(spark, folder, name).groupBy("_metadata.file_path").agg(
                F.count("*").alias("n"), F.least(*[F.count(c) for c in needed]).alias("filled"))
            counted = parts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("count"),
                                F.coalesce(F.bool_and(F.col("filled") > 0), F.lit(True)).alias("ok"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("long").alias("count"), F.lit(False).alias("ok"))
        rows.append(counted.select(F.lit(name).alias("table_name"),
                                   F.when(F.col("ok"), F.col("count")).otherwise(0).cast("long").alias("row_count"),
                                   F.col("ok").alias("columns_ok")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def load_intake_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per intake batch: rows read, rows kept after dropping exact copies and NULL seqs,
    seqs that carry two different rows, and rows quarantined for a NULL seq."""
    parts = []
    for name in INTAKE_SCHEMAS:
        raw = read_table(spark, folder, name)
        # Exact copies collapse in the first aggregate; the second counts variants per seq.
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_seq = per_row.groupBy("seq").agg(F.count(F.lit(1)).alias("variants"),
                                             F.sum("copies").alias("rows"))
        has_seq = F.col("seq").isNotNull()
        parts.append(per_seq.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce(F.sum(F.when(has_seq, F.col("variants"))), F.lit(0)).cast("long").alias("rows_kept"),
            F.count_if(has_seq & (F.col("variants") > 1)).cast("long").alias("seq_conflicts"),
            F.coalesce(F.sum(F.when(~has_seq, F.col("rows"))), F.lit(0)).cast("long").alias("null_seq"),
        ).select(F.lit(name).alias("batch_name"), "rows_read", "rows_kept", "seq_conflicts", "null_seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
