"""Snapshots on shared storage: publish, bulk-load, export, rebase.

Parquet files are never updated in place. Every write goes to a new folder, tables are
written first and a row-count manifest last, so a reader that finds no manifest knows
the snapshot is incomplete. A path that is being read is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.model import LOAD_ORDER, PRIMARY_KEYS, SCHEMAS, Tables
from turnstile.sources.tables import read_table, table_path

MANIFEST = "_manifest.parquet"
PARTS = "_parts.parquet"
VERSIONS = "versions"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop's FileSystem of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table is there as a whole: a folder that a failed write left has no success marker."""
    if not path_exists(spark, path):
        return False
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isFile() or path_exists(spark, os.path.join(path, "_SUCCESS"))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the versions begun under a published folder, finished or not."""
    path = os.path.join(folder, VERSIONS)
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getName()) for f in fs.listStatus(p))


def published_folder(spark: SparkSession, folder: str) -> str:
    """Where the tables published last lie: in the newest version with a whole manifest, or in the folder itself."""
    for k in reversed(_versions(spark, folder)):
        version = os.path.join(folder, VERSIONS, str(k))
        if _is_complete(spark, os.path.join(version, MANIFEST)):
            return version
    return folder


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def write_manifest(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Count what was written (read back from storage) and record it last."""
    parts = [spark.read.parquet(table_path(folder, n)).groupBy().count()
             .select(F.lit(n).alias("table_name"), F.col("count").alias("row_count")) for n in names]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, MANIFEST))
    return spark.read.parquet(os.path.join(folder, MANIFEST))


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                 added: dict[str, DataFrame] | None = None, source: str = "") -> DataFrame:
    """Write several tables as one snapshot: all tables, then the manifest.

    Of the tables in `added` only these new rows are written. A list of parts names where the other rows lie: the table in
    `source`, or its own parts if it was made this way. They must stay where they are. The manifest counts the new rows.
    """
    added = added or {}
    for name, df in (tables | added).items():
        write_table(df, folder, name)
    if added:
        known = _parts(spark, source)
        parts = [(name, k, p) for name in added for k, p in enumerate(
            [*known.get(name, [table_path(source, name)]), table_path(folder, name)])]
        spark.createDataFrame(parts, "table_name string, place int, path string").coalesce(1).write.parquet(
            os.path.join(folder, PARTS))
    return write_manifest(spark, folder, [*tables, *added])


def append_rows(spark: SparkSession, source: str, name: str, rows: DataFrame, folder: str) -> None:
    """A new snapshot in `folder` of a table of `source` with more rows, of which only the new ones are written."""
    write_tables(spark, {}, folder, {name: rows}, source)


def _parts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Where the parts of a snapshot's tables lie, for those that were appended to."""
    path, out = os.path.join(folder, PARTS), {}
    if path_exists(spark, path):
        for r in sorted(spark.read.parquet(path).collect()):
            out.setdefault(r["table_name"], []).append(r["path"])
    return out


def read_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Read a written snapshot with all parts of its tables; refuse one whose manifest is missing."""
    folder = published_folder(spark, folder)
    if not path_exists(spark, os.path.join(folder, MANIFEST)):
        raise FileNotFoundError(f"no manifest in {folder}: the snapshot is incomplete")
    return Tables.read(spark, folder).replace(**{
        name: spark.read.schema(SCHEMAS[name]).parquet(*parts) for name, parts in _parts(spark, folder).items()})


def snapshot_export(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Export all eight tables unchanged to a new folder, then the row-count manifest."""
    if path_exists(spark, folder):
        raise FileExistsError(f"{folder} already exists; exports go to a new folder")
    return write_tables(spark, dict(t.items()), folder)


def publish_dataset(spark: SparkSession, t: Tables, target: str, reset: bool = False) -> DataFrame:
    """Create the stored dataset in `target` when absent; `reset` replaces every table.

    Without reset an existing table is left exactly as it is, and a half-written one is refused. A reset writes a new version
    under `target`, which counts from the moment its manifest is whole; until then, and after a run that stopped
    half-way, `read_snapshot` gives the tables from before. Old versions stay. The three report views are registered over
    the published tables, and the manifest is written after all tables.
    """
    from turnstile.operators import payments, subscriptions

    if reset:
        folder = os.path.join(target, VERSIONS, str(max(_versions(spark, target), default=0) + 1))
    else:
        folder = published_folder(spark, target)
    written = {}
    for name, df in t.items():
        path = table_path(folder, name)
        exists = path_exists(spark, path)
        if exists and not _is_complete(spark, path):
            raise FileExistsError(f"{path} was left by an interrupted write; publish to a new folder, or reset")
        if not exists:
            write_table(df, folder, name)
        written[name] = not exists
    published = Tables.read(spark, folder)
    counts = []
    for name in SCHEMAS:
        counts.append(published.get(name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.lit(written[name]).alias("written"),
            F.col("count").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    manifest_path = os.path.join(folder, MANIFEST)
    if any(written.values()) or not _is_complete(spark, manifest_path):
        out.coalesce(1).write.mode("overwrite").parquet(manifest_path)
        out = spark.read.parquet(manifest_path)
    subscriptions.active_members(published).createOrReplaceTempView("active_members")
    subscriptions.inactive_members(published).createOrReplaceTempView("inactive_members")
    payments.payment_history(published).createOrReplaceTempView("payment_history")
    return out


def load_if_empty(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Append all eight tables to `target`, parents before children, only when the target's
    plan table is missing or empty. A second run loads nothing."""
    target = published_folder(spark, target)
    given = {name: df.groupBy().count() for name, df in t.items()}
    plan_path = table_path(target, "membership_plan")
    empty = not path_exists(spark, plan_path) or read_table(spark, target, "membership_plan").isEmpty()
    loaded = {}
    for name in LOAD_ORDER:
        if empty:
            t.get(name).write.mode("append").parquet(table_path(target, name))
            loaded[name] = True
        else:
            loaded[name] = False
    parts = []
    for name in LOAD_ORDER:
        path = table_path(target, name)
        after = (read_table(spark, target, name).groupBy().count() if path_exists(spark, path)
                 else spark.range(1).select(F.lit(0).cast("long").alias("count")))
        # The target may have held rows before, so what was loaded is counted in the input.
        new = given[name] if loaded[name] else spark.range(1).select(F.lit(0).cast("long").alias("count"))
        parts.append(after.select(F.lit(name).alias("table_name"), F.lit(new.first()[0]).alias("rows_loaded"),
                                  F.col("count").alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TEMPORAL_COLUMNS = {
    "gym_member": ("birth_date",),
    "trainer": ("birth_date",),
    "subscription": ("start_date", "end_date"),
    "payment": ("paid_on",),
    "class_session": ("starts_at",),
    "booking": ("booked_at",),
}


def rebase_tables(t: Tables, days: int) -> Tables:
    """Every temporal column moved by `days` days; time of day is kept."""
    changes = {}
    for name, cols in TEMPORAL_COLUMNS.items():
        df = t.get(name)
        changes[name] = df.withColumns({
            c: F.date_add(c, days) if isinstance(SCHEMAS[name][c].dataType, T.DateType)
            else F.timestamp_add("DAY", F.lit(days), F.col(c)) for c in cols})
    return t.replace(**changes)


def rebase_changes(t: Tables, old_anchor: dt.date = dt.date(2025, 11, 15),
                   new_anchor: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """One row per non-NULL temporal value with its old and new value (dates at midnight)."""
    days = (new_anchor - old_anchor).days
    parts = []
    for name, cols in TEMPORAL_COLUMNS.items():
        for c in cols:
            old = F.col(c).cast("timestamp_ntz")
            parts.append(t.get(name).where(F.col(c).isNotNull()).select(
                F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"),
                F.lit(c).alias("column_name"), old.alias("old_value"),
                F.timestamp_add("DAY", F.lit(days), old).alias("new_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating what the storage jobs report for the tables they are given.
def _per_table_sql(template: str, names) -> str:
    return "\nUNION ALL ".join(template.format(name=n) for n in names)


SNAPSHOT_EXPORT_SQL = _per_table_sql("SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}", SCHEMAS)
LOAD_TABLES_SQL = _per_table_sql(
    "SELECT '{name}' AS table_name, count(*) AS row_count, true AS columns_ok FROM {name}", SCHEMAS)
PUBLISH_DATASET_SQL = _per_table_sql(
    "SELECT '{name}' AS table_name, true AS written, count(*) AS row_count FROM {name}", SCHEMAS)
LOAD_IF_EMPTY_SQL = _per_table_sql(
    "SELECT '{name}' AS table_name, count(*) AS rows_loaded, count(*) AS rows_after FROM {name}", LOAD_ORDER)
LOAD_INTAKE_BATCHES_SQL = _per_table_sql(
    "SELECT '{name}' AS batch_name, (SELECT count(*) FROM {name}) AS rows_read, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE seq IS NOT NULL)) AS rows_kept, "
    "(SELECT count(*) FROM (SELECT seq FROM (SELECT DISTINCT * FROM {name} WHERE seq IS NOT NULL) "
    "GROUP BY seq HAVING count(*) > 1)) AS seq_conflicts, "
    "(SELECT count(*) FROM {name} WHERE seq IS NULL) AS null_seq",
    ("member_form", "subscription_request", "payment_intake", "booking_request"))
REBASE_DATES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, {PRIMARY_KEYS[name]} AS row_id, '{c}' AS column_name, "
    f"CAST({c} AS TIMESTAMP) AS old_value, CAST({c} AS TIMESTAMP) + INTERVAL 47 DAY AS new_value "
    f"FROM {name} WHERE {c} IS NOT NULL"
    for name, cols in TEMPORAL_COLUMNS.items() for c in cols)
