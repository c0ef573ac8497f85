"""Intermediate tables on the shared folder, used to cut long lineages.

Iterative jobs write each step's state as a table and read it back, which gives the
next step a plain file scan as its plan (no growing lineage, statistics or constraints)
and lets a lost executor's work be re-read instead of recomputed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, checkpoints and stream state.

    It is the cluster's `spark.checkpoint.dir`. Only a local session without one gets a
    fresh folder of its own, so tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="turnstile-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


class Scratch:
    """A folder of intermediate tables that belongs to one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = os.path.join(shared_dir(spark), "scratch", job, uuid.uuid4().hex)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.root, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def drop(self) -> None:
        """Remove this run's own folder (never anything it did not create)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
