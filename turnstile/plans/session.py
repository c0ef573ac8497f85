"""Session settings the jobs are tuned for."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from turnstile.sources.scratch import shared_dir

# Settings that matter at any scale: adaptive execution re-plans joins and shuffle
# sizes from runtime statistics (a join side under the broadcast threshold is broadcast
# only after its size is measured), coalesces small shuffle partitions, and splits
# skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of validated batches are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "turnstile",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of a job."""
    path = os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)
    return path
