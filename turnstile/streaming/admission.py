"""Booking admission over the request stream, exactly once across restarts.

Each micro-batch is admitted against the booking state left by the batches before it:
stored bookings plus every booking accepted so far. Outcomes and accepted bookings are
written under a folder named by the batch id, replacing what a failed attempt of that
same batch may have left, so replaying a batch changes nothing. Spark's checkpoint
records which batches are committed, so a restart resumes after the last one.

A redelivered request (a seq that already has an outcome) gets no second outcome. As the
stream arrives in seq order, the result equals first-come admission over the whole table.
Each batch reads only what it needs: earlier outcomes from its first seq on, bookings of
the classes it asks for, and the id high-water mark left by the batch before it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.model import AS_OF, Tables
from turnstile.operators.admission import admit_bookings, new_bookings
from turnstile.sources.scratch import Scratch
from turnstile.sources.storage import path_exists
from turnstile.streaming.requests import state_settings

OUTCOMES = "outcomes"
ACCEPTED = "accepted"
HIGH_WATER = "high_water"


class StreamAdmission:
    """foreachBatch handler keeping outcomes and accepted bookings under `state_dir`."""

    def __init__(self, spark: SparkSession, t: Tables, state_dir: str, as_of: dt.datetime = AS_OF):
        self.spark = spark
        self.t = t
        self.state_dir = state_dir
        self.as_of = as_of
        self.stored_high = t.booking.agg(F.max("booking_id")).first()[0] or 0

    def _earlier(self, kind: str, batch_id: int) -> DataFrame | None:
        path = os.path.join(self.state_dir, kind)
        if not path_exists(self.spark, path):
            return None
        df = self.spark.read.parquet(path)
        return df.where(F.col("batch_id") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Read back, the batch belongs to the caller's session, which fits the number of tasks to the rows; a stream's own
        # session has a fixed number of them.
        scratch = Scratch(self.spark, "stream_admission")
        rows = scratch.keep(batch.select("seq", "member_id", "class_id"), "batch").dropDuplicates(["seq"])
        first_seq = rows.agg(F.min("seq")).first()[0]
        if first_seq is None:
            scratch.drop()
            return
        prior = self._earlier(OUTCOMES, batch_id)
        accepted = self._earlier(ACCEPTED, batch_id)
        if prior is not None:
            # Only outcomes at or after the batch's first seq can match its rows; on seq-ordered
            # storage this prunes all older files.
            rows = rows.join(prior.where(F.col("seq") >= first_seq).select("seq"), "seq", "left_anti")
        bookings = self.t.booking
        if accepted is not None:
            bookings = bookings.unionByName(accepted.drop("batch_id"))
        # Seat counts and stored pairs matter only for the classes this batch asks for.
        asked = rows.select("class_id").distinct()
        bookings = bookings.join(asked, "class_id", "left_semi")
        base, last_seq = self._high_water(batch_id)
        low, high = rows.agg(F.min("seq"), F.max("seq")).first()
        if low is not None and low < last_seq:
            raise ValueError(f"request {low} came after request {last_seq} was decided; requests must arrive by seq")
        outcomes = admit_bookings(self.t.replace(booking=bookings), rows, self.as_of, base_id=base, scratch=scratch)
        out_path = os.path.join(self.state_dir, OUTCOMES, f"batch_id={batch_id}")
        outcomes.write.mode("overwrite").parquet(out_path)
        written = self.spark.read.parquet(out_path)
        new_bookings(written, self.as_of).write.mode("overwrite").parquet(
            os.path.join(self.state_dir, ACCEPTED, f"batch_id={batch_id}"))
        # The greatest id and seq handled so far, so the next batch need not scan every booking.
        top = written.agg(F.max("booking_id")).first()[0]
        self.spark.createDataFrame([(max(base, top or 0), max(last_seq, high or last_seq))], "booking_id long, seq long").write.mode("overwrite").parquet(
            os.path.join(self.state_dir, HIGH_WATER, f"batch_id={batch_id}"))
        scratch.drop()

    def _high_water(self, batch_id: int) -> tuple[int, int]:
        """The greatest booking_id and the greatest seq of earlier batches."""
        earlier = self._earlier(HIGH_WATER, batch_id)
        last = earlier and earlier.orderBy(F.desc("batch_id")).select("booking_id", "seq").first()
        return (max(self.stored_high, last[0]), last[1]) if last else (self.stored_high, -(2**63))


def run_admission_stream(spark: SparkSession, t: Tables, stream: DataFrame, state_dir: str,
                         checkpoint: str, as_of: dt.datetime = AS_OF) -> None:
    """Admit everything available on the stream, then stop (resumable from `checkpoint`)."""
    handler = StreamAdmission(spark, t, state_dir, as_of)
    with state_settings(spark):
        query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def admission_results(spark: SparkSession, state_dir: str) -> DataFrame:
    """All outcomes written so far, one row per seq."""
    return spark.read.parquet(os.path.join(state_dir, OUTCOMES)).drop("batch_id")


def booking_table(spark: SparkSession, t: Tables, state_dir: str) -> DataFrame:
    """Stored bookings plus every booking the stream has accepted."""
    path = os.path.join(state_dir, ACCEPTED)
    if not path_exists(spark, path):
        return t.booking
    return t.booking.unionByName(spark.read.parquet(path).drop("batch_id"))
