"""Changes to what is already stored: bookings cancelled on request, and edited classes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.model import CANCELLED, CONFIRMED, SCHEMAS, Tables
from turnstile.operators.cleaning import reasons

NOTICE = dt.timedelta(hours=2)


def decide_cancellations(t: Tables, requests: DataFrame, notice: dt.timedelta = NOTICE) -> DataFrame:
    """Per request: its outcome, and whether it frees a seat.

    A booking can be cancelled once, up to `notice` before its class starts. Of the requests for one booking that
    are in time, the one with the smallest seq is accepted.
    """
    starts = t.class_session.select("class_id", "starts_at")
    stored = t.booking.select("booking_id", "member_id", "class_id", "status")
    known = (requests.select("seq", "booking_id", "requested_at").join(stored, "booking_id", "left")
             .join(starts, "class_id", "left")
             .withColumn("in_time", F.col("requested_at") <= F.col("starts_at") - F.lit(notice)))
    first = known.where(F.col("in_time") & (F.col("status") != CANCELLED)).groupBy("booking_id").agg(
        F.min("seq").alias("first_seq"))
    outcome = (F.when(F.col("starts_at").isNull(), "missing_parent")
               .when((F.col("status") == CANCELLED) | (F.col("seq") > F.col("first_seq")), "already_cancelled")
               .when(~F.col("in_time"), "too_late").otherwise("accepted"))
    return known.join(first, "booking_id", "left").withColumn("outcome", outcome).select(
        "seq", "booking_id", "member_id", "class_id", "outcome",
        ((F.col("outcome") == "accepted") & (F.col("status") == CONFIRMED)).alias("seat_freed"))


def without_cancelled(t: Tables, decisions: DataFrame) -> DataFrame:
    """The new booking table: accepted requests set the status of their booking and nothing else."""
    gone = decisions.where("outcome = 'accepted'").select("booking_id", F.lit(CANCELLED).alias("new_status"))
    return t.booking.join(gone, "booking_id", "left").withColumn("status", F.coalesce("new_status", "status")).select(
        *SCHEMAS["booking"].fieldNames())


CANCEL_BOOKINGS_SQL = """
WITH r AS (
  SELECT c.seq, c.booking_id, b.member_id, b.class_id, b.status, s.starts_at,
         c.requested_at <= s.starts_at - INTERVAL 2 HOUR AS in_time
  FROM booking_cancellation c LEFT JOIN booking b ON b.booking_id = c.booking_id
  LEFT JOIN class_session s ON s.class_id = b.class_id),
d AS (
  SELECT *, CASE WHEN starts_at IS NULL THEN 'missing_parent'
                 WHEN status = 'cancelada' OR EXISTS (SELECT 1 FROM r e WHERE e.booking_id = r.booking_id
                      AND e.seq < r.seq AND e.in_time) THEN 'already_cancelled'
                 WHEN in_time THEN 'accepted' ELSE 'too_late' END AS outcome FROM r)
SELECT seq, booking_id, member_id, class_id, outcome, outcome = 'accepted' AND status = 'confirmada' AS seat_freed
FROM d"""


def edit_classes(t: Tables, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new class table, and the rejected edits with their reasons.

    An edit gives a class another start, trainer or capacity; NULL leaves a value as it is. It is rejected as a
    whole if it names an unknown class or trainer, or fewer seats than one or than the class's confirmed
    bookings. Of the accepted edits, the latest by seq that gives a value sets it.
    """
    seats = t.booking.where(F.col("status") == CONFIRMED).groupBy("class_id").agg(F.count("*").alias("taken"))
    classes = t.class_session.select("class_id", F.lit(True).alias("class_known"))
    trainers = t.trainer.select("trainer_id", F.lit(True).alias("trainer_known"))
    unknown = F.col("class_known").isNull() | (F.col("trainer_id").isNotNull() & F.col("trainer_known").isNull())
    judged = (edits.join(classes, "class_id", "left").join(trainers, "trainer_id", "left").join(seats, "class_id", "left")
              .withColumn("reasons", reasons((unknown, "missing_parent"), (F.col("capacity") < 1, "bad_value"),
                                             (F.col("capacity") < F.col("taken"), "below_bookings"))))
    given = ["starts_at", "trainer_id", "capacity"]
    latest = judged.where(F.size("reasons") == 0).groupBy("class_id").agg(*(
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"new_{c}") for c in given))
    table = t.class_session.join(latest, "class_id", "left").withColumns(
        {c: F.coalesce(f"new_{c}", c) for c in given}).select(*SCHEMAS["class_session"].fieldNames())
    return table, judged.where(F.size("reasons") > 0).select(*edits.columns, "reasons")


EDIT_CLASSES_SQL = """
WITH ok AS (
  SELECT * FROM class_edit e
  WHERE (trainer_id IS NULL OR trainer_id IN (SELECT trainer_id FROM trainer))
    AND (capacity IS NULL OR capacity >= greatest(1, (SELECT count(*) FROM booking b
         WHERE b.class_id = e.class_id AND b.status = 'confirmada'))))
SELECT class_id,
  coalesce((SELECT trainer_id FROM ok WHERE ok.class_id = c.class_id AND ok.trainer_id IS NOT NULL
            ORDER BY seq DESC LIMIT 1), trainer_id) AS trainer_id,
  type_id, class_name, description,
  coalesce((SELECT starts_at FROM ok WHERE ok.class_id = c.class_id AND ok.starts_at IS NOT NULL
            ORDER BY seq DESC LIMIT 1), starts_at) AS starts_at,
  minutes,
  coalesce((SELECT capacity FROM ok WHERE ok.class_id = c.class_id AND ok.capacity IS NOT NULL
            ORDER BY seq DESC LIMIT 1), capacity) AS capacity
FROM class_session c"""
