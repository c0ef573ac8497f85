"""Attendance of past classes, taken from the log of members entering them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import as_of_ts
from turnstile.model import AS_OF, CONFIRMED, SCHEMAS, Tables


def record_attendance(t: Tables, check_ins: DataFrame, as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """The new booking table, and the check-ins that belong to no booking it marked.

    Confirmed bookings of classes that began before as_of become attended if their member entered the class at
    any time, else absent. All others stay as they are. Applying it again changes nothing.
    """
    key = ["member_id", "class_id"]
    past = t.class_session.where(F.col("starts_at") < as_of_ts(as_of)).select("class_id").distinct()
    seen = check_ins.where("member_id is not null").select(*key).distinct().withColumn("entered", F.lit(True))
    marked = (F.col("status") == CONFIRMED) & F.col("past").isNotNull()
    table = (t.booking.join(past.withColumn("past", F.lit(True)), "class_id", "left").join(seen, key, "left")
             .withColumn("attended", F.when(marked, F.coalesce("entered", F.lit(False))).otherwise(F.col("attended")))
             .select(*SCHEMAS["booking"].fieldNames()))
    own = t.booking.where(F.col("status") == CONFIRMED).join(past, "class_id", "left_semi").select(*key)
    return table, check_ins.join(own, key, "left_anti")


RECORD_ATTENDANCE_SQL = """
SELECT b.booking_id, b.member_id, b.class_id, b.booked_at, b.status,
       CASE WHEN b.status = 'confirmada' AND b.class_id IN (SELECT class_id FROM class_session
                 WHERE starts_at < TIMESTAMP '2025-11-15 12:00:00')
            THEN EXISTS (SELECT 1 FROM check_in c WHERE c.member_id = b.member_id AND c.class_id = b.class_id)
            ELSE b.attended END AS attended
FROM booking b"""
