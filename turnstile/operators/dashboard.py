"""Dashboard figures: the headline row and the seven-day activity series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_of_ts, day_start
from turnstile.model import AS_OF, SUM_MONEY, Tables
from turnstile.operators import classes, payments, subscriptions


def _bind_one_row(parts: list[DataFrame]) -> DataFrame:
    """Put single-row aggregates side by side without a join: stack them with the
    missing columns NULL, then take each column's one non-NULL value."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def dashboard_kpis(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Active members, classes today, month revenue, trainers, bookings today and upcoming
    classes, as exactly one row (zeros on empty tables)."""
    upcoming = classes._named_classes(t, t.class_session.where(F.col("starts_at") >= as_of_ts(as_of)))
    parts = [
        subscriptions.active_member_count(t, as_of).select(F.col("n").alias("active_members")),
        classes.classes_today(t, as_of).select(F.col("n").alias("classes_today")),
        payments.month_revenue(t, as_of).select(F.col("revenue").alias("month_revenue")),
        classes.trainer_count(t).select(F.col("n").alias("trainers")),
        classes.bookings_today(t, as_of).select(F.col("n").alias("bookings_today")),
        upcoming.agg(F.count(F.lit(1)).alias("upcoming_classes")),
    ]
    row = _bind_one_row(parts)
    return row.select(
        F.col("active_members").cast("long"), F.col("classes_today").cast("long"),
        F.col("month_revenue").cast(SUM_MONEY), F.col("trainers").cast("long"),
        F.col("bookings_today").cast("long"), F.col("upcoming_classes").cast("long"))


def daily_activity(spark: SparkSession, t: Tables, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Bookings made (any status) and classes scheduled on each of the last `days` days,
    zero-filled, labelled dd/MM. Both counts read only the window's rows."""
    last = as_of.date()
    first = last - dt.timedelta(days=days - 1)
    lo, hi = day_start(first), day_start(last + dt.timedelta(days=1))
    calendar = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    made = (t.booking.where((F.col("booked_at") >= lo) & (F.col("booked_at") < hi))
            .groupBy(F.to_date("booked_at").alias("day")).agg(F.count(F.lit(1)).alias("bookings")))
    held = (t.class_session.where((F.col("starts_at") >= lo) & (F.col("starts_at") < hi))
            .groupBy(F.to_date("starts_at").alias("day")).agg(F.count(F.lit(1)).alias("classes")))
    return (calendar.join(made, "day", "left").join(held, "day", "left")
            .select("day", F.date_format("day", "dd/MM").alias("label"),
                    F.coalesce("bookings", F.lit(0)).alias("bookings"),
                    F.coalesce("classes", F.lit(0)).alias("classes"))
            .orderBy("day"))


DASHBOARD_KPIS_SQL = """
SELECT
  (SELECT count(*) FROM subscription s JOIN gym_member m USING (member_id) JOIN membership_plan p USING (plan_id)
   WHERE s.status = 'activa' AND s.end_date >= DATE '2025-11-15'
     AND s.end_date = (SELECT max(end_date) FROM subscription s2 WHERE s2.member_id = s.member_id)) AS active_members,
  (SELECT count(*) FROM class_session WHERE CAST(starts_at AS DATE) = DATE '2025-11-15') AS classes_today,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) FROM payment
   WHERE status = 'completado' AND paid_on >= DATE '2025-11-01' AND paid_on < DATE '2025-12-01') AS month_revenue,
  (SELECT count(*) FROM trainer) AS trainers,
  (SELECT count(*) FROM booking b WHERE b.status = 'confirmada' AND b.class_id IN
     (SELECT class_id FROM class_session WHERE CAST(starts_at AS DATE) = DATE '2025-11-15')) AS bookings_today,
  (SELECT count(*) FROM class_session c JOIN class_type USING (type_id) JOIN trainer USING (trainer_id)
   WHERE c.starts_at >= TIMESTAMP '2025-11-15 12:00:00') AS upcoming_classes"""
DAILY_ACTIVITY_SQL = """
SELECT d.day::DATE AS day, strftime(d.day, '%d/%m') AS label,
  (SELECT count(*) FROM booking b WHERE CAST(b.booked_at AS DATE) = d.day::DATE) AS bookings,
  (SELECT count(*) FROM class_session c WHERE CAST(c.starts_at AS DATE) = d.day::DATE) AS classes
FROM range(DATE '2025-11-09', DATE '2025-11-16', INTERVAL 1 DAY) d(day) ORDER BY 1"""
