"""Overlap audits: subscriptions of a member, classes of a trainer, monthly class limits.

Overlapping pairs are found with a bucketed range join instead of a self-join on the
owner: the earlier interval is listed once per time bucket it covers, the later one only
at the bucket of its start, and the two meet on (owner, bucket). A pair is produced
exactly once (in the bucket where the later interval starts), only intervals that share
a bucket are compared, and a very busy owner is spread over many buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import hour_start, minutes_between
from turnstile.model import CANCELLED, CONFIRMED, Tables
from turnstile.operators.subscriptions import plans


def _earlier(a_start: Column, a_id: Column, b_start: Column, b_id: Column) -> Column:
    """a comes first: it starts earlier, or at the same time with a smaller id."""
    return (a_start < b_start) | ((a_start == b_start) & (a_id < b_id))


def subscription_overlap_audit(t: Tables) -> DataFrame:
    """Pairs of non-cancelled subscriptions of one member whose [start, end) share a day."""
    subs = (t.subscription.where((F.col("status") != CANCELLED) & (F.col("end_date") > F.col("start_date")))
            .select("member_id", "subscription_id", "start_date", "end_date"))
    months = F.sequence(F.trunc("start_date", "MM"), F.trunc(F.date_sub("end_date", 1), "MM"),
                        F.expr("INTERVAL 1 MONTH"))
    a = subs.select("member_id", F.explode(months).alias("bucket"),
                    *[F.col(c).alias("a_" + c) for c in ("subscription_id", "start_date", "end_date")])
    b = subs.select("member_id", F.trunc("start_date", "MM").alias("bucket"),
                    *[F.col(c).alias("b_" + c) for c in ("subscription_id", "start_date", "end_date")])
    pairs = a.join(b, ["member_id", "bucket"]).where(
        _earlier(F.col("a_start_date"), F.col("a_subscription_id"), F.col("b_start_date"), F.col("b_subscription_id"))
        & (F.col("b_start_date") < F.col("a_end_date")))
    return pairs.select(
        "member_id",
        F.least("a_subscription_id", "b_subscription_id").alias("first_id"),
        F.greatest("a_subscription_id", "b_subscription_id").alias("second_id"),
        F.datediff(F.least("a_end_date", "b_end_date"), F.col("b_start_date")).alias("overlap_days"),
    ).orderBy("first_id", "second_id")


def trainer_clash_audit(t: Tables) -> DataFrame:
    """Pairs of classes of one trainer whose [start, start + minutes) overlap."""
    cls = (t.class_session.where(F.col("minutes") > 0)
           .select("trainer_id", "class_id", "starts_at",
                   F.timestamp_add("MINUTE", F.col("minutes"), F.col("starts_at")).alias("ends_at")))
    last_hour = hour_start(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("ends_at")))
    hours = F.sequence(hour_start("starts_at"), last_hour, F.expr("INTERVAL 1 HOUR"))
    a = cls.select("trainer_id", F.explode(hours).alias("bucket"),
                   *[F.col(c).alias("a_" + c) for c in ("class_id", "starts_at", "ends_at")])
    b = cls.select("trainer_id", hour_start("starts_at").alias("bucket"),
                   *[F.col(c).alias("b_" + c) for c in ("class_id", "starts_at", "ends_at")])
    pairs = a.join(b, ["trainer_id", "bucket"]).where(
        _earlier(F.col("a_starts_at"), F.col("a_class_id"), F.col("b_starts_at"), F.col("b_class_id"))
        & (F.col("b_starts_at") < F.col("a_ends_at")))
    return pairs.select(
        "trainer_id",
        F.least("a_class_id", "b_class_id").alias("first_class"),
        F.greatest("a_class_id", "b_class_id").alias("second_class"),
        minutes_between("b_starts_at", F.least("a_ends_at", "b_ends_at")).cast("int")
        .alias("overlap_minutes"),
    ).orderBy("first_class", "second_class")


def covering_plan_by_month(t: Tables) -> DataFrame:
    """Per member and month start: the plan of the non-cancelled subscription with the
    greatest end date (then id) among those covering the month's first day."""
    subs = t.subscription.where(F.col("status") != CANCELLED)
    first = F.when(F.dayofmonth("start_date") == 1, F.col("start_date")).otherwise(
        F.add_months(F.trunc("start_date", "MM"), 1))
    last = F.trunc(F.date_sub("end_date", 1), "MM")
    covered = (subs.where(F.col("end_date") > F.col("start_date"))
               .select("member_id", "subscription_id", "plan_id", "end_date",
                       F.explode(F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
               .where(F.col("month") < F.col("end_date")))
    return (covered.groupBy("member_id", "month")
            .agg(F.max(F.struct("end_date", "subscription_id", "plan_id")).alias("s"))
            .select("member_id", "month", F.col("s.plan_id").alias("plan_id")))


def monthly_confirmed(t: Tables) -> DataFrame:
    """Confirmed bookings per member and calendar month of the class start."""
    classes = t.class_session.select("class_id", F.trunc(F.to_date("starts_at"), "MM").alias("month"))
    return (t.booking.where(F.col("status") == CONFIRMED).join(classes, "class_id")
            .groupBy("member_id", "month").agg(F.count(F.lit(1)).alias("booked")))


def class_limit_audit(t: Tables) -> DataFrame:
    """Members who booked more classes in a month than their plan's monthly limit."""
    limits = plans(t, "class_limit").where(F.col("class_limit").isNotNull())
    return (monthly_confirmed(t).join(covering_plan_by_month(t), ["member_id", "month"])
            .join(limits, "plan_id")
            .where(F.col("booked") > F.col("class_limit"))
            .select("member_id", "month", "plan_id", "class_limit", "booked")
            .orderBy("member_id", "month"))


SUBSCRIPTION_OVERLAP_AUDIT_SQL = """
WITH s AS (SELECT * FROM subscription WHERE status <> 'cancelada')
SELECT a.member_id, least(a.subscription_id, b.subscription_id) AS first_id,
       greatest(a.subscription_id, b.subscription_id) AS second_id,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) AS INTEGER) AS overlap_days
FROM s a JOIN s b ON a.member_id = b.member_id AND a.subscription_id < b.subscription_id
WHERE greatest(a.start_date, b.start_date) < least(a.end_date, b.end_date)"""
TRAINER_CLASH_AUDIT_SQL = """
WITH c AS (SELECT trainer_id, class_id, starts_at, starts_at + minutes * INTERVAL 1 MINUTE AS ends_at
           FROM class_session WHERE minutes > 0)
SELECT a.trainer_id, a.class_id AS first_class, b.class_id AS second_class,
       CAST(date_diff('minute', greatest(a.starts_at, b.starts_at), least(a.ends_at, b.ends_at)) AS INTEGER)
         AS overlap_minutes
FROM c a JOIN c b ON a.trainer_id = b.trainer_id AND a.class_id < b.class_id
WHERE greatest(a.starts_at, b.starts_at) < least(a.ends_at, b.ends_at)"""
CLASS_LIMIT_AUDIT_SQL = """
WITH booked AS (
  SELECT b.member_id, date_trunc('month', c.starts_at)::DATE AS month, count(*) AS booked
  FROM booking b JOIN class_session c USING (class_id) WHERE b.status = 'confirmada' GROUP BY 1, 2),
plan_for AS (
  SELECT k.member_id, k.month,
         (SELECT s.plan_id FROM subscription s
          WHERE s.member_id = k.member_id AND s.status <> 'cancelada'
            AND s.start_date <= k.month AND k.month < s.end_date
          ORDER BY s.end_date DESC, s.subscription_id DESC LIMIT 1) AS plan_id
  FROM booked k)
SELECT k.member_id, k.month, f.plan_id, p.class_limit, k.booked
FROM booked k JOIN plan_for f USING (member_id, month) JOIN membership_plan p ON p.plan_id = f.plan_id
WHERE p.class_limit IS NOT NULL AND k.booked > p.class_limit"""
