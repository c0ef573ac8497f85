"""What renewals can be expected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import month_bounds
from turnstile.model import AS_OF, CANCELLED, Tables

GRACE = 30  # days after a subscription's end in which the next one counts as its renewal
PAST = 365


def renewal_forecast(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per plan, the subscriptions that end this month and how many of them, and how much income, to expect again.

    The rate is taken from those that ended in the year up to 31 days ago: an ended subscription was renewed if its member
    has one that ends later and starts at most 30 days after it ended. Subscriptions that start or end on the same
    day are taken together first, so a member has few rows to go through in order.
    """
    today = as_of.date()
    first, following = month_bounds(as_of)
    subs = t.subscription.join(t.gym_member.select("member_id").distinct(), "member_id", "left_semi")
    latest = subs.groupBy("member_id").agg(F.max("end_date").alias("end_date"))
    kept = subs.where(F.col("status") != CANCELLED)
    due = (kept.where((F.col("end_date") >= F.lit(first)) & (F.col("end_date") < F.lit(following)))
           .join(latest, ["member_id", "end_date"], "left_semi").groupBy("plan_id").agg(F.count("*").alias("due")))

    ended = kept.where(F.col("end_date").between(
        F.lit(today - dt.timedelta(GRACE + PAST)), F.lit(today - dt.timedelta(GRACE + 1))))
    asked = ended.groupBy("member_id", "plan_id", "end_date").agg(F.count("*").alias("n")).select(
        "member_id", F.date_add("end_date", GRACE).alias("day"), F.lit(1).alias("turn"), "plan_id", "end_date", "n")
    begun = subs.groupBy("member_id", F.col("start_date").alias("day")).agg(F.max("end_date").alias("until"))
    so_far = Window.partitionBy("member_id").orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, 0)
    steps = asked.unionByName(begun.withColumn("turn", F.lit(0)), allowMissingColumns=True).withColumn(
        "later", F.max("until").over(so_far) > F.col("end_date"))
    past = steps.where("turn = 1").groupBy("plan_id").agg(F.sum("n").alias("ended"), F.sum(F.when(
        F.col("later"), F.col("n")).otherwise(0)).alias("renewed"))

    counts = t.membership_plan.join(due, "plan_id", "left").join(past, "plan_id", "left").select(
        "plan_id", "plan_name", "price", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("due", "ended", "renewed")))
    rate = F.when(F.col("ended") > 0, F.col("renewed") / F.col("ended"))
    return counts.withColumn("rate", rate).withColumn("expected_renewals", F.col("due") * F.col("rate")).select(
        "plan_id", "plan_name", "due", "ended", "renewed", "rate", "expected_renewals",
        (F.col("expected_renewals") * F.col("price").cast("double")).alias("expected_income"))


RENEWAL_FORECAST_SQL = """
WITH s AS (SELECT * FROM subscription WHERE member_id IN (SELECT member_id FROM gym_member)),
d AS (SELECT plan_id, count(*) AS due FROM s WHERE status != 'cancelada' AND date_trunc('month', end_date) = DATE '2025-11-01'
      AND end_date = (SELECT max(end_date) FROM s o WHERE o.member_id = s.member_id) GROUP BY plan_id),
e AS (SELECT plan_id, count(*) AS ended, count(*) FILTER (EXISTS (SELECT 1 FROM s o WHERE o.member_id = s.member_id
        AND o.end_date > s.end_date AND o.start_date <= s.end_date + 30)) AS renewed
      FROM s WHERE status != 'cancelada' AND end_date BETWEEN DATE '2025-11-15' - 395 AND DATE '2025-11-15' - 31 GROUP BY plan_id)
SELECT plan_id, plan_name, coalesce(due, 0) AS due, coalesce(ended, 0) AS ended, coalesce(renewed, 0) AS renewed,
  renewed / ended AS rate, coalesce(due, 0) * (renewed / ended) AS expected_renewals,
  coalesce(due, 0) * (renewed / ended) * price::DOUBLE AS expected_income
FROM membership_plan LEFT JOIN d USING (plan_id) LEFT JOIN e USING (plan_id)"""
