"""Growth and churn: how many members joined, came back and left in each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import month_bounds, month_start
from turnstile.model import AS_OF, CANCELLED, Tables


def membership_movement(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per month up to the last full one: members before, joined, returned, lost and after.

    A member counts in a month if an uncancelled subscription covers its last day. Subscriptions become one row
    per member and month first, so a member's own rows are at most as many as there are months.
    """
    first_open, _ = month_bounds(as_of)
    last = F.add_months(F.lit(first_open), -1)
    subs = t.subscription.where((F.col("status") != CANCELLED) & (F.col("start_date") < F.lit(first_open)))
    begin, end = month_start("start_date"), F.least(F.add_months(month_start("end_date"), -1), last)
    held = (subs.where(begin <= end)
            .select("member_id", F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("month")).distinct())
    own = Window.partitionBy("member_id").orderBy("month")
    following = F.add_months("month", 1)
    steps = held.select("month", F.lag("month").over(own).alias("previous"), F.lead("month").over(own).alias("next"))
    here = F.struct("month", F.lit(1).alias("after"), F.col("previous").isNull().cast("int").alias("joined"),
                    F.coalesce(F.add_months("previous", 1) < F.col("month"), F.lit(False)).cast("int").alias("returned"),
                    F.lit(0).alias("lost"))
    left = F.struct(following.alias("month"), F.lit(0).alias("after"), F.lit(0).alias("joined"),
                    F.lit(0).alias("returned"), F.lit(1).alias("lost"))
    gone = F.col("next").isNull() | (F.col("next") > following)
    counts = steps.select(F.inline(F.when(gone, F.array(here, left)).otherwise(F.array(here)))).groupBy("month").agg(
        *(F.sum(c).alias(c) for c in ("after", "joined", "returned", "lost")))
    months = subs.agg(F.min(begin).alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    after, joined, returned, lost = (F.coalesce(c, F.lit(0)) for c in ("after", "joined", "returned", "lost"))
    return months.join(counts, "month", "left").select(
        "month", (after - joined - returned + lost).alias("members_before"), joined.alias("joined"),
        returned.alias("returned"), lost.alias("lost"), after.alias("members_after"))


MEMBERSHIP_MOVEMENT_SQL = """
WITH s AS (SELECT member_id, start_date, end_date FROM subscription WHERE status <> 'cancelada'),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(start_date) FROM s)), DATE '2025-10-01',
                                         INTERVAL 1 MONTH)) AS DATE) AS month),
h AS (SELECT DISTINCT month, member_id FROM m JOIN s ON start_date <= last_day(month) AND last_day(month) < end_date),
f AS (SELECT member_id, min(month) AS first FROM h GROUP BY 1),
a AS (SELECT h.month, count(*) AS n, count(*) FILTER (h.month = f.first) AS joined,
             count(*) FILTER (h.month > f.first AND p.member_id IS NULL) AS returned
      FROM h JOIN f USING (member_id)
      LEFT JOIN h p ON p.member_id = h.member_id AND p.month = h.month - INTERVAL 1 MONTH GROUP BY 1),
l AS (SELECT CAST(h.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS n, count(*) FILTER (q.member_id IS NULL) AS lost
      FROM h LEFT JOIN h q ON q.member_id = h.member_id AND q.month = h.month + INTERVAL 1 MONTH GROUP BY 1)
SELECT month, coalesce(l.n, 0) AS members_before, coalesce(joined, 0) AS joined, coalesce(returned, 0) AS returned,
       coalesce(lost, 0) AS lost, coalesce(a.n, 0) AS members_after
FROM m LEFT JOIN a USING (month) LEFT JOIN l USING (month)"""
