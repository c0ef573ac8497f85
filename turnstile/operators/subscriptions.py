"""Subscription status reports: latest, active, inactive, current, expiring, renewals.

"Latest" is decided per member before any status test, with ties kept: the member's
greatest end date is found by an aggregate (partial, then final) and joined back, so a
member with very many subscriptions never needs one task to hold them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import month_bounds, today
from turnstile.functions.text import full_name
from turnstile.model import ACTIVE, AS_OF, CANCELLED, EXPIRED, Tables

SUB_COLUMNS = ["subscription_id", "member_id", "plan_id", "start_date", "end_date", "status"]
LISTING_COLUMNS = ["member_id", "subscription_id", "national_id", "full_name", "phone", "plan_name",
                   "start_date", "end_date", "label"]


def plans(t: Tables, *cols: str) -> DataFrame:
    """The plan catalog with some of its columns."""
    return t.membership_plan.select("plan_id", *cols)


def latest_subscription(t: Tables) -> DataFrame:
    """Per member, every subscription whose end date is the member's greatest (ties kept)."""
    latest_end = t.subscription.groupBy("member_id").agg(F.max("end_date").alias("end_date"))
    return t.subscription.join(latest_end, ["member_id", "end_date"], "left_semi").select(*SUB_COLUMNS)


def is_valid(as_of: dt.datetime):
    """An 'activa' subscription that has not ended by as_of's date (start is not checked)."""
    return (F.col("status") == ACTIVE) & (F.col("end_date") >= today(as_of))


def _listing(t: Tables, rows: DataFrame, label: str) -> DataFrame:
    members = t.gym_member.select("member_id", "national_id", full_name().alias("full_name"), "phone")
    return (rows.join(members, "member_id").join(plans(t, "plan_name"), "plan_id")
            .withColumn("label", F.lit(label)).select(*LISTING_COLUMNS))


def active_members(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Latest subscriptions that are 'activa' and unexpired; soft-deleted members included."""
    rows = latest_subscription(t).where(is_valid(as_of))
    return _listing(t, rows, "Vigente").orderBy("member_id", "subscription_id")


def inactive_members(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Latest subscriptions expired by status or by date. Not the complement of the active
    list: a latest cancelled, unexpired subscription is in neither."""
    rows = latest_subscription(t).where((F.col("status") == EXPIRED) | (F.col("end_date") < today(as_of)))
    return _listing(t, rows, "Inactiva").orderBy("member_id", "subscription_id")


def active_member_count(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows of the active list, so a member with tied latest subscriptions counts twice."""
    rows = latest_subscription(t).where(is_valid(as_of))
    members = t.gym_member.select("member_id")
    return (rows.join(members, "member_id").join(plans(t), "plan_id")
            .agg(F.count(F.lit(1)).alias("n")))


def current_subscription(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """At most one current subscription per member: among the latest rows that are valid
    and have a known plan, the one with the greatest id."""
    rows = latest_subscription(t).where(is_valid(as_of)).join(plans(t, "price", "plan_name"), "plan_id")
    best = rows.groupBy("member_id").agg(F.max(F.struct("subscription_id", "plan_id", "start_date",
                                                        "end_date", "status", "price",
                                                        "plan_name")).alias("s"))
    return best.select("s.subscription_id", "member_id", "s.plan_id", "s.start_date", "s.end_date",
                       "s.status", "s.price", "s.plan_name")


def current_subscription_any_plan(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Like current_subscription but without requiring the plan to be in the catalog."""
    rows = latest_subscription(t).where(is_valid(as_of))
    return rows.groupBy("member_id").agg(
        F.max(F.struct("subscription_id", "plan_id")).alias("s")).select(
        "member_id", "s.subscription_id", "s.plan_id")


def expiring_subscriptions(t: Tables, as_of: dt.datetime = AS_OF, days: int = 7, n: int = 50) -> DataFrame:
    """The n soonest subscriptions of any status ending within the next `days` days."""
    d0 = as_of.date()
    ending = t.subscription.where(F.col("end_date").between(F.lit(d0), F.lit(d0 + dt.timedelta(days=days))))
    members = t.gym_member.select("member_id", full_name().alias("full_name"))
    return (ending.join(members, "member_id").join(plans(t, "plan_name"), "plan_id")
            .orderBy("end_date", "subscription_id").limit(n)
            .select("subscription_id", "member_id", "full_name", "end_date", "plan_name",
                    F.datediff("end_date", today(as_of)).alias("days_left")))


def expiry_digest(t: Tables, as_of: dt.datetime = AS_OF, shown: int = 3) -> DataFrame:
    """Size of the 7-day expiry list (at most 50) and its first entries."""
    top = expiring_subscriptions(t, as_of, 7, 50)
    # The window sees at most 50 rows: the list is already cut by the limit above.
    w = Window.orderBy("end_date", "subscription_id")
    ranked = top.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "total", F.count(F.lit(1)).over(Window.partitionBy()))
    return (ranked.where(F.col("position") <= shown)
            .select("position", "full_name", "days_left", "total").orderBy("position"))


def plan_catalog(t: Tables) -> DataFrame:
    """The plan catalog, dearest first."""
    return (t.membership_plan.select("plan_id", "plan_name", "months", "price")
            .orderBy(F.desc("price"), "plan_id"))


def subscription_history(t: Tables) -> DataFrame:
    """Every subscription with a known plan, per member, latest end first."""
    return (t.subscription.join(plans(t, "plan_name", "months", "price"), "plan_id")
            .select("subscription_id", "member_id", "start_date", "end_date", "status", "plan_id",
                    "plan_name", "months", "price")
            .orderBy("member_id", F.desc("end_date"), F.desc("subscription_id")))


def renewals_due_this_month(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Latest, non-cancelled subscriptions ending in as_of's calendar month."""
    first, nxt = month_bounds(as_of)
    rows = (latest_subscription(t).where(F.col("status") != CANCELLED)
            .where((F.col("end_date") >= F.lit(first)) & (F.col("end_date") < F.lit(nxt))))
    members = t.gym_member.select("member_id", full_name().alias("full_name"), "phone")
    return (rows.join(members, "member_id").join(plans(t, "plan_name", "price"), "plan_id")
            .select("member_id", "subscription_id", "full_name", "phone", "end_date", "plan_name", "price")
            .orderBy("end_date", "subscription_id"))


def member_status_snapshot(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per member row: listed, in the active list, in the inactive list, able to
    book, and the plan of their current subscription."""
    known_plan = t.membership_plan.select("plan_id", F.lit(True).alias("plan_known"))
    latest = (latest_subscription(t).join(known_plan, "plan_id", "left")
              .withColumn("plan_known", F.coalesce("plan_known", F.lit(False))))
    valid = is_valid(as_of)
    per_latest = latest.groupBy("member_id").agg(
        F.bool_or(valid & F.col("plan_known")).alias("is_active"),
        F.bool_or(((F.col("status") == EXPIRED) | (F.col("end_date") < today(as_of)))
                  & F.col("plan_known")).alias("is_inactive"),
        F.max(F.when(valid, F.struct("subscription_id", "plan_id"))).alias("cur"))
    can_book = t.subscription.groupBy("member_id").agg(F.bool_or(valid).alias("can_book"))
    return (t.gym_member.select("member_id", F.col("active").alias("listed"))
            .join(per_latest, "member_id", "left").join(can_book, "member_id", "left")
            .select("member_id", "listed",
                    F.coalesce("is_active", F.lit(False)).alias("is_active"),
                    F.coalesce("is_inactive", F.lit(False)).alias("is_inactive"),
                    F.coalesce("can_book", F.lit(False)).alias("can_book"),
                    F.col("cur.plan_id").alias("current_plan_id")))


_LATEST = """(SELECT s.* FROM subscription s
   WHERE s.end_date = (SELECT max(s2.end_date) FROM subscription s2 WHERE s2.member_id = s.member_id))"""
_LISTING = """SELECT l.member_id, l.subscription_id, m.national_id, m.first_name || ' ' || m.last_name AS full_name,
       m.phone, p.plan_name, l.start_date, l.end_date, '{label}' AS label
FROM {latest} l JOIN gym_member m ON m.member_id = l.member_id
JOIN membership_plan p ON p.plan_id = l.plan_id
WHERE {cond}"""
LATEST_SUBSCRIPTION_SQL = f"SELECT subscription_id, member_id, plan_id, start_date, end_date, status FROM {_LATEST}"
ACTIVE_MEMBERS_SQL = _LISTING.format(label="Vigente", latest=_LATEST,
                                     cond="l.status = 'activa' AND l.end_date >= DATE '2025-11-15'")
INACTIVE_MEMBERS_SQL = _LISTING.format(label="Inactiva", latest=_LATEST,
                                       cond="(l.status = 'vencida' OR l.end_date < DATE '2025-11-15')")
ACTIVE_MEMBER_COUNT_SQL = f"SELECT count(*) AS n FROM ({ACTIVE_MEMBERS_SQL})"
CURRENT_SUBSCRIPTION_SQL = f"""
SELECT l.subscription_id, l.member_id, l.plan_id, l.start_date, l.end_date, l.status, p.price, p.plan_name
FROM {_LATEST} l JOIN membership_plan p ON p.plan_id = l.plan_id
WHERE l.status = 'activa' AND l.end_date >= DATE '2025-11-15'
QUALIFY row_number() OVER (PARTITION BY l.member_id ORDER BY l.subscription_id DESC) = 1"""
EXPIRING_SUBSCRIPTIONS_SQL = """
SELECT s.subscription_id, s.member_id, m.first_name || ' ' || m.last_name AS full_name, s.end_date,
       p.plan_name, CAST(s.end_date - DATE '2025-11-15' AS INTEGER) AS days_left
FROM subscription s JOIN gym_member m USING (member_id) JOIN membership_plan p USING (plan_id)
WHERE s.end_date BETWEEN DATE '2025-11-15' AND DATE '2025-11-22'
ORDER BY s.end_date, s.subscription_id LIMIT 50"""
EXPIRY_DIGEST_SQL = f"""
WITH e AS ({EXPIRING_SUBSCRIPTIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY end_date, subscription_id) AS INTEGER) AS position, full_name, days_left,
       (SELECT count(*) FROM e) AS total
FROM e ORDER BY end_date, subscription_id LIMIT 3"""
PLAN_CATALOG_SQL = "SELECT plan_id, plan_name, months, price FROM membership_plan ORDER BY price DESC, plan_id"
SUBSCRIPTION_HISTORY_SQL = """
SELECT s.subscription_id, s.member_id, s.start_date, s.end_date, s.status, s.plan_id, p.plan_name, p.months, p.price
FROM subscription s JOIN membership_plan p USING (plan_id)
ORDER BY s.member_id, s.end_date DESC, s.subscription_id DESC"""
RENEWALS_DUE_THIS_MONTH_SQL = f"""
SELECT l.member_id, l.subscription_id, m.first_name || ' ' || m.last_name AS full_name, m.phone, l.end_date,
       p.plan_name, p.price
FROM {_LATEST} l JOIN gym_member m USING (member_id) JOIN membership_plan p USING (plan_id)
WHERE l.status <> 'cancelada' AND l.end_date >= DATE '2025-11-01' AND l.end_date < DATE '2025-12-01'"""
MEMBER_STATUS_SNAPSHOT_SQL = f"""
WITH l AS (SELECT x.*, x.plan_id IN (SELECT plan_id FROM membership_plan) AS plan_known FROM {_LATEST} x)
SELECT m.member_id, m.active AS listed,
  EXISTS (SELECT 1 FROM l WHERE l.member_id = m.member_id AND l.plan_known
          AND l.status = 'activa' AND l.end_date >= DATE '2025-11-15') AS is_active,
  EXISTS (SELECT 1 FROM l WHERE l.member_id = m.member_id AND l.plan_known
          AND (l.status = 'vencida' OR l.end_date < DATE '2025-11-15')) AS is_inactive,
  EXISTS (SELECT 1 FROM subscription s WHERE s.member_id = m.member_id
          AND s.status = 'activa' AND s.end_date >= DATE '2025-11-15') AS can_book,
  (SELECT l.plan_id FROM l WHERE l.member_id = m.member_id AND l.status = 'activa'
     AND l.end_date >= DATE '2025-11-15' ORDER BY l.subscription_id DESC LIMIT 1) AS current_plan_id
FROM gym_member m"""
