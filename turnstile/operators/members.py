"""Member listings, lookups, contact completeness and masked listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import full_name, mask_left, nocase, present, strip_ws
from turnstile.model import MONEY, Tables

MEMBER_COLUMNS = ["member_id", "national_id", "first_name", "last_name", "second_last_name",
                  "birth_date", "phone", "address"]


def listed_members(t: Tables) -> DataFrame:
    """Members not soft-deleted (a NULL flag is not listed)."""
    return t.gym_member.where(F.col("active"))


def member_directory(t: Tables) -> DataFrame:
    """Listed members by last then first name, folding only ASCII capitals."""
    return (listed_members(t).select(*MEMBER_COLUMNS)
            .orderBy(nocase("last_name"), nocase("first_name"), "member_id"))


def member_preview(t: Tables, n: int = 10) -> DataFrame:
    """The first n rows of the member directory, for the dashboard."""
    return (listed_members(t)
            .orderBy(nocase("last_name"), nocase("first_name"), "member_id").limit(n)
            .select("member_id", full_name().alias("full_name"), "phone", "national_id"))


def member_lookup(t: Tables, keys: DataFrame) -> DataFrame:
    """Members whose stored national id equals a stripped, non-blank key exactly.

    `keys` has a `national_id` column as typed. Soft-deleted members match too.
    """
    k = (keys.select(strip_ws("national_id").alias("national_id"))
         .where(F.col("national_id") != "").distinct())
    return t.gym_member.join(k, "national_id", "left_semi").select(*MEMBER_COLUMNS)


def contact_completeness(t: Tables) -> DataFrame:
    """Listed members, and how many have a phone and an address (empty counts as missing)."""
    return listed_members(t).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(present("phone")).alias("with_phone"),
        F.count_if(present("address")).alias("with_address"))


def masked_member_listing(t: Tables) -> DataFrame:
    """Listed members with national id and phone masked but for their last characters."""
    return listed_members(t).select(
        "member_id",
        mask_left("national_id", 4).alias("national_id_masked"),
        full_name().alias("full_name"),
        mask_left("phone", 3).alias("phone_masked"),
        F.year("birth_date").alias("birth_year"))


_FOLD = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
def member_timeline(t: Tables) -> DataFrame:
    """Every stored member's memberships, payments and booked classes, newest first.

    A payment belongs to the member of its subscription. What a missing plan or class would tell is null.
    """
    plans = t.membership_plan.select("plan_id", F.col("plan_name").alias("title"))
    subs = t.subscription.select("subscription_id", "member_id", "plan_id")
    classes = t.class_session.select("class_id", "starts_at", F.col("class_name").alias("title"))
    none = F.lit(None)

    def entries(rows: DataFrame, kind: str, key: str, at: str, amount: Column = none, attended: Column = none) -> DataFrame:
        return rows.select("member_id", F.lit(kind).alias("kind"), F.col(key).alias("record_id"),
                           F.col(at).cast("timestamp_ntz").alias("happened_at"), "title", "status",
                           amount.cast(MONEY).alias("amount"), attended.cast("boolean").alias("attended"))

    rows = (entries(t.subscription.join(plans, "plan_id", "left"), "membership", "subscription_id", "start_date")
            .unionByName(entries(t.payment.join(subs, "subscription_id").join(plans, "plan_id", "left"),
                                 "payment", "payment_id", "paid_on", amount=F.col("amount")))
            .unionByName(entries(t.booking.join(classes, "class_id", "left"), "class", "booking_id", "starts_at",
                                 attended=F.col("attended"))))
    return rows.join(t.gym_member.select("member_id"), "member_id", "left_semi").orderBy(
        "member_id", F.desc_nulls_last("happened_at"), "kind", "record_id")


MEMBER_DIRECTORY_SQL = f"""
SELECT member_id, national_id, first_name, last_name, second_last_name, birth_date, phone, address
FROM gym_member WHERE active
ORDER BY translate(last_name, {_FOLD}), translate(first_name, {_FOLD}), member_id"""
MEMBER_PREVIEW_SQL = f"""
SELECT member_id, first_name || ' ' || last_name AS full_name, phone, national_id
FROM gym_member WHERE active
ORDER BY translate(last_name, {_FOLD}), translate(first_name, {_FOLD}), member_id LIMIT 10"""
CONTACT_COMPLETENESS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE length(phone) > 0) AS with_phone,
       count(*) FILTER (WHERE length(address) > 0) AS with_address
FROM gym_member WHERE active"""
MASKED_MEMBER_LISTING_SQL = """
SELECT member_id,
       CASE WHEN length(national_id) <= 4 THEN national_id
            ELSE repeat('*', length(national_id) - 4) || right(national_id, 4) END AS national_id_masked,
       first_name || ' ' || last_name AS full_name,
       CASE WHEN length(phone) <= 3 THEN phone
            ELSE repeat('*', length(phone) - 3) || right(phone, 3) END AS phone_masked,
       CAST(year(birth_date) AS INTEGER) AS birth_year
FROM gym_member WHERE active"""
# Unicode-aware outer white space for DuckDB's RE2 engine.
_WS = r"'^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$'"
MEMBER_LOOKUP_SQL = f"""
SELECT member_id, national_id, first_name, last_name, second_last_name, birth_date, phone, address
FROM gym_member
WHERE national_id IN (SELECT regexp_replace(national_id, {_WS}, '', 'g') FROM member_form
                      WHERE national_id IS NOT NULL)
  AND national_id <> ''"""

MEMBER_TIMELINE_SQL = """
WITH r AS (
  SELECT member_id, 'membership' AS kind, subscription_id AS record_id, start_date::TIMESTAMP AS happened_at,
    plan_name AS title, status, NULL::DECIMAL(10,2) AS amount, NULL::BOOLEAN AS attended
  FROM subscription LEFT JOIN membership_plan USING (plan_id)
  UNION ALL
  SELECT s.member_id, 'payment', payment_id, paid_on::TIMESTAMP, plan_name, p.status, amount, NULL
  FROM payment p JOIN subscription s USING (subscription_id) LEFT JOIN membership_plan USING (plan_id)
  UNION ALL
  SELECT member_id, 'class', booking_id, starts_at, class_name, status, NULL, attended
  FROM booking LEFT JOIN class_session USING (class_id))
SELECT * FROM r WHERE member_id IN (SELECT member_id FROM gym_member)"""
