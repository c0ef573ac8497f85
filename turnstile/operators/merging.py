"""Merging members who were registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.model import CONFIRMED, PENDING, SCHEMAS, Tables


def person_key(national_id: Column) -> Column:
    """A national id without the marks that people write differently; null if nothing is left."""
    bare = F.regexp_replace(F.replace(national_id, F.lit("k"), F.lit("K")), "[^0-9K]", "")
    return F.when(bare != "", bare)


def merge_duplicate_members(t: Tables) -> tuple[DataFrame, Tables]:
    """What merging does to each member of a person with several, and the tables after it.

    Members whose national ids differ in their marks only are one person, and the smallest member_id stays. It gets
    all their subscriptions and bookings, and is active if any of them was. A merged person keeps one booking
    for each class: a confirmed one before a pending one before others, then the one with the smallest id.
    """
    keys = t.gym_member.select("member_id", "active", person_key(F.col("national_id")).alias("person")).where("person is not null")
    persons = keys.groupBy("person").agg(F.count("*").alias("members"), F.min("member_id").alias("kept_id"),
                                         F.bool_or("active").alias("any_active")).where("members > 1")
    merged = keys.join(persons, "person").select("member_id", "kept_id", "any_active")

    bookings = t.booking.join(merged, "member_id")
    rank = F.when(F.col("status") == CONFIRMED, 0).when(F.col("status") == PENDING, 1).otherwise(2)
    best = bookings.groupBy("kept_id", "class_id").agg(F.min(F.struct(rank.alias("rank"), "booking_id")).alias("best"))
    stays = best.select(F.col("best.booking_id").alias("booking_id"), F.lit(True).alias("stays"))
    dropped = bookings.join(stays, "booking_id", "left").where("stays is null").select("booking_id", "member_id")

    report = merged
    for name, rows in (("subscriptions", t.subscription), ("bookings", t.booking), ("bookings_dropped", dropped)):
        counts = rows.join(merged.select("member_id"), "member_id", "left_semi").groupBy("member_id").agg(
            F.count("*").alias(name))
        report = report.join(counts, "member_id", "left")
    report = report.select("member_id", "kept_id", F.col("any_active").alias("active"),
                           *(F.coalesce(c, F.lit(0)).alias(c) for c in ("subscriptions", "bookings", "bookings_dropped")))

    def moved(name: str, rows: DataFrame) -> DataFrame:
        return (rows.join(merged.select("member_id", "kept_id"), "member_id", "left")
                .withColumn("member_id", F.coalesce("kept_id", "member_id")).select(*SCHEMAS[name].fieldNames()))

    members = (t.gym_member.join(merged, "member_id", "left").where("kept_id is null or kept_id = member_id")
               .withColumn("active", F.coalesce("any_active", "active")).select(*SCHEMAS["gym_member"].fieldNames()))
    return report, t.replace(gym_member=members, subscription=moved("subscription", t.subscription),
                             booking=moved("booking", t.booking.join(dropped, "booking_id", "left_anti")))


MERGE_DUPLICATE_MEMBERS_SQL = """
WITH k AS (SELECT *, regexp_replace(replace(national_id, 'k', 'K'), '[^0-9K]', '', 'g') AS person FROM gym_member),
m AS (SELECT member_id, min(member_id) OVER p AS kept_id, bool_or(active) OVER p AS active, count(*) OVER p AS members
      FROM k WHERE person != '' WINDOW p AS (PARTITION BY person)),
d AS (SELECT b.member_id, row_number() OVER (PARTITION BY kept_id, class_id ORDER BY
        CASE status WHEN 'confirmada' THEN 0 WHEN 'pendiente' THEN 1 ELSE 2 END, booking_id) AS place
      FROM booking b JOIN m ON m.member_id = b.member_id AND members > 1)
SELECT member_id, kept_id, active,
  (SELECT count(*) FROM subscription s WHERE s.member_id = m.member_id) AS subscriptions,
  (SELECT count(*) FROM booking b WHERE b.member_id = m.member_id) AS bookings,
  (SELECT count(*) FROM d WHERE d.member_id = m.member_id AND place > 1) AS bookings_dropped
FROM m WHERE members > 1"""
