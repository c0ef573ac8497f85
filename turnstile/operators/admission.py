"""First-come, first-served booking admission over a batch of requests.

At a fixed as_of, eligibility never changes within a batch and a full class stays full,
so the row-by-row rule has an exact bulk form:

1. A request is a *candidate* when its member is eligible, member and class exist, the
   (member, class) pair is not stored, and no smaller seq asks for the same pair.
2. taken = the class's stored confirmed bookings + candidates for the class with a
   smaller seq. Ranking all requests instead would let rejected ones use up seats.
3. Outcome, first that applies: no_subscription, missing_parent, class_full
   (taken >= capacity), duplicate (not a candidate), accepted.

The per-class count of earlier candidates is a bucketed running sum (`ids.running_sums`),
so the hot class is spread over many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import as_of_ts
from turnstile.model import AS_OF, CONFIRMED, Tables
from turnstile.operators.classes import confirmed_counts
from turnstile.operators.ids import dense_ids, high_water_mark, running_sums
from turnstile.operators.quality import valid_subscription_counts
from turnstile.sources.scratch import Scratch
from turnstile.sources.tables import distinct_seq

OUTCOME_COLUMNS = ["seq", "member_id", "class_id", "outcome", "booking_id"]
AHEAD = -(1 << 63)  # in place of a seq, for rows that come before all requests
NO_LIMIT = 1 << 40  # seats of a class without a capacity
BOOKING_COLUMNS = ["booking_id", "member_id", "class_id", "booked_at", "status", "attended"]


def _flag(df: DataFrame, key: list[str], name: str) -> DataFrame:
    return df.select(*key).distinct().withColumn(name, F.lit(True))


def with_stored_bookings(t: Tables, requests: DataFrame, copies: bool = False) -> DataFrame:
    """The distinct requests (or all `copies`), and the stored bookings as rows without a seq and with their `stored_status`."""
    requests = requests.where("seq is not null") if copies else distinct_seq(requests)
    stored = t.booking.select("member_id", "class_id", F.coalesce("status", F.lit("")).alias("stored_status"))
    return (requests.select("seq", "member_id", "class_id")
            .unionByName(stored, allowMissingColumns=True))


def first_of_its_pair() -> Column:
    """Whether no stored booking and no earlier request has the same member and class."""
    pair = Window.partitionBy("member_id", "class_id")
    return (F.count("stored_status").over(pair) == 0) & (F.col("seq") == F.min("seq").over(pair))


def classify_requests(t: Tables, requests: DataFrame, as_of: dt.datetime = AS_OF,
                      scratch: Scratch | None = None) -> DataFrame:
    """Per distinct seq: whether the member is `eligible`, whether member and class are `known`, whether the request is
    a `candidate`, and `over` = the class's confirmed bookings and earlier candidates less its capacity.

    Each class goes ahead of its requests as one more row, so they needn't be brought together with the classes before
    they are counted. The flagged rows are written once to `scratch` (when given), as the running sum reads them several times.
    """
    eligible = valid_subscription_counts(t, as_of).select("member_id", F.lit(True).alias("eligible"))
    members = _flag(t.gym_member, ["member_id"], "member_known")
    # A member's rows are brought together once, for the member's own flags, for those of the pairs and to drop copies.
    flagged = (with_stored_bookings(t, requests, copies=True).repartition("member_id").distinct()
               .join(eligible, "member_id", "left").join(members, "member_id", "left")
               .withColumn("fresh", first_of_its_pair()).where("seq is not null")
               .select("seq", "member_id", "class_id", F.coalesce("eligible", F.lit(False)).alias("eligible"),
                       F.coalesce("member_known", F.lit(False)).alias("member_known"), "fresh"))
    flagged = flagged.withColumn("candidate", F.col("eligible") & F.col("member_known") & F.col("fresh")).drop("fresh")
    seats = F.coalesce(F.col("capacity").cast("long"), F.lit(NO_LIMIT))
    classes = t.class_session.join(confirmed_counts(t.booking), "class_id", "left").select(
        F.lit(AHEAD).alias("seq"), "class_id", (F.coalesce("confirmed", F.lit(0)) - seats).alias("start"))
    flagged = flagged.unionByName(classes, allowMissingColumns=True)
    if scratch is not None:
        flagged = scratch.keep(flagged, "flagged")
    summed = running_sums(flagged, ["class_id"], "seq", {
        "over": F.coalesce("start", F.col("candidate").cast("long")), "start": F.col("start").isNotNull()})
    return summed.where(F.col("seq") != AHEAD).select(
        "seq", "member_id", "class_id", "eligible", (F.col("member_known") & (F.col("start") > 0)).alias("known"),
        "candidate", "over")


def admit_bookings(t: Tables, requests: DataFrame, as_of: dt.datetime = AS_OF,
                   base_id: int | None = None, scratch: Scratch | None = None) -> DataFrame:
    """Outcome of every distinct request, and booking ids for the accepted ones.

    The classified requests and the decisions are written as scratch tables on the shared
    folder, so each is computed once however often later steps read it. A caller that
    passes its own `scratch` may drop it once it has written what it needs.
    """
    scratch = scratch or Scratch(requests.sparkSession, "admission")
    c = classify_requests(t, requests, as_of, scratch)
    outcome = (F.when(~F.col("eligible"), "no_subscription")
               .when(~F.col("known"), "missing_parent")
               .when(F.col("over") >= 0, "class_full")
               .when(~F.col("candidate"), "duplicate")
               .otherwise("accepted"))
    decided = scratch.keep(c.withColumn("outcome", outcome).select("seq", "member_id", "class_id", "outcome"),
                           "decided")
    return with_booking_ids(t, decided, base_id)


def with_booking_ids(t: Tables, decided: DataFrame, base_id: int | None = None) -> DataFrame:
    base = high_water_mark(t.booking, "booking_id") if base_id is None else base_id
    accepted = dense_ids(decided.where(F.col("outcome") == "accepted"), "seq", base, out="booking_id")
    rejected = decided.where(F.col("outcome") != "accepted").withColumn("booking_id", F.lit(None).cast("long"))
    return accepted.select(*OUTCOME_COLUMNS).unionByName(rejected.select(*OUTCOME_COLUMNS))


def new_bookings(outcomes: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Booking rows for accepted requests: made at as_of, confirmed, not yet attended."""
    return (outcomes.where(F.col("outcome") == "accepted")
            .select("booking_id", "member_id", "class_id", as_of_ts(as_of).alias("booked_at"),
                    F.lit(CONFIRMED).alias("status"), F.lit(False).alias("attended")))


def reject_reasons(outcomes: DataFrame) -> DataFrame:
    """Requests, members and classes per admission outcome."""
    return (outcomes.groupBy(F.col("outcome").alias("reason"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("member_id").alias("members"),
                 F.count_distinct("class_id").alias("classes"))
            .orderBy(F.desc("requests"), "reason"))


def channel_outcomes(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Admission outcomes per request channel, with each outcome's share of the channel."""
    channels = distinct_seq(requests).select("seq", "channel")
    per = (outcomes.join(channels, "seq").groupBy("channel", "outcome")
           .agg(F.count(F.lit(1)).alias("requests")))
    # One row per (channel, outcome): a handful of rows reach this window.
    total = F.sum("requests").over(Window.partitionBy("channel"))
    return (per.withColumn("share", F.lit(100.0) * F.col("requests") / total)
            .orderBy("channel", F.desc("requests"), "outcome"))


def assign_ids(batch: DataFrame, existing: DataFrame, id_col: str) -> DataFrame:
    """New dense ids above every id used before, increasing in seq order."""
    return dense_ids(distinct_seq(batch).select("seq"), "seq", high_water_mark(existing, id_col))


ADMIT_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, member_id, class_id FROM booking_request),
f AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM subscription s WHERE s.member_id = r.member_id AND s.status = 'activa'
            AND s.end_date >= DATE '2025-11-15') AS eligible,
    EXISTS (SELECT 1 FROM gym_member m WHERE m.member_id = r.member_id)
      AND EXISTS (SELECT 1 FROM class_session c WHERE c.class_id = r.class_id) AS known,
    NOT EXISTS (SELECT 1 FROM booking b WHERE b.member_id = r.member_id AND b.class_id = r.class_id)
      AND NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.member_id = r.member_id AND r2.class_id = r.class_id
                      AND r2.seq < r.seq) AS fresh,
    (SELECT capacity FROM class_session c WHERE c.class_id = r.class_id) AS capacity,
    (SELECT count(*) FROM booking b WHERE b.class_id = r.class_id AND b.status = 'confirmada') AS confirmed
  FROM r),
g AS (SELECT *, eligible AND known AND fresh AS candidate FROM f),
h AS (SELECT *, confirmed + coalesce(sum(CASE WHEN candidate THEN 1 ELSE 0 END) OVER (
        PARTITION BY class_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken FROM g),
o AS (SELECT seq, member_id, class_id,
        CASE WHEN NOT eligible THEN 'no_subscription' WHEN NOT known THEN 'missing_parent'
             WHEN taken >= capacity THEN 'class_full' WHEN NOT candidate THEN 'duplicate'
             ELSE 'accepted' END AS outcome FROM h)
SELECT seq, member_id, class_id, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT coalesce(max(booking_id), 0) FROM booking)
            + row_number() OVER (PARTITION BY outcome = 'accepted' ORDER BY seq) END AS booking_id
FROM o"""
REJECT_REASONS_SQL = f"""
SELECT outcome AS reason, count(*) AS requests, count(DISTINCT member_id) AS members,
       count(DISTINCT class_id) AS classes
FROM ({ADMIT_BOOKINGS_SQL}) GROUP BY outcome"""
ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(booking_id), 0) FROM booking) + row_number() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq FROM booking_request)"""
CHANNEL_OUTCOMES_SQL = f"""
WITH o AS ({ADMIT_BOOKINGS_SQL}),
c AS (SELECT DISTINCT ON (seq) seq, channel FROM booking_request ORDER BY seq),
g AS (SELECT c.channel, o.outcome, count(*) AS requests FROM o JOIN c USING (seq) GROUP BY 1, 2)
SELECT channel, outcome, requests, 100.0 * requests / sum(requests) OVER (PARTITION BY channel) AS share FROM g"""
