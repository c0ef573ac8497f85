"""First-come booking admission that also enforces each member's monthly class limit.

With the limit, a request's fate depends on earlier acceptances both in its class (seats)
and in its member's month (slots), and those depend on other classes in turn, so there
is no single-pass bulk form. Taking the earliest request first is a stable matching, though,
and the batch is resolved exactly as one, in rounds over the requests not yet turned away:

* each member's month asks for its earliest requests, as many as it has slots;
* a class with earlier askers for all its seats turns a request away for good, whether that one
  asked yet or not, because the askers of a class only ever get earlier.

Each turned-away request moves a later one of its month up, which the next round looks at. When no
class turns anyone away, those who ask are in. Chains of such moves are short, so a few rounds settle
large batches; each round's requests are written as a table on the shared folder and read
back, which keeps every round's plan as small as the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.model import AS_OF, CONFIRMED, Tables
from turnstile.operators.admission import first_of_its_pair, with_booking_ids, with_stored_bookings
from turnstile.operators.classes import confirmed_counts
from turnstile.operators.ids import running_sums
from turnstile.operators.quality import valid_subscription_counts
from turnstile.operators.subscriptions import current_subscription_any_plan, plans
from turnstile.sources.scratch import Scratch


def _static(t: Tables, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    eligible = valid_subscription_counts(t, as_of).select("member_id", F.lit(True).alias("eligible"))
    members = t.gym_member.select("member_id").distinct().withColumn("member_known", F.lit(True))
    classes = (t.class_session.select("class_id", "capacity", F.trunc(F.to_date("starts_at"), "MM").alias("month"))
               .join(confirmed_counts(t.booking), "class_id", "left")
               .withColumn("class_known", F.lit(True)))
    limit = (current_subscription_any_plan(t, as_of).join(plans(t, "class_limit"), "plan_id")
             .select("member_id", "class_limit"))
    stored_month = F.count_if(F.col("stored_status") == CONFIRMED).over(Window.partitionBy("member_id", "month"))
    # The month of a class comes first, so that all that depends on the member is found where the member's rows are.
    out = (with_stored_bookings(t, requests).join(classes, "class_id", "left").repartition("member_id")
           .join(eligible, "member_id", "left").join(members, "member_id", "left").join(limit, "member_id", "left")
           .withColumns({"fresh": first_of_its_pair(), "stored_month": stored_month}).where("seq is not null")
           .select("seq", "member_id", "class_id", "month", "class_limit",
                   F.coalesce("eligible", F.lit(False)).alias("eligible"),
                   (F.coalesce("member_known", F.lit(False)) & F.coalesce("class_known", F.lit(False))).alias("known"),
                   "fresh", (F.col("capacity") - F.coalesce("confirmed", F.lit(0))).alias("seats"),
                   (F.col("class_limit") - F.col("stored_month")).alias("slots")))
    return out.withColumn("candidate", F.col("eligible") & F.col("known") & F.col("fresh"))


def _round(left: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Add whether each request is among those that its member's month asks for, and whether its class turns it away."""
    ranked = running_sums(left, ["member_id", "month"], "seq", {"before": F.lit(True)})
    asking = scratch.keep(ranked.withColumn("asks", F.col("slots").isNull() | (F.col("before") < F.col("slots")))
                          .drop("before"), f"{name}-asking")
    return scratch.keep(running_sums(asking, ["class_id"], "seq", {"ahead": F.col("asks")})
                        .withColumn("turned_away", F.col("ahead") >= F.col("seats")).drop("ahead"), name)


def _settle(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Every accepted candidate."""
    left, rounds = candidates.select("seq", "member_id", "class_id", "month", "seats", "slots"), 0
    while True:
        rounds += 1
        step = _round(left, scratch, f"round-{rounds}")
        if step.where("turned_away").isEmpty():
            return step.where("asks")
        left = step.where("not turned_away").drop("asks", "turned_away")


def admit_bookings_with_class_limit(t: Tables, requests: DataFrame, as_of: dt.datetime = AS_OF,
                                    scratch: Scratch | None = None) -> DataFrame:
    """Outcome per distinct seq: no_subscription, missing_parent, class_full, duplicate,
    class_limit or accepted, with booking ids for the accepted."""
    scratch = scratch or Scratch(requests.sparkSession, "class_limit_admission")
    static = scratch.keep(_static(t, requests, as_of), "static")
    accepted = _settle(static.where("candidate"), scratch)
    # Nobody is accepted beyond the last seat or slot, so a class or a month is used up from its last acceptance on.
    by_class = accepted.groupBy("class_id").agg(F.count(F.lit(1)).alias("taken"), F.max("seq").alias("last_taken"))
    by_month = accepted.groupBy("member_id", "month").agg(F.count(F.lit(1)).alias("used"), F.max("seq").alias("last_used"))
    ended = static.join(by_class, "class_id", "left").join(by_month, ["member_id", "month"], "left")
    full = (F.col("seats") <= 0) | ((F.col("taken") >= F.col("seats")) & (F.col("seq") > F.col("last_taken")))
    used_up = (F.col("slots") <= 0) | ((F.col("used") >= F.col("slots")) & (F.col("seq") > F.col("last_used")))
    outcome = (F.when(~F.col("eligible"), "no_subscription")
               .when(~F.col("known"), "missing_parent")
               .when(full, "class_full")
               .when(~F.col("fresh"), "duplicate")
               .when(used_up, "class_limit")
               .otherwise("accepted"))
    decided = scratch.keep(ended.withColumn("outcome", outcome).select("seq", "member_id", "class_id", "outcome"),
                           "decided")
    return with_booking_ids(t, decided)
