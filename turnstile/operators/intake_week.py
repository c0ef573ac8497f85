"""A week's intake, applied to the stored tables as one change."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.model import AS_OF, PRIMARY_KEYS, SCHEMAS, Tables
from turnstile.operators import admission, changes, writes
from turnstile.operators.ids import high_water_mark
from turnstile.sources.scratch import Scratch

CHANGED = ("gym_member", "class_session", "booking")
ADDED_TO = ("subscription", "payment")  # whose stored rows stay as they are


def apply_intake(t: Tables, intake: Callable[[str], DataFrame], scratch: Scratch,
                 as_of: dt.datetime = AS_OF) -> tuple[Tables, dict[str, DataFrame]]:
    """The tables after all batches, and the rows that each step set aside, by the step's name.

    `intake` gives a batch by its name. New members come first, then edits and deletions of members, subscriptions,
    payments, cancellations, changes of classes and bookings, each on the tables that the steps before left: a new
    subscription lets its member pay and book, and a cancelled booking frees its seat. A table is written to `scratch` once
    its stored rows have changed, before the next step reads it. Rows that are only added stay apart from the stored
    ones. The tables and the refused rows can be read as long as `scratch` is there.
    """
    forms = intake("member_form")
    registered = writes.register_members(t, forms)
    t = t.replace(gym_member=registered.table)
    updated = writes.update_members(t, forms)
    # Edits and deletions go by member, so their rows are brought together and written once for both.
    t = t.replace(gym_member=scratch.keep(writes.soft_delete_members(t.replace(gym_member=updated.table), forms), "members"))
    subscribed = writes.create_subscriptions(t, intake("subscription_request"))
    t = t.replace(subscription=subscribed.table)
    paid = writes.route_payments(t, intake("payment_intake"), as_of)
    t = t.replace(payment=paid.table)
    decisions = scratch.keep(changes.decide_cancellations(t, intake("booking_cancellation")), "cancellations")
    t = t.replace(booking=scratch.keep(changes.without_cancelled(t, decisions), "bookings"))
    classes, bad_edits = changes.edit_classes(t, intake("class_edit"))
    t = t.replace(class_session=scratch.keep(classes, "classes"))
    outcomes = admission.admit_bookings(t, intake("booking_request"), as_of, scratch=scratch)
    added = scratch.keep(admission.new_bookings(outcomes, as_of), "new-bookings")
    t = t.replace(booking=t.booking.unionByName(added))

    refused = {step: result.rejected.select(*(c for c in batch.columns if c in result.rejected.columns), "reasons")
               for step, result, batch in (("register_members", registered, forms), ("update_members", updated, forms),
                                           ("create_subscriptions", subscribed, intake("subscription_request")),
                                           ("route_payments", paid, intake("payment_intake")))}
    return t, refused | {"cancel_bookings": decisions.where("outcome != 'accepted'"), "edit_classes": bad_edits,
                         "admit_bookings": outcomes.where("outcome != 'accepted'")}


def added_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """The new rows of a table, whose ids are above all earlier ones."""
    return after.where(F.col(PRIMARY_KEYS[name]) > high_water_mark(before, PRIMARY_KEYS[name]))


def count_added(name: str, before: DataFrame, added: DataFrame) -> DataFrame:
    """What count_changes tells, for a table that only got more rows."""
    counts = before.agg(F.count("*").alias("rows_before")).join(added.agg(F.count("*").alias("rows_added")))
    return counts.select(F.lit(name).alias("table_name"), "rows_before", "rows_added", F.lit(0).cast("long").alias("rows_changed"),
                         (F.col("rows_before") + F.col("rows_added")).alias("rows_after"))


def count_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with a table's rows before and after, rows added, and earlier rows with any other value now.

    Rows meet by their key and are compared by 64-bit hashes of their values, so no values move between tasks.
    """
    key, columns = PRIMARY_KEYS[name], SCHEMAS[name].fieldNames()
    # A hash leaves out nulls, so it must also tell where they are.
    values = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    old = before.select(F.col(key).alias("old_key"), values.alias("old"))
    new = after.select(F.col(key).alias("new_key"), values.alias("new"))
    both = old.join(new, F.col("old_key") == F.col("new_key"), "full")
    stored, there = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(stored).alias("rows_before"), F.count_if(~stored).alias("rows_added"),
                    F.count_if(stored & there & (F.col("old") != F.col("new"))).alias("rows_changed"),
                    F.count_if(there).alias("rows_after")).select(F.lit(name).alias("table_name"), "*")
