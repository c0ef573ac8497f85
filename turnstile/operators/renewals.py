"""Renewal on payment: each accepted desk payment buys the member one more plan term.

Payments are routed to the member's current subscription first (see
`writes.route_payments`). The k-th accepted payment of a member in the batch (by seq)
adds a subscription on the same plan covering
[end + (k-1) * months, end + k * months), with the same surplus-day rule as new
subscriptions, so renewals chain without gaps or overlaps. The closed form avoids
walking the chain one term at a time, and k is a bucketed running count per member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import add_months_rollover
from turnstile.model import ACTIVE, AS_OF, SCHEMAS, Tables, WriteResult
from turnstile.operators.ids import dense_ids, high_water_mark, running_count
from turnstile.operators.writes import route_payments

RENEWAL_COLUMNS = ["seq", "payment_id", "member_id", "renewed_subscription_id", "subscription_id", "plan_id",
                   "start_date", "end_date"]


def renew_on_payment(t: Tables, intake: DataFrame, as_of: dt.datetime = AS_OF) -> tuple[WriteResult, Tables]:
    """Route desk payments, then add one renewal subscription per accepted payment.

    Returns the payment write result and the tables with both new snapshots applied.
    """
    routed = route_payments(t, intake, as_of)
    paid = routed.accepted.select("seq", "payment_id", "member_id",
                                  F.col("subscription_id").alias("renewed_subscription_id"))
    current = t.subscription.select(F.col("subscription_id").alias("renewed_subscription_id"), "plan_id",
                                    F.col("end_date").alias("current_end"))
    months = t.membership_plan.select("plan_id", "months")
    ranked = running_count(paid.join(current, "renewed_subscription_id").join(months, "plan_id"),
                           ["member_id"], "seq", out="earlier")
    terms = ranked.withColumns({
        "start_date": add_months_rollover("current_end", F.col("months") * F.col("earlier")),
        "end_date": add_months_rollover("current_end", F.col("months") * (F.col("earlier") + 1))})
    renewals = dense_ids(terms, "seq", high_water_mark(t.subscription, "subscription_id"), out="subscription_id")
    new_subs = renewals.select("subscription_id", "member_id", "plan_id", "start_date", "end_date",
                               F.lit(ACTIVE).alias("status"))
    tables = t.replace(payment=routed.table,
                       subscription=t.subscription.unionByName(new_subs.select(*SCHEMAS["subscription"].fieldNames())))
    result = WriteResult(tables.subscription, renewals.select(*RENEWAL_COLUMNS), routed.rejected)
    return result, tables
