"""Payment history, the filtered payment report and revenue figures.

Money is summed as exact decimals. The payment report takes the newest N history rows
first and filters them afterwards, so its totals describe only those N rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import month_bounds, month_start
from turnstile.functions.money import money_label
from turnstile.functions.text import full_name
from turnstile.model import AS_OF, COMPLETED, DECLINED, PENDING, SUM_MONEY, Tables
from turnstile.operators.subscriptions import current_subscription_any_plan, plans

HISTORY_COLUMNS = ["payment_id", "national_id", "member_name", "plan_name", "paid_on", "amount",
                   "method", "status"]


def _newest_first():
    return (F.desc("paid_on"), F.desc("payment_id"))


def _history(t: Tables, payments: DataFrame | None = None) -> DataFrame:
    payments = t.payment if payments is None else payments
    subs = t.subscription.select("subscription_id", "member_id", "plan_id")
    members = t.gym_member.select("member_id", "national_id", full_name().alias("member_name"))
    return (payments.join(subs, "subscription_id").join(members, "member_id")
            .join(plans(t, "plan_name"), "plan_id"))


def payment_history(t: Tables) -> DataFrame:
    """Every payment, any status, whose subscription, member and plan exist; newest first."""
    return _history(t).select(*HISTORY_COLUMNS).orderBy(*_newest_first())


def recent_payments(t: Tables, n: int | None = 100) -> DataFrame:
    """The newest n history rows; None gives the whole history.

    Payments are first cut to those whose subscription, member and plan exist, carrying only
    their ids and date; names and the other columns are added to the newest n.
    """
    rows = t.payment
    if n:
        subs = (t.subscription.join(t.gym_member.select("member_id"), "member_id", "left_semi")
                .join(t.membership_plan.select("plan_id"), "plan_id", "left_semi"))
        key = ["payment_id", "subscription_id", "paid_on"]
        newest = (rows.select(*key).join(subs.select("subscription_id"), "subscription_id", "left_semi")
                  .orderBy(*_newest_first()).limit(n))
        rows = rows.join(newest, key, "left_semi")
    history = _history(t, rows).select(*HISTORY_COLUMNS).orderBy(*_newest_first())
    return history.limit(n) if n else history


def payment_filter(t: Tables, as_of: dt.datetime = AS_OF, limit: int | None = 100,
                   methods: Sequence[str] = (), date_from: dt.date | None = None,
                   date_to: dt.date | None = None) -> DataFrame:
    """Newest `limit` history rows, then kept by method list (empty = all) and inclusive dates.

    Dates default to 1 January of as_of's year through as_of's date. The filter stays above
    the limit on purpose: the report describes the newest rows, not the newest matches.
    """
    date_from = date_from or as_of.date().replace(month=1, day=1)
    date_to = date_to or as_of.date()
    rows = recent_payments(t, limit)
    cond = F.col("paid_on").between(F.lit(date_from), F.lit(date_to))
    if methods:
        cond = cond & F.col("method").isin(list(methods))
    return rows.where(cond).orderBy(*_newest_first())


def payment_kpis(report: DataFrame) -> DataFrame:
    """Count, exact sum, mean (2 decimals, half up) and most used method of a report.

    Ties for the most used method go to the alphabetically first. Empty gives 0, 0, 0, 'N/A'.
    """
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY)
    n = F.count(F.lit(1))
    return report.agg(
        n.alias("payments"),
        total.alias("total"),
        F.coalesce(F.round(F.try_divide(F.sum("amount"), n), 2), F.lit(0)).cast(SUM_MONEY).alias("mean"),
        F.coalesce(F.mode("method", True), F.lit("N/A")).alias("top_method"))


def payment_breakdown(report: DataFrame) -> DataFrame:
    """Per method of a report: exact sum and count of non-NULL amounts, by method name."""
    return (report.groupBy("method")
            .agg(F.sum("amount").cast(SUM_MONEY).alias("total"), F.count("amount").alias("payments"))
            .orderBy("method"))


def month_revenue(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Completed payments with paid_on anywhere in as_of's calendar month (later days too)."""
    first, nxt = month_bounds(as_of)
    rows = t.payment.where((F.col("status") == COMPLETED) & (F.col("paid_on") >= F.lit(first))
                           & (F.col("paid_on") < F.lit(nxt)))
    return rows.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY).alias("revenue"))


def payment_method_stats(t: Tables) -> DataFrame:
    """Per method over all completed payments: count, exact sum and mean."""
    return (t.payment.where(F.col("status") == COMPLETED).groupBy("method")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(SUM_MONEY).alias("total"))
            .withColumn("mean", F.col("total").cast("double") / F.col("payments"))
            .orderBy(F.desc("total"), "method"))


def recent_method_totals(t: Tables, n: int = 100) -> DataFrame:
    """Per method over the newest n history rows of any status, for the dashboard chart."""
    return (recent_payments(t, n).groupBy("method")
            .agg(F.sum("amount").cast(SUM_MONEY).alias("total"), F.count(F.lit(1)).alias("payments"))
            .orderBy(F.desc("total"), "method"))


def monthly_revenue_by_plan(t: Tables) -> DataFrame:
    """Completed revenue per calendar month and plan over the whole history.

    Payments are aggregated per (month, subscription plan) before the plan names are
    attached, so the name lookup touches one row per group.
    """
    subs = t.subscription.select("subscription_id", "plan_id")
    per = (t.payment.where(F.col("status") == COMPLETED).join(subs, "subscription_id")
           .groupBy(month_start("paid_on").alias("month"), "plan_id")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(SUM_MONEY).alias("revenue")))
    return (per.join(plans(t, "plan_name"), "plan_id", "left")
            .select("month", "plan_id", "plan_name", "payments", "revenue")
            .orderBy("month", "plan_id"))


def overdue_payments(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Members whose current subscription has pending or declined payments and none completed."""
    current = (current_subscription_any_plan(t, as_of)
               .join(t.gym_member.select("member_id").distinct(), "member_id", "left_semi"))
    open_ = F.col("status").isin(PENDING, DECLINED)
    per_sub = (t.payment.join(current.select("subscription_id"), "subscription_id", "left_semi")
               .groupBy("subscription_id")
               .agg(F.count_if(open_).alias("open_payments"),
                    F.sum(F.when(open_, F.col("amount"))).cast(SUM_MONEY).alias("open_amount"),
                    F.min(F.when(open_, F.col("paid_on"))).alias("oldest_open"),
                    F.count_if(F.col("status") == COMPLETED).alias("completed")))
    return (current.join(per_sub, "subscription_id")
            .where((F.col("open_payments") > 0) & (F.col("completed") == 0))
            .select("member_id", "subscription_id", "open_payments", "open_amount", "oldest_open")
            .orderBy("member_id"))


def report_labels(t: Tables) -> DataFrame:
    """Export-ready labels for each payment history row."""
    return (_history(t).select(
        "payment_id",
        money_label("amount").alias("amount_label"),
        F.date_format("paid_on", "dd/MM/yyyy").alias("paid_label"),
        F.coalesce(F.col("member_name"), F.lit("-")).alias("member_label"),
        F.col("plan_name").alias("plan_label"),
        F.coalesce(F.col("receipt"), F.lit("-")).alias("receipt_label"))
        .orderBy("payment_id"))


_HISTORY = """
SELECT p.payment_id, m.national_id, m.first_name || ' ' || m.last_name AS member_name, pl.plan_name,
       p.paid_on, p.amount, p.method, p.status
FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
JOIN gym_member m ON m.member_id = s.member_id JOIN membership_plan pl ON pl.plan_id = s.plan_id"""
PAYMENT_HISTORY_SQL = f"{_HISTORY} ORDER BY p.paid_on DESC, p.payment_id DESC"
RECENT_PAYMENTS_SQL = f"{_HISTORY} ORDER BY p.paid_on DESC, p.payment_id DESC LIMIT 100"
PAYMENT_FILTER_SQL = f"""
SELECT * FROM ({RECENT_PAYMENTS_SQL})
WHERE paid_on BETWEEN DATE '2025-01-01' AND DATE '2025-11-15' ORDER BY paid_on DESC, payment_id DESC"""
PAYMENT_KPIS_SQL = f"""
WITH r AS ({PAYMENT_FILTER_SQL})
SELECT count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total,
       CAST(coalesce(round(sum(amount) / nullif(count(*), 0), 2), 0) AS DECIMAL(20,2)) AS mean,
       coalesce((SELECT method FROM r GROUP BY method ORDER BY count(*) DESC, method LIMIT 1), 'N/A') AS top_method
FROM r"""
PAYMENT_BREAKDOWN_SQL = f"""
SELECT method, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(amount) AS payments
FROM ({PAYMENT_FILTER_SQL}) GROUP BY method ORDER BY method"""
MONTH_REVENUE_SQL = """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue FROM payment
WHERE status = 'completado' AND year(paid_on) = 2025 AND month(paid_on) = 11"""
PAYMENT_METHOD_STATS_SQL = """
SELECT method, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM payment WHERE status = 'completado' GROUP BY method ORDER BY total DESC, method"""
RECENT_METHOD_TOTALS_SQL = f"""
SELECT method, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*) AS payments
FROM ({RECENT_PAYMENTS_SQL}) GROUP BY method"""
MONTHLY_REVENUE_BY_PLAN_SQL = """
SELECT date_trunc('month', p.paid_on)::DATE AS month, s.plan_id, pl.plan_name, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue
FROM payment p JOIN subscription s USING (subscription_id) LEFT JOIN membership_plan pl ON pl.plan_id = s.plan_id
WHERE p.status = 'completado'
GROUP BY 1, 2, 3"""
OVERDUE_PAYMENTS_SQL = """
WITH latest AS (SELECT s.* FROM subscription s
   WHERE s.end_date = (SELECT max(end_date) FROM subscription s2 WHERE s2.member_id = s.member_id)),
cur AS (SELECT member_id, max(subscription_id) AS subscription_id FROM latest
        WHERE status = 'activa' AND end_date >= DATE '2025-11-15'
          AND member_id IN (SELECT member_id FROM gym_member) GROUP BY member_id)
SELECT c.member_id, c.subscription_id,
       count(*) FILTER (WHERE p.status IN ('pendiente', 'rechazado')) AS open_payments,
       CAST(sum(p.amount) FILTER (WHERE p.status IN ('pendiente', 'rechazado')) AS DECIMAL(20,2)) AS open_amount,
       min(p.paid_on) FILTER (WHERE p.status IN ('pendiente', 'rechazado')) AS oldest_open
FROM cur c JOIN payment p ON p.subscription_id = c.subscription_id
GROUP BY c.member_id, c.subscription_id
HAVING count(*) FILTER (WHERE p.status IN ('pendiente', 'rechazado')) > 0
   AND count(*) FILTER (WHERE p.status = 'completado') = 0"""
REPORT_LABELS_SQL = """
SELECT p.payment_id,
       '$' || replace(format('{:,}', CAST(round_even(p.amount, 0) AS BIGINT)), ',', '.') AS amount_label,
       strftime(p.paid_on, '%d/%m/%Y') AS paid_label,
       coalesce(m.first_name || ' ' || m.last_name, '-') AS member_label,
       pl.plan_name AS plan_label, coalesce(p.receipt, '-') AS receipt_label
FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
JOIN gym_member m ON m.member_id = s.member_id JOIN membership_plan pl ON pl.plan_id = s.plan_id"""
