"""Named jobs over a folder of stored tables: `job(spark, data_dir) -> DataFrame`.

Each job reads the tables it needs with their declared schemas and runs one report,
write or audit at the default `as_of`. Jobs that write new snapshots place them in a
fresh run folder under the shared folder (see `plans.session.shared_dir`) and return
the written result read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.model import INTAKE_SCHEMAS, Tables
from turnstile.operators import (admission, attendance, audits, availability, changes, class_limit, classes, cleaning,
                                 dashboard, forecast, intake_week, members, merging, movement, payments, quality,
                                 renewals, subscriptions, writes)
from turnstile.plans.session import new_run_dir
from turnstile.sources import storage
from turnstile.sources import tables as tables_io
from turnstile.sources.scratch import Scratch
from turnstile.sources.tables import distinct_seq, read_table
from turnstile.streaming import admission as stream_admission
from turnstile.streaming import requests as requests_stream


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.read(spark, data_dir)


# Classes and seats
def class_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class with its type and trainer names, by start time."""
    return classes.class_schedule(_t(spark, data_dir))


def class_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class with free seats = capacity minus confirmed bookings, not clamped at 0."""
    return classes.class_availability(_t(spark, data_dir))


def upcoming_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes starting at or after as_of, soonest first; a limit of None or 0 means all."""
    return classes.upcoming_classes(_t(spark, data_dir))


def bookable_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upcoming classes with at least one free seat."""
    return classes.bookable_classes(_t(spark, data_dir))


def past_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes that started before as_of, most recent first; a class in progress is past."""
    return classes.past_classes(_t(spark, data_dir))


def low_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upcoming classes with three or fewer free seats, full and overbooked ones included."""
    return classes.low_capacity_alerts(_t(spark, data_dir))


def alert_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts split into 'full' (no free seat) and 'low' (1 to 3), each tier's size and first classes."""
    return classes.alert_tiers(_t(spark, data_dir))


def class_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes whose name, trainer or type contains the term, or whose name or trainer is similar."""
    return classes.class_search(_t(spark, data_dir))


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class list as export-ready text."""
    return classes.class_labels(_t(spark, data_dir))


def check_class_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form rules broken by next week's class requests, before they are scheduled."""
    requests = writes.next_week_requests(_t(spark, data_dir))
    return classes.check_class_forms(requests)


def record_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark past confirmed bookings from the check-in log; writes the new bookings and unmatched check-ins."""
    t = _t(spark, data_dir)
    run = new_run_dir(spark, "record_attendance")
    table, unmatched = attendance.record_attendance(t, read_table(spark, data_dir, "check_in"))
    unmatched.write.parquet(os.path.join(run, "unmatched.parquet"))
    storage.write_tables(spark, {"booking": table}, run)
    return read_table(spark, run, "booking")


def cancel_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide requests to cancel bookings; writes the new bookings and the refused requests."""
    t = _t(spark, data_dir)
    run = new_run_dir(spark, "cancel_bookings")
    path = os.path.join(run, "decisions.parquet")
    changes.decide_cancellations(t, read_table(spark, data_dir, "booking_cancellation")).write.parquet(path)
    decisions = spark.read.parquet(path)
    decisions.where("outcome != 'accepted'").write.parquet(os.path.join(run, "refused.parquet"))
    storage.write_tables(spark, {"booking": changes.without_cancelled(t, decisions)}, run)
    return decisions


def edit_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change the start, trainer or capacity of classes; writes the new classes and the rejected edits."""
    run = new_run_dir(spark, "edit_classes")
    table, rejected = changes.edit_classes(_t(spark, data_dir), read_table(spark, data_dir, "class_edit"))
    rejected.write.parquet(os.path.join(run, "rejected.parquet"))
    storage.write_tables(spark, {"class_session": table}, run)
    return read_table(spark, run, "class_session")


def membership_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who joined, came back and left in each month up to the last full one."""
    return movement.membership_movement(_t(spark, data_dir))


def trainer_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each trainer is free over the next seven days."""
    return availability.trainer_availability(_t(spark, data_dir))


def renewal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewals and income to expect this month per plan, from how often it was renewed over the past year."""
    return forecast.renewal_forecast(_t(spark, data_dir))


def member_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's memberships, payments and booked classes, newest first."""
    return members.member_timeline(_t(spark, data_dir))


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge people registered more than once; writes the report and the three new tables."""
    run = new_run_dir(spark, "merge_duplicate_members")
    report, after = merging.merge_duplicate_members(_t(spark, data_dir))
    path = os.path.join(run, "merged.parquet")
    report.write.parquet(path)
    storage.write_tables(spark, {n: after.get(n) for n in ("gym_member", "subscription", "booking")}, run)
    return spark.read.parquet(path)


def apply_intake_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a week's intake as one change: five new tables, complete once their manifest is there, and the refused rows."""
    t = _t(spark, data_dir)
    run = new_run_dir(spark, "apply_intake_week")
    scratch = Scratch(spark, "apply_intake_week")
    after, refused = intake_week.apply_intake(t, lambda name: read_table(spark, data_dir, name), scratch)
    for step, rows in refused.items():
        rows.write.parquet(os.path.join(run, "refused", f"{step}.parquet"))
    added = {name: intake_week.added_rows(name, t.get(name), after.get(name)) for name in intake_week.ADDED_TO}
    storage.write_tables(spark, {name: after.get(name) for name in intake_week.CHANGED}, run, added, data_dir)
    scratch.drop()
    written = storage.read_snapshot(spark, run)
    changes_path = os.path.join(run, "changes.parquet")
    for name in intake_week.CHANGED:
        intake_week.count_changes(name, t.get(name), written.get(name)).write.mode("append").parquet(changes_path)
    for name in intake_week.ADDED_TO:
        intake_week.count_added(name, t.get(name), read_table(spark, run, name)).write.mode("append").parquet(changes_path)
    return spark.read.parquet(changes_path)


def trainer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trainers by last then first name, folding only ASCII capitals."""
    return classes.trainer_directory(_t(spark, data_dir))


def class_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All class types by name, folding only ASCII capitals."""
    return classes.class_type_catalog(_t(spark, data_dir))


def class_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type over all classes: number of classes, mean minutes and total seats."""
    return classes.class_type_stats(_t(spark, data_dir))


def attendance_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per past class: confirmed bookings, attended ones and their ratio."""
    return classes.attendance_by_class(_t(spark, data_dir))


def class_popularity_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed bookings per class type and start hour, densely ranked (1 = busiest)."""
    return classes.class_popularity_peak_hours(_t(spark, data_dir))


def classes_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes starting on the date of as_of, finished ones included."""
    return classes.classes_today(_t(spark, data_dir))


def trainer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trainer rows; there is no activity test."""
    return classes.trainer_count(_t(spark, data_dir))


def bookings_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed bookings whose class starts on as_of's date, whenever they were made."""
    return classes.bookings_today(_t(spark, data_dir))


def upcoming_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of upcoming classes per class type."""
    return classes.upcoming_type_share(_t(spark, data_dir))


def occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats taken over seats offered, in percent, across all upcoming classes."""
    return classes.occupancy_rate(_t(spark, data_dir))


def upcoming_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over the next n classes: count, full, low, occupancy, distinct types and trainers."""
    return classes.upcoming_summary(_t(spark, data_dir))


# Members
def member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed members by last then first name, folding only ASCII capitals."""
    return members.member_directory(_t(spark, data_dir))


def member_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first n rows of the member directory, for the dashboard."""
    return members.member_preview(_t(spark, data_dir))


def member_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members found by the national ids typed in the member forms."""
    forms = read_table(spark, data_dir, "member_form")
    return members.member_lookup(_t(spark, data_dir), forms)


def contact_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed members, and how many have a phone and an address (empty counts as missing)."""
    return members.contact_completeness(_t(spark, data_dir))


def masked_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed members with national id and phone masked but for their last characters."""
    return members.masked_member_listing(_t(spark, data_dir))


# Subscriptions
def latest_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, every subscription whose end date is the member's greatest (ties kept)."""
    return subscriptions.latest_subscription(_t(spark, data_dir))


def active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest subscriptions that are 'activa' and unexpired; soft-deleted members included."""
    return subscriptions.active_members(_t(spark, data_dir))


def inactive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest subscriptions expired by status or by date. Not the complement of the active."""
    return subscriptions.inactive_members(_t(spark, data_dir))


def active_member_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the active list, so a member with tied latest subscriptions counts twice."""
    return subscriptions.active_member_count(_t(spark, data_dir))


def current_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one current subscription per member: among the latest rows that are valid."""
    return subscriptions.current_subscription(_t(spark, data_dir))


def expiring_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n soonest subscriptions of any status ending within the next `days` days."""
    return subscriptions.expiring_subscriptions(_t(spark, data_dir))


def expiry_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the 7-day expiry list (at most 50) and its first entries."""
    return subscriptions.expiry_digest(_t(spark, data_dir))


def plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan catalog, dearest first."""
    return subscriptions.plan_catalog(_t(spark, data_dir))


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscription with a known plan, per member, latest end first."""
    return subscriptions.subscription_history(_t(spark, data_dir))


def renewals_due_this_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest, non-cancelled subscriptions ending in as_of's calendar month."""
    return subscriptions.renewals_due_this_month(_t(spark, data_dir))


def member_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member row: listed, in the active list, in the inactive list, able to book."""
    return subscriptions.member_status_snapshot(_t(spark, data_dir))


# Payments
def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment, any status, whose subscription, member and plan exist; newest first."""
    return payments.payment_history(_t(spark, data_dir))


def recent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest n history rows; None gives the whole history."""
    return payments.recent_payments(_t(spark, data_dir))


def payment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest `limit` history rows, then kept by method list (empty = all) and inclusive dates."""
    return payments.payment_filter(_t(spark, data_dir))


def payment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, mean and most used method of the default payment report."""
    return payments.payment_kpis(payments.payment_filter(_t(spark, data_dir)))


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method totals of the default payment report."""
    return payments.payment_breakdown(payments.payment_filter(_t(spark, data_dir)))


def month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed payments with paid_on anywhere in as_of's calendar month (later days too)."""
    return payments.month_revenue(_t(spark, data_dir))


def payment_method_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method over all completed payments: count, exact sum and mean."""
    return payments.payment_method_stats(_t(spark, data_dir))


def recent_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method over the newest n history rows of any status, for the dashboard chart."""
    return payments.recent_method_totals(_t(spark, data_dir))


def monthly_revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per calendar month and plan over the whole history."""
    return payments.monthly_revenue_by_plan(_t(spark, data_dir))


def overdue_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose current subscription has pending or declined payments and none completed."""
    return payments.overdue_payments(_t(spark, data_dir))


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-ready labels for each payment history row."""
    return payments.report_labels(_t(spark, data_dir))


# Dashboard
def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active members, classes today, month revenue, trainers, bookings today and upcoming."""
    return dashboard.dashboard_kpis(_t(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings made and classes scheduled on each of the last seven days."""
    return dashboard.daily_activity(spark, _t(spark, data_dir))


# Data quality
def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored row and required column that is NULL (empty text passes)."""
    return quality.check_required(_t(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored row and value rule it breaks."""
    return quality.check_domains(_t(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unique key and value held by more than one row (NULLs ignored)."""
    return quality.check_unique(_t(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per child row and reference whose parent row is missing."""
    return quality.check_foreign_keys(_t(spark, data_dir))


def check_trainer_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainers whose birth date is today or later."""
    return quality.check_trainer_birth_date(_t(spark, data_dir))


def check_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes whose confirmed bookings exceed their capacity."""
    return quality.check_capacity(_t(spark, data_dir))


def check_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each member asking to book holds a valid subscription."""
    return quality.check_eligibility(_t(spark, data_dir), read_table(spark, data_dir, "booking_request"))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every violating row per rule to a quarantine folder, then the summary."""
    run = new_run_dir(spark, "data_quality_audit")
    found = quality.violations(_t(spark, data_dir))
    quarantine = os.path.join(run, "quarantine")
    found.write.partitionBy("table_name", "rule").parquet(quarantine)
    summary_path = os.path.join(run, "summary.parquet")
    quality.data_quality_summary(spark.read.schema(found.schema).parquet(quarantine)).write.parquet(summary_path)
    return spark.read.parquet(summary_path).select("table_name", "rule", "violations")


# Cleaning of member forms
def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member forms with text stripped and blank optional fields set to NULL."""
    return cleaning.normalize_records(distinct_seq(read_table(spark, data_dir, "member_form")))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed birth dates of member forms parsed, with unparseable text flagged."""
    return cleaning.coerce_types(distinct_seq(read_table(spark, data_dir, "member_form")))


def check_intake_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stricter intake rule each create or update form breaks."""
    return cleaning.check_intake_rules(distinct_seq(read_table(spark, data_dir, "member_form")))


# Booking admission
def _admission_run(spark: SparkSession, data_dir: str) -> str:
    """Decide every request once, then write outcomes, rejected rows and the new booking
    snapshot from that one written result."""
    t = _t(spark, data_dir)
    run = new_run_dir(spark, "admit_bookings")
    outcomes_path = os.path.join(run, "outcomes.parquet")
    scratch = Scratch(spark, "admit_bookings")
    admission.admit_bookings(t, read_table(spark, data_dir, "booking_request"), scratch=scratch).write.parquet(
        outcomes_path)
    scratch.drop()
    outcomes = spark.read.parquet(outcomes_path)
    outcomes.where(F.col("outcome") != "accepted").write.parquet(os.path.join(run, "rejected.parquet"))
    storage.append_rows(spark, data_dir, "booking", admission.new_bookings(outcomes), run)
    return outcomes_path


def admit_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-come admission of the booking requests; writes outcomes, rejects and the new bookings."""
    return spark.read.parquet(_admission_run(spark, data_dir))


def _small_result(spark: SparkSession, job: str, build) -> DataFrame:
    """Run `build(scratch)`, write its (small) result to a run folder, drop the scratch
    tables it used, and return the written result."""
    path = os.path.join(new_run_dir(spark, job), "result.parquet")
    scratch = Scratch(spark, job)
    build(scratch).write.parquet(path)
    scratch.drop()
    return spark.read.parquet(path)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, members and classes per booking admission outcome."""
    reqs = read_table(spark, data_dir, "booking_request")
    return _small_result(spark, "reject_reasons", lambda scratch: admission.reject_reasons(
        admission.admit_bookings(_t(spark, data_dir), reqs, scratch=scratch)))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense new booking ids for the distinct request seqs, above every id used so far."""
    return admission.assign_ids(read_table(spark, data_dir, "booking_request"),
                                read_table(spark, data_dir, "booking"), "booking_id")


# Validated writes
def _write_result(spark: SparkSession, data_dir: str, job: str, table: str, result, columns: list[str]) -> DataFrame:
    """Write outcomes and rejected rows, and a new snapshot that adds the accepted rows to the stored ones."""
    run = new_run_dir(spark, job)
    outcome_path = os.path.join(run, "outcomes.parquet")
    (result.accepted.select(*columns).unionByName(result.rejected.select(*columns))
     .write.parquet(outcome_path))
    result.rejected.select(*columns).write.parquet(os.path.join(run, "rejected.parquet"))
    storage.append_rows(spark, data_dir, table, result.extra["added"], run)
    return spark.read.parquet(outcome_path)


def register_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation forms in seq order: normalise, validate, reject taken national ids, append the rest."""
    result = writes.register_members(_t(spark, data_dir), read_table(spark, data_dir, "member_form"))
    return _write_result(spark, data_dir, "register_members", "gym_member", result, writes.REGISTER_COLUMNS)


def update_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit forms as an upsert of the seven personal fields; the last valid edit per member wins."""
    result = writes.update_members(_t(spark, data_dir), read_table(spark, data_dir, "member_form"))
    run = new_run_dir(spark, "update_members")
    result.rejected.select("seq", "member_id", "national_id", "reasons").write.parquet(
        os.path.join(run, "rejected.parquet"))
    storage.write_tables(spark, {"gym_member": result.table}, run)
    return read_table(spark, run, "gym_member")


def soft_delete_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the active flag of members named in delete forms; idempotent."""
    table = writes.soft_delete_members(_t(spark, data_dir), read_table(spark, data_dir, "member_form"))
    run = new_run_dir(spark, "soft_delete_members")
    storage.write_tables(spark, {"gym_member": table}, run)
    return read_table(spark, run, "gym_member")


def create_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, end date = start + plan months (surplus days carried forward), append."""
    result = writes.create_subscriptions(_t(spark, data_dir), read_table(spark, data_dir, "subscription_request"))
    return _write_result(spark, data_dir, "create_subscriptions", "subscription", result,
                         writes.SUBSCRIPTION_OUTCOME_COLUMNS)


def refresh_subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status from the end date: 'activa' if it ends on or after as_of's date, else 'vencida'."""
    table = writes.refresh_subscription_status(_t(spark, data_dir))
    run = new_run_dir(spark, "refresh_subscription_status")
    storage.write_tables(spark, {"subscription": table}, run)
    return read_table(spark, run, "subscription")


def record_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments given by subscription id: clean method and receipt, validate, append."""
    result = writes.record_payments(_t(spark, data_dir), read_table(spark, data_dir, "payment_intake"))
    return _write_result(spark, data_dir, "record_payments", "payment", result, writes.PAYMENT_OUTCOME_COLUMNS)


def route_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk payments by member: attach each to the member's current subscription."""
    result = writes.route_payments(_t(spark, data_dir), read_table(spark, data_dir, "payment_intake"))
    return _write_result(spark, data_dir, "route_payments", "payment", result, writes.ROUTE_OUTCOME_COLUMNS)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment submissions with the date and status they omit filled in."""
    return writes.apply_defaults(read_table(spark, data_dir, "payment_intake"))


def schedule_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate class requests (name, positive minutes and seats, known trainer and type), append."""
    t = _t(spark, data_dir)
    result = writes.schedule_classes(t, writes.next_week_requests(t))
    return _write_result(spark, data_dir, "schedule_classes", "class_session", result, writes.CLASS_OUTCOME_COLUMNS)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four shrunk tables together and report rows removed and remaining."""
    t = _t(spark, data_dir)
    after = writes.cascade_delete(t, read_table(spark, data_dir, "member_form"))
    run = new_run_dir(spark, "cascade_delete")
    names = ["gym_member", "subscription", "payment", "booking"]
    manifest = storage.write_tables(spark, {n: after.get(n) for n in names}, run)
    before = None
    for n in names:
        part = t.get(n).groupBy().count().select(F.lit(n).alias("table_name"), F.col("count").alias("stored"))
        before = part if before is None else before.unionByName(part)
    return (before.join(manifest, "table_name")
            .select("table_name", (F.col("stored") - F.col("row_count")).alias("removed"),
                    F.col("row_count").alias("remaining")))


def restrict_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every plan, trainer and class type: free to delete, or still in use."""
    return writes.restrict_delete(_t(spark, data_dir))


def cascade_key_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply (old_id, new_id) plan id changes to the plans and to every subscription."""
    t = _t(spark, data_dir)
    after = writes.cascade_key_update(t, writes.shifted_plan_ids(t))
    run = new_run_dir(spark, "cascade_key_update")
    storage.write_tables(spark, {"membership_plan": after.membership_plan, "subscription": after.subscription}, run)
    return read_table(spark, run, "subscription")


# Storage
def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and schema check per stored table."""
    return tables_io.load_tables(spark, data_dir)


def load_intake_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each intake batch without copies, set rows without seq aside, and report the counts."""
    run = new_run_dir(spark, "load_intake_batches")
    for name in INTAKE_SCHEMAS:
        tables_io.read_intake(spark, data_dir, name).write.parquet(tables_io.table_path(run, name))
        read_table(spark, data_dir, name).where("seq is null").write.parquet(
            os.path.join(run, "quarantine", f"{name}.parquet"))
    return tables_io.load_intake_batches(spark, data_dir)


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored dataset to a new folder and register the report views."""
    return storage.publish_dataset(spark, _t(spark, data_dir), new_run_dir(spark, "publish_dataset"))


def load_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the stored tables into a new target, parents first."""
    return storage.load_if_empty(spark, _t(spark, data_dir), new_run_dir(spark, "load_if_empty"))


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored tables to a new snapshot folder with a manifest."""
    return storage.snapshot_export(spark, _t(spark, data_dir), new_run_dir(spark, "snapshot_export"))


def rebase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset shifted to the new anchor day and list every moved value."""
    t = _t(spark, data_dir)
    old, new = dt.date(2025, 11, 15), dt.date(2026, 1, 1)
    run = new_run_dir(spark, "rebase_dates")
    storage.write_tables(spark, dict(storage.rebase_tables(t, (new - old).days).items()), run)
    return storage.rebase_changes(t, old, new)


# Audits
def subscription_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of non-cancelled subscriptions of one member whose [start, end) share a day."""
    return audits.subscription_overlap_audit(_t(spark, data_dir))


def trainer_clash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of classes of one trainer whose [start, start + minutes) overlap."""
    return audits.trainer_clash_audit(_t(spark, data_dir))


def class_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who booked more classes in a month than their plan's monthly limit."""
    return audits.class_limit_audit(_t(spark, data_dir))


def admit_bookings_with_class_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission with monthly class limits; writes the outcomes and the new booking snapshot."""
    t = _t(spark, data_dir)
    run = new_run_dir(spark, "admit_bookings_with_class_limit")
    outcomes_path = os.path.join(run, "outcomes.parquet")
    scratch = Scratch(spark, "admit_bookings_with_class_limit")
    class_limit.admit_bookings_with_class_limit(t, read_table(spark, data_dir, "booking_request"),
                                                scratch=scratch).write.parquet(outcomes_path)
    scratch.drop()
    outcomes = spark.read.parquet(outcomes_path)
    storage.append_rows(spark, data_dir, "booking", admission.new_bookings(outcomes), run)
    return outcomes


# Streams
def _stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """A table folder streams as is; a single-file table is named by a glob matching only it,
    since the file stream source lists folders."""
    path = tables_io.table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def _requests(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    return requests_stream.request_stream(spark, _stream_source(spark, data_dir, "booking_request"), files_per_batch)


def _all_windows(spark: SparkSession, job: str, result: DataFrame) -> DataFrame:
    """Write closed and open windows as one table in a folder of its own."""
    path = os.path.join(new_run_dir(spark, job), "windows.parquet")
    result.write.parquet(path)
    return spark.read.parquet(path)


def daily_activity_stream(spark: SparkSession, data_dir: str, stream_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Requests and members per day of request time, kept by a streaming query.

    Called again with the same `stream_dir`, it goes on after the last finished batch; so do the jobs below.
    """
    run = stream_dir or new_run_dir(spark, "daily_activity_stream")
    out = os.path.join(run, "daily_requests")
    stream = _requests(spark, data_dir, files_per_batch)
    requests_stream.run_to_table(requests_stream.daily_requests(stream), out, os.path.join(run, "checkpoint"))
    return _all_windows(spark, "daily_activity", requests_stream.daily_result(
        spark, out, read_table(spark, data_dir, "booking_request")))


def class_demand_stream(spark: SparkSession, data_dir: str, stream_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Requests and members per class and hour of request time, kept by a streaming query."""
    run = stream_dir or new_run_dir(spark, "class_demand_stream")
    out = os.path.join(run, "class_demand")
    stream = _requests(spark, data_dir, files_per_batch)
    requests_stream.run_to_table(requests_stream.hourly_class_demand(stream), out, os.path.join(run, "checkpoint"))
    return _all_windows(spark, "class_demand", requests_stream.hourly_result(
        spark, out, read_table(spark, data_dir, "booking_request")))


def admit_bookings_stream(spark: SparkSession, data_dir: str, stream_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """First-come admission applied micro-batch by micro-batch to the request stream."""
    t = _t(spark, data_dir)
    run = stream_dir or new_run_dir(spark, "admit_bookings_stream")
    state = os.path.join(run, "state")
    stream = _requests(spark, data_dir, files_per_batch)
    stream_admission.run_admission_stream(spark, t, stream, state, os.path.join(run, "checkpoint"))
    storage.write_tables(spark, {"booking": stream_admission.booking_table(spark, t, state)},
                         new_run_dir(spark, "admitted_bookings"))
    return stream_admission.admission_results(spark, state)


def renew_on_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record desk payments and renew the paid subscriptions; writes both new snapshots."""
    result, after = renewals.renew_on_payment(_t(spark, data_dir), read_table(spark, data_dir, "payment_intake"))
    run = new_run_dir(spark, "renew_on_payment")
    renewals_path = os.path.join(run, "renewals.parquet")
    result.accepted.write.parquet(renewals_path)
    storage.write_tables(spark, {"payment": after.payment, "subscription": after.subscription}, run)
    return spark.read.parquet(renewals_path)


# Operations views
def trainer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes, minutes, seats and bookings per trainer and month."""
    return classes.trainer_workload(_t(spark, data_dir))


def channel_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking admission outcomes per request channel."""
    reqs = read_table(spark, data_dir, "booking_request")
    return _small_result(spark, "channel_outcomes", lambda scratch: admission.channel_outcomes(
        admission.admit_bookings(_t(spark, data_dir), reqs, scratch=scratch), reqs))
