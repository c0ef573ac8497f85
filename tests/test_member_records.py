"""Merged members, free trainers, expected renewals, timelines and a week's intake, with values worked out by hand."""

import os

import pytest

from tests.builders import D, TS, booking, ctype, frame, klass, member, pay, plan, sub, tables, trainer
from turnstile.operators.audits import trainer_clash_audit
from turnstile.operators.availability import trainer_availability
from turnstile.operators.classes import class_labels
from turnstile.operators.forecast import renewal_forecast
from turnstile.operators.intake_week import apply_intake, count_changes
from turnstile.operators.members import member_timeline
from turnstile.operators.merging import merge_duplicate_members
from turnstile.plans.jobs import apply_intake_week
from turnstile.sources.scratch import Scratch
from turnstile.sources.storage import read_snapshot


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) if columns else tuple(r) for r in df.collect()), key=repr)


def test_members_with_one_national_id_become_one(spark):
    at = TS(2025, 11, 1)
    t = tables(
        spark,
        gym_member=[member(5, national_id="12.345.678-k", active=False), member(3, national_id="12345678K", active=False),
                    member(9, national_id="12345678-K"), member(1, national_id="--"), member(2, national_id="-"),
                    member(4, national_id="7-7")],
        subscription=[sub(1, 9, 1, D(2025, 1, 1), D(2025, 2, 1)), sub(2, 4, 1, D(2025, 1, 1), D(2025, 2, 1))],
        booking=[booking(1, 3, 7, at, "cancelada"), booking(2, 5, 7, at, "pendiente"), booking(4, 9, 7, at), booking(3, 9, 7, at),
                 booking(5, 5, 8, at, "cancelada"), booking(6, 4, 7, at), booking(7, 4, 7, at)])
    report, after = merge_duplicate_members(t)
    assert rows(report) == [(3, 3, True, 0, 1, 1), (5, 3, True, 0, 2, 1), (9, 3, True, 1, 2, 1)]
    assert rows(after.gym_member, "member_id", "national_id", "active") == [
        (1, "--", True), (2, "-", True), (3, "12345678K", True), (4, "7-7", True)]
    assert rows(after.subscription, "subscription_id", "member_id") == [(1, 3), (2, 4)]
    assert rows(after.booking, "booking_id", "member_id") == [(3, 3), (5, 3), (6, 4), (7, 4)]
    assert merge_duplicate_members(after)[0].count() == 0


def test_trainers_are_free_between_classes(spark):
    h = lambda day, hour, minute=0: TS(2025, 11, day, hour, minute)
    starts = [(1, h(15, 11), 90), (1, h(16, 10), 120), (1, h(16, 10, 30), 30), (1, h(16, 12), 60), (1, h(16, 12), 10),
              (1, h(22, 11, 30), 60), (2, h(14, 0), 20_000), (3, h(17, 9), 0), (3, h(15, 11), 60), (3, h(22, 12), 60), (99, h(17, 9), 60)]
    t = tables(spark, trainer=[trainer(1, "Eva", "Soto"), trainer(2, "Leo", "Paz"), trainer(3, "Ana", "Gil")],
               class_session=[klass(k, who, 1, at, minutes, 5) for k, (who, at, minutes) in enumerate(starts)])
    assert rows(trainer_availability(t)) == sorted([
        (1, "Eva Soto", h(15, 12, 30), h(16, 10), 1290), (1, "Eva Soto", h(16, 13), h(22, 11, 30), 8550),
        (3, "Ana Gil", h(15, 12), h(22, 12), 10080)], key=repr)


def test_renewals_follow_the_past_year(spark):
    ended = D(2025, 6, 30)
    t = tables(
        spark, gym_member=[member(k) for k in range(1, 9)], membership_plan=[plan(1, 100, 12), plan(2, 50, 1), plan(3, 10, 1)],
        subscription=[
            sub(1, 1, 1, D(2025, 1, 1), ended), sub(2, 1, 2, D(2025, 7, 30), D(2025, 11, 30), "cancelada"),  # 30 days later
            sub(3, 2, 1, D(2025, 1, 1), ended), sub(4, 2, 1, D(2025, 7, 31), D(2025, 11, 1)),  # 31 days later; due
            sub(5, 3, 1, D(2025, 1, 1), ended), sub(6, 3, 1, D(2025, 2, 1), ended),  # a tie renews nothing
            sub(7, 4, 1, D(2024, 1, 1), D(2024, 10, 15)), sub(8, 4, 1, D(2024, 1, 1), D(2025, 10, 16)),  # 396 and 30 days ago
            sub(9, 5, 2, D(2025, 1, 1), D(2025, 11, 15)), sub(10, 5, 2, D(2025, 1, 1), D(2025, 11, 15)),  # both due
            sub(11, 6, 1, D(2025, 1, 1), D(2025, 11, 10)), sub(12, 6, 1, D(2025, 1, 1), D(2025, 12, 1)),  # renewed already
            sub(13, 99, 1, D(2025, 1, 1), ended), sub(14, 7, 2, D(2025, 1, 1), ended, "cancelada")])
    assert rows(renewal_forecast(t)) == [
        (1, "Plan 1", 1, 4, 1, 0.25, 0.25, 25.0), (2, "Plan 2", 2, 0, 0, None, None, None),
        (3, "Plan 3", 0, 0, 0, None, None, None)]


def test_timeline_keeps_what_has_no_parent(spark):
    t = tables(spark, gym_member=[member(1, active=False), member(2)], membership_plan=[plan(1, 100, 1)],
               subscription=[sub(1, 1, 1, D(2025, 1, 1), D(2025, 2, 1)), sub(2, 1, 9, D(2025, 3, 1), D(2025, 4, 1)),
                             sub(3, 7, 1, D(2025, 1, 1), D(2025, 2, 1))],
               payment=[pay(1, 1, D(2025, 1, 1), 5, "webpay"), pay(2, 3, D(2025, 1, 1), 5, "webpay"), pay(3, 8, D(2025, 1, 1), 5, "webpay")],
               class_session=[klass(1, 1, 1, TS(2025, 5, 1, 9), 60, 5)],
               booking=[booking(1, 1, 1, TS(2025, 4, 1)), booking(2, 1, 8, TS(2025, 4, 1)), booking(3, 2, 1, TS(2025, 4, 1))])
    got = [(r.member_id, r.kind, r.record_id, r.happened_at, r.title) for r in member_timeline(t).collect()]
    assert got == [(1, "class", 1, TS(2025, 5, 1, 9), "Clase 1"), (1, "membership", 2, TS(2025, 3, 1), None),
                   (1, "membership", 1, TS(2025, 1, 1), "Plan 1"), (1, "payment", 1, TS(2025, 1, 1), "Plan 1"),
                   (1, "class", 2, None, None), (2, "class", 3, TS(2025, 5, 1, 9), "Clase 1")]


@pytest.fixture
def week(spark):
    soon = TS(2025, 11, 20, 9)
    form = dict(first_name="Eva", last_name="Soto", birth_date="1990-05-01", submitted_at=soon)
    batches = {
        "member_form": [dict(seq=1, action="create", national_id="55555555-5", **form), dict(seq=2, action="delete", member_id=2),
                        dict(seq=3, action="create", national_id=None, **form)],
        "subscription_request": [dict(seq=1, member_id=1, plan_id=1, start_date=D(2025, 11, 15), status="activa")],
        "payment_intake": [dict(seq=1, member_id=1, method="webpay"), dict(seq=2, member_id=2, method="webpay")],
        "booking_request": [dict(seq=k, member_id=m, class_id=1, requested_at=soon, channel="app") for k, m in ((1, 1), (2, 3))],
    }
    logs = {"booking_cancellation": spark.createDataFrame([(1, 1, TS(2025, 11, 16))], "seq long, booking_id long, requested_at timestamp_ntz"),
            "class_edit": spark.createDataFrame([(1, 1, None, None, 0, TS(2025, 11, 16))],
                                                "seq long, class_id long, starts_at timestamp_ntz, trainer_id long, capacity int, submitted_at timestamp_ntz")}
    stored = tables(spark, gym_member=[member(1), member(2), member(3)], membership_plan=[plan(1, 100, 1)],
                    subscription=[sub(k, k, 1, D(2025, 11, 1), D(2025, 12, 1)) for k in (2, 3)], trainer=[trainer(1, "Leo", "Paz")],
                    class_type=[ctype(1, "Yoga")], class_session=[klass(1, 1, 1, soon, 60, 1)],
                    booking=[booking(1, 3, 1, TS(2025, 11, 10))])
    return stored, lambda name: logs[name] if name in logs else frame(spark, name, batches[name])


def test_each_step_of_a_week_sees_the_ones_before(spark, week):
    stored, intake = week
    after, refused = apply_intake(stored, intake, Scratch(spark, "week"))
    # The only seat is free again. Member 1 may book and pay with the new subscription; member 3 cancelled this class.
    assert rows(after.booking, "booking_id", "member_id", "status") == [(1, 3, "cancelada"), (2, 1, "confirmada")]
    assert rows(after.payment, "payment_id", "subscription_id") == [(1, 4)]
    counts = {n: rows(count_changes(n, stored.get(n), after.get(n)))[0][1:] for n in ("gym_member", "subscription", "class_session", "booking")}
    assert counts == {"gym_member": (3, 1, 1, 4), "subscription": (2, 1, 0, 3), "class_session": (1, 0, 0, 1), "booking": (1, 1, 1, 2)}
    assert {k: [(r.seq) for r in v.collect()] for k, v in refused.items() if v.count()} == {
        "register_members": [3], "route_payments": [2], "edit_classes": [1], "admit_bookings": [2]}


def test_a_week_writes_only_new_payments(spark, week, tmp_path):
    stored, intake = week
    for name in ("gym_member", "membership_plan", "subscription", "trainer", "class_type", "class_session", "booking", "payment"):
        stored.get(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("member_form", "subscription_request", "payment_intake", "booking_request", "booking_cancellation", "class_edit"):
        intake(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    frame(spark, "payment", [pay(7, 2, D(2025, 11, 1), 5, "webpay")]).write.mode("append").parquet(str(tmp_path / "payment.parquet"))
    result = apply_intake_week(spark, str(tmp_path))
    assert rows(result) == [("booking", 1, 1, 1, 2), ("class_session", 1, 0, 0, 1), ("gym_member", 3, 1, 1, 4),
                            ("payment", 1, 1, 0, 2), ("subscription", 2, 1, 0, 3)]
    run = os.path.dirname(os.path.dirname(result.inputFiles()[0]))
    assert rows(spark.read.parquet(f"{run}/payment.parquet"), "payment_id") == [(8,)]
    assert rows(read_snapshot(spark, run).payment, "payment_id") == [(7,), (8,)]


def test_changes_count_nulls_as_equal(spark):
    before = frame(spark, "gym_member", [member(1, phone=None), member(2, phone=None), member(3)])
    after = frame(spark, "gym_member", [member(1, phone=None), member(2, phone=""), member(3), member(4)])
    assert rows(count_changes("gym_member", before, after)) == [("gym_member", 3, 1, 1, 4)]
    phone, address = (frame(spark, "gym_member", [member(1, **{"phone": None, "address": None, c: "7"})]) for c in ("phone", "address"))
    assert rows(count_changes("gym_member", phone, address)) == [("gym_member", 1, 0, 1, 1)]


def test_labels_and_minutes_ignore_clock_changes(spark):
    # On this day clocks in Santiago skip the hour from 0:00 to 1:00.
    night = TS(2025, 9, 7, 0, 30)
    t = tables(spark, trainer=[trainer(1, "Eva", "Soto")], class_type=[ctype(1, "Yoga")],
               class_session=[klass(1, 1, 1, night, 60, 5), klass(2, 1, 1, TS(2025, 9, 6, 23), 120, 5)])
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        assert rows(class_labels(t), "class_id", "time_label") == [(1, "07/09/2025 00:30"), (2, "06/09/2025 23:00")]
        assert rows(trainer_clash_audit(t), "overlap_minutes") == [(30,)]
        free = trainer_availability(t, TS(2025, 9, 6, 12), days=1)
        assert rows(free, "free_minutes") == [(630,), (660,)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
