"""Reports on a small made-up studio, with every expected value worked out by hand.

The studio has a full and an overbooked class, chained renewals, two latest subscriptions that tie, a
cancelled one that hides a valid one, declined and pending payments, and a member who was removed.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import D, TS, booking, ctype, klass, member, pay, plan, sub, tables, trainer
from turnstile.operators import classes, dashboard, members, payments, subscriptions, writes

AS_OF = TS(2026, 3, 10, 17, 30)


@pytest.fixture(scope="module")
def studio(spark):
    booked = TS(2026, 3, 9, 8)
    return tables(
        spark,
        gym_member=[member(11, "Olga", "Pino"), member(12, "Raúl", "Ávila", phone=None), member(13, "Inés", "Cruz"),
                    member(14, "Hugo", "Bello", address=None), member(15, "Tea", "Zamora", active=False),
                    member(16, "Iván", "Duarte")],
        membership_plan=[plan(7, 31000, 1, 8, "Mañanas"), plan(8, 83500, 3, None, "Trimestre")],
        subscription=[
            sub(101, 11, 7, D(2026, 1, 12), D(2026, 2, 12), "vencida"), sub(102, 11, 7, D(2026, 2, 12), D(2026, 3, 12)),
            sub(103, 12, 8, D(2026, 1, 5), D(2026, 4, 5)), sub(104, 12, 7, D(2026, 3, 5), D(2026, 4, 5)),
            sub(105, 13, 8, D(2026, 2, 1), D(2026, 5, 1)), sub(106, 13, 7, D(2026, 5, 1), D(2026, 6, 1), "cancelada"),
            sub(107, 14, 7, D(2026, 2, 9), D(2026, 3, 9)), sub(108, 15, 8, D(2026, 3, 1), D(2026, 6, 1))],
        payment=[
            pay(1, 101, D(2026, 1, 12), 31000, "efectivo"), pay(2, 102, D(2026, 2, 12), 31000, "webpay", "rechazado"),
            pay(3, 102, D(2026, 2, 13), 31000, "webpay", "pendiente"), pay(4, 103, D(2026, 1, 5), 83500, "tarjeta"),
            pay(5, 104, D(2026, 3, 5), 31000, "tarjeta"), pay(6, 105, D(2026, 2, 1), 83500, "efectivo"),
            pay(7, 108, D(2026, 3, 1), 83500, "tarjeta"), pay(8, 999, D(2026, 3, 10), 500, "efectivo")],
        class_type=[ctype(21, "Boxeo"), ctype(22, "Danza")],
        trainer=[trainer(31, "Noa", "Vega"), trainer(32, "Leo", "Rey")],
        class_session=[
            klass(41, 31, 21, TS(2026, 3, 10, 17, 0), 45, 2), klass(42, 31, 21, TS(2026, 3, 10, 17, 30), 50, 2),
            klass(43, 32, 22, TS(2026, 3, 10, 20, 0), 40, 1), klass(44, 32, 22, TS(2026, 3, 12, 9, 0), 60, 10)],
        booking=[
            booking(1, 11, 41, booked), booking(2, 11, 42, booked), booking(3, 12, 42, booked),
            booking(4, 11, 43, booked), booking(5, 13, 43, AS_OF), booking(6, 12, 43, AS_OF, "cancelada"),
            booking(7, 13, 44, AS_OF, "pendiente"), booking(8, 12, 44, AS_OF)])


def column(df, name):
    return [r[name] for r in df.collect()]


def test_who_is_listed(studio):
    # 12 ties with itself; 13's cancelled last term hides a valid one; 15 is removed but still subscribed.
    assert sorted(column(subscriptions.active_members(studio, AS_OF), "member_id")) == [11, 12, 12, 15]
    assert column(subscriptions.inactive_members(studio, AS_OF), "member_id") == [14]
    assert subscriptions.active_member_count(studio, AS_OF).first()[0] == 4
    current = {r.member_id: r.subscription_id for r in subscriptions.current_subscription(studio, AS_OF).collect()}
    assert current == {11: 102, 12: 104, 15: 108}
    assert column(members.member_directory(studio), "member_id") == [14, 13, 16, 11, 12]
    r = members.contact_completeness(studio).first()
    assert (r.total, r.with_phone, r.with_address) == (5, 4, 4)


def test_what_ends_and_is_refreshed(studio):
    rows = subscriptions.expiring_subscriptions(studio, AS_OF, 7).collect()
    assert [(r.member_id, r.days_left) for r in rows] == [(11, 2)]
    status = {r.subscription_id: r.status for r in writes.refresh_subscription_status(studio, AS_OF).collect()}
    assert [k for k, v in status.items() if v == "vencida"] == [101, 107] and status[106] == "activa"


def test_seats(studio):
    free = {r.class_id: r.free_seats for r in classes.class_availability(studio).collect()}
    assert free == {41: 1, 42: 0, 43: -1, 44: 9}
    assert column(classes.upcoming_classes(studio, AS_OF), "class_id") == [42, 43, 44]
    assert column(classes.bookable_classes(studio, AS_OF), "class_id") == [44]
    assert column(classes.past_classes(studio, AS_OF), "class_id") == [41]
    assert column(classes.low_capacity_alerts(studio, AS_OF), "class_id") == [42, 43]
    rate = classes.occupancy_rate(studio, AS_OF).first()
    assert (rate.taken, rate.capacity, round(rate.rate, 2)) == (5, 13, 38.46)
    s = classes.upcoming_summary(studio, AS_OF).first()
    assert (s.classes, s.full, s.low, s.types, s.trainers) == (3, 2, 0, 2, 2)
    stats = {r.type_name: (r.classes, r.mean_minutes, r.total_capacity) for r in classes.class_type_stats(studio).collect()}
    assert stats == {"Boxeo": (2, 47.5, 4), "Danza": (2, 50.0, 11)}


def test_labels_and_form_rules(spark, studio):
    labels = {r.class_id: tuple(r)[1:] for r in classes.class_labels(studio).collect()}
    assert labels[43] == ("Clase 43", "Danza", "Leo Rey", "10/03/2026 20:00", "-1/1")
    form = dict(seq=1, class_name="  ", trainer_id=None, type_id=None, starts_at=TS(2026, 3, 9, 23), minutes=14,
                capacity=0)
    good = dict(seq=2, class_name="x", trainer_id=1, type_id=1, starts_at=TS(2026, 3, 10, 0), minutes=15, capacity=1)
    df = spark.createDataFrame([form, good], "seq long, class_name string, trainer_id long, type_id long, "
                                             "starts_at timestamp_ntz, minutes int, capacity int")
    got = {r.seq: (r.codes, r.ok) for r in classes.check_class_forms(df, AS_OF).collect()}
    assert got == {1: (["name_blank", "no_seats", "no_trainer", "no_type", "past_date", "too_short"], False), 2: ([], True)}


def test_money(studio):
    assert payments.month_revenue(studio, AS_OF).first().revenue == Decimal("115000.00")
    got = {r.method: (r.payments, r.total) for r in payments.payment_method_stats(studio).collect()}
    assert got == {"tarjeta": (3, Decimal("198000.00")), "efectivo": (3, Decimal("115000.00"))}
    # The newest payment has no subscription, so it is no part of the history.
    assert column(payments.recent_payments(studio, 3), "payment_id") == [5, 7, 3]
    k = payments.payment_kpis(payments.payment_filter(studio, AS_OF, limit=4, methods=["webpay"])).first()
    assert (k.payments, k.total, k.mean, k.top_method) == (2, Decimal("62000.00"), Decimal("31000.00"), "webpay")
    due = payments.overdue_payments(studio, AS_OF).collect()
    assert [(r.member_id, r.open_payments, r.open_amount, r.oldest_open) for r in due] == [
        (11, 2, Decimal("62000.00"), D(2026, 2, 12))]


def test_dashboard(spark, studio):
    row = dashboard.dashboard_kpis(studio, AS_OF).first()
    assert (row.active_members, row.classes_today, row.month_revenue, row.trainers, row.bookings_today) == (
        4, 3, Decimal("115000.00"), 2, 5)
    days = dashboard.daily_activity(spark, studio, AS_OF).collect()
    assert [r.label for r in days] == [(dt.date(2026, 3, 4) + dt.timedelta(days=k)).strftime("%d/%m") for k in range(7)]
    assert [(r.bookings, r.classes) for r in days] == [(0, 0)] * 5 + [(4, 0), (4, 3)]
