"""Semantics that are easy to get wrong, each on rows built for the case."""

import datetime as dt
from decimal import Decimal


from tests.builders import D, TS, booking, ctype, frame, klass, member, pay, plan, request, sub, tables, trainer
from turnstile.functions.dates import add_months_rollover
from turnstile.functions.money import money_label
from turnstile.functions.text import nocase, strip_ws
from turnstile.operators import admission, classes, dashboard, members, payments, quality, subscriptions, writes

AS_OF = TS(2025, 11, 15, 12, 0)


def test_months_roll_surplus_days_forward(spark):
    df = spark.createDataFrame([(D(2025, 1, 31), 1), (D(2024, 1, 31), 1), (D(2024, 2, 29), 12), (D(2025, 3, 15), 3)],
                               "d date, m int")
    got = [r.e for r in df.select(add_months_rollover("d", "m").alias("e")).collect()]
    assert got == [D(2025, 3, 3), D(2024, 3, 2), D(2025, 3, 1), D(2025, 6, 15)]


def test_tied_latest_subscriptions_count_twice(spark):
    t = tables(spark, gym_member=[member(1)], membership_plan=[plan(1, 10000, 1)],
               subscription=[sub(1, 1, 1, D(2025, 10, 1), D(2025, 12, 1)), sub(2, 1, 1, D(2025, 11, 1), D(2025, 12, 1))])
    assert subscriptions.active_members(t, AS_OF).count() == 2
    assert subscriptions.active_member_count(t, AS_OF).first().n == 2
    cur = subscriptions.current_subscription(t, AS_OF).collect()
    assert [r.subscription_id for r in cur] == [2]


def test_later_cancelled_subscription_hides_valid_one(spark):
    t = tables(spark, gym_member=[member(1)], membership_plan=[plan(1, 10000, 1)],
               subscription=[sub(1, 1, 1, D(2025, 10, 1), D(2025, 12, 1)),
                             sub(2, 1, 1, D(2025, 11, 1), D(2026, 1, 1), "cancelada")])
    assert subscriptions.active_members(t, AS_OF).count() == 0
    assert subscriptions.inactive_members(t, AS_OF).count() == 0
    elig = quality.check_eligibility(t, frame(spark, "booking_request", [request(1, 1, 1)]), AS_OF).first()
    assert elig.eligible and elig.valid_subscriptions == 1


def test_soft_deleted_member_is_hidden_only_from_listings(spark):
    t = tables(spark, gym_member=[member(1, active=False), member(2)], membership_plan=[plan(1, 10000, 1)],
               subscription=[sub(1, 1, 1, D(2025, 10, 1), D(2025, 12, 1))])
    assert [r.member_id for r in members.member_directory(t).collect()] == [2]
    keys = spark.createDataFrame([("  " + t.gym_member.where("member_id = 1").first().national_id + "\t",)],
                                 "national_id string")
    assert [r.member_id for r in members.member_lookup(t, keys).collect()] == [1]
    assert [r.member_id for r in subscriptions.active_members(t, AS_OF).collect()] == [1]


def test_status_refresh_revives_cancelled_unless_kept(spark):
    t = tables(spark, subscription=[sub(1, 1, 1, D(2025, 10, 1), D(2025, 12, 1), "cancelada"),
                                    sub(2, 1, 1, D(2025, 1, 1), D(2025, 2, 1), "activa")])
    revived = {r.subscription_id: r.status for r in writes.refresh_subscription_status(t, AS_OF).collect()}
    kept = {r.subscription_id: r.status for r in writes.refresh_subscription_status(t, AS_OF, True).collect()}
    assert revived == {1: "activa", 2: "vencida"}
    assert kept == {1: "cancelada", 2: "vencida"}
    again = writes.refresh_subscription_status(t.replace(subscription=writes.refresh_subscription_status(t, AS_OF)), AS_OF)
    assert {r.subscription_id: r.status for r in again.collect()} == revived


def _booking_world(spark, capacity=2, stored=()):
    return tables(
        spark,
        gym_member=[member(i) for i in range(1, 6)], membership_plan=[plan(1, 10000, 1)],
        subscription=[sub(i, i, 1, D(2025, 11, 1), D(2025, 12, 1)) for i in (1, 2, 3, 4)],
        class_type=[ctype(1, "Yoga")], trainer=[trainer(1, "Ana", "Paz")],
        class_session=[klass(10, 1, 1, TS(2025, 11, 20, 9), 60, capacity)],
        booking=list(stored))


def test_first_come_admission(spark):
    t = _booking_world(spark)
    reqs = frame(spark, "booking_request", [request(1, 5, 10), request(2, 1, 10), request(3, 1, 10),
                                            request(4, 2, 10), request(5, 3, 10), request(5, 3, 10)])
    got = {r.seq: (r.outcome, r.booking_id) for r in admission.admit_bookings(t, reqs, AS_OF).collect()}
    assert got == {1: ("no_subscription", None), 2: ("accepted", 1), 3: ("duplicate", None),
                   4: ("accepted", 2), 5: ("class_full", None)}


def test_cancelled_booking_blocks_rebooking(spark):
    t = _booking_world(spark, capacity=5, stored=[booking(7, 1, 10, TS(2025, 11, 1), "cancelada")])
    got = admission.admit_bookings(t, frame(spark, "booking_request", [request(1, 1, 10)]), AS_OF).first()
    assert (got.outcome, got.booking_id) == ("duplicate", None)


def test_limit_comes_before_the_filter(spark):
    t = tables(spark, gym_member=[member(1)], membership_plan=[plan(1, 10000, 1)],
               subscription=[sub(1, 1, 1, D(2025, 1, 1), D(2026, 1, 1))],
               payment=[pay(1, 1, D(2025, 1, 2), 100, "efectivo")]
               + [pay(i, 1, D(2025, 6, 1), 100, "tarjeta") for i in range(2, 5)])
    cash = payments.payment_filter(t, AS_OF, limit=3, methods=["efectivo"])
    assert cash.count() == 0
    k = payments.payment_kpis(cash).first()
    assert (k.payments, k.total, k.mean, k.top_method) == (0, Decimal("0.00"), Decimal("0.00"), "N/A")


def test_similarity_threshold_is_strict(spark):
    t = tables(spark, class_type=[ctype(1, "Zumba")], trainer=[trainer(1, "Q", "Q")],
               class_session=[klass(1, 1, 1, AS_OF, 60, 10, name="axxxx"), klass(2, 1, 1, AS_OF, 60, 10, name="abxxx")])
    assert [r.class_id for r in classes.class_search(t, "abcde").collect()] == [2]
    assert classes.class_search(t, "   ").count() == 2


def test_class_at_as_of_is_upcoming(spark):
    t = tables(spark, class_type=[ctype(1, "Yoga")], trainer=[trainer(1, "Ana", "Paz")],
               class_session=[klass(1, 1, 1, AS_OF, 60, 10)])
    assert classes.upcoming_classes(t, AS_OF).count() == 1
    assert classes.past_classes(t, AS_OF).count() == 0


def test_ascii_only_case_folding(spark):
    names = ["Álvarez", "zeta", "Baeza", "ábaco", "Ñuble"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.n for r in df.orderBy(nocase("n")).collect()] == ["Baeza", "zeta", "Álvarez", "Ñuble", "ábaco"]


def test_money_labels_round_half_even(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("3.5"),), (Decimal("1234567.5"),), (Decimal("-1234.4"),)],
                               "a decimal(10,2)")
    assert [r.m for r in df.select(money_label("a").alias("m")).collect()] == ["$2", "$4", "$1.234.568", "$-1.234"]


def test_free_seats_are_not_clamped(spark):
    t = tables(spark, class_session=[klass(1, 1, 1, TS(2025, 11, 20, 9), 60, 3),
                                     klass(2, 1, 1, TS(2025, 11, 20, 10), 60, 1)],
               booking=[booking(1, 1, 2, AS_OF), booking(2, 2, 2, AS_OF)])
    got = {r.class_id: r.free_seats for r in classes.low_capacity_alerts(t, AS_OF).collect()}
    assert got == {1: 3, 2: -1}


def test_update_clears_optional_fields_and_ignores_unknown(spark):
    t = tables(spark, gym_member=[member(1, phone="911111111"), member(2)])
    forms = frame(spark, "member_form", [
        dict(seq=1, action="update", member_id=1, national_id=" 10000001-1 ", first_name="Ana", last_name="Rojas",
             birth_date="1990-1-1", phone="   ", submitted_at=AS_OF),
        dict(seq=2, action="update", member_id=99, national_id="99999999-9", first_name="X", last_name="Y",
             birth_date="1990-01-01", submitted_at=AS_OF)])
    result = writes.update_members(t, forms)
    rows = {r.member_id: r for r in result.table.collect()}
    assert rows[1].phone is None and rows[1].national_id == "10000001-1"
    assert sorted(rows) == [1, 2] and rows[2].phone == member(2)["phone"]


def test_invalid_form_does_not_take_the_id(spark):
    t = tables(spark, gym_member=[member(1)])
    forms = frame(spark, "member_form", [
        dict(seq=1, action="create", national_id="30000000-1", first_name="A", last_name="B", birth_date="1990-02-30",
             submitted_at=AS_OF),
        dict(seq=2, action="create", national_id="30000000-1", first_name="A", last_name="B", birth_date="1990-02-28",
             submitted_at=AS_OF),
        dict(seq=3, action="create", national_id="30000000-1", first_name="C", last_name="D", birth_date="1991-02-28",
             submitted_at=AS_OF)])
    result = writes.register_members(t, forms)
    got = {r.seq: (r.outcome, r.member_id, r.reasons)
           for r in writes.register_members_outcomes(result).collect()}
    assert got == {1: ("rejected", None, ["bad_value"]), 2: ("accepted", 2, []), 3: ("rejected", None, ["duplicate"])}


def test_empty_tables_give_zero_rows(spark):
    t = tables(spark)
    k = dashboard.dashboard_kpis(t, AS_OF).first()
    assert tuple(k) == (0, 0, Decimal("0.00"), 0, 0, 0)
    days = dashboard.daily_activity(spark, t, AS_OF).collect()
    assert len(days) == 7 and all(r.bookings == 0 and r.classes == 0 for r in days)


def test_strip_handles_unicode_spaces(spark):
    # Made-up typed values with tabs, no-break and ideographic spaces around them.
    df = spark.createDataFrame([("\t  Ana  María　\n",), (None,), ("",)], "s string")
    assert [r.v for r in df.select(strip_ws("s").alias("v")).collect()] == ["Ana  María", None, ""]
    twice = df.select(strip_ws(strip_ws("s")).alias("v"))
    assert [r.v for r in twice.collect()] == ["Ana  María", None, ""]


def test_newest_payments_skip_orphans_exactly(spark):
    # The five newest payments name a subscription that does not exist, so the first
    # look at the newest rows finds too few history rows and has to widen.
    t = tables(spark, gym_member=[member(1)], membership_plan=[plan(1, 10000, 1)],
               subscription=[sub(1, 1, 1, D(2025, 1, 1), D(2026, 1, 1))],
               payment=[pay(i, 1, D(2025, 1, 1) + dt.timedelta(days=i), 100, "webpay") for i in range(1, 11)]
               + [pay(100 + i, 999, D(2025, 6, 1), 100, "webpay") for i in range(5)])
    got = [r.payment_id for r in payments.recent_payments(t, 3).collect()]
    assert got == [10, 9, 8]
    assert payments.recent_payments(t, 50).count() == 10


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, "pendiente")], "booking_id long, status string")
    got = writes.fill_omitted(rows, "booking", AS_OF).collect()
    assert [(r.status, r.attended, r.booked_at) for r in got] == [(None, False, AS_OF), ("pendiente", False, AS_OF)]
