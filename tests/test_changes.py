"""Cancelled bookings, edited classes and membership movement, with values worked out by hand."""

import datetime as dt

from tests.builders import D, TS, booking, klass, sub, tables, trainer
from turnstile.model import LOG_SCHEMAS
from turnstile.operators.changes import decide_cancellations, edit_classes, without_cancelled
from turnstile.operators.movement import membership_movement

NOON = TS(2025, 11, 20, 12)


def gym(spark):
    return tables(
        spark, trainer=[trainer(1, "Eva", "Soto"), trainer(2, "Leo", "Paz")],
        class_session=[klass(1, 1, 1, NOON, 60, 10), klass(2, 1, 1, NOON, 60, 5)],
        booking=[booking(1, 7, 1, NOON), booking(2, 8, 1, NOON, "pendiente", None), booking(3, 9, 1, NOON, "cancelada"),
                 booking(4, 7, 99, NOON), booking(5, 6, 1, NOON, attended=True)])


def test_cancellations(spark):
    t = gym(spark)
    ten, late = NOON - dt.timedelta(hours=2), NOON - dt.timedelta(hours=2) + dt.timedelta(seconds=1)
    rows = [(1, 1, late), (2, 1, ten), (3, 1, ten), (4, 2, ten), (5, 3, ten), (6, 4, ten), (7, None, ten), (8, 50, ten),
            (9, 5, late)]
    found = decide_cancellations(t, spark.createDataFrame(rows, LOG_SCHEMAS["booking_cancellation"]))
    assert {r["seq"]: (r["member_id"], r["outcome"], r["seat_freed"]) for r in found.collect()} == {
        1: (7, "too_late", False), 2: (7, "accepted", True), 3: (7, "already_cancelled", False),
        4: (8, "accepted", False), 5: (9, "already_cancelled", False), 6: (7, "missing_parent", False),
        7: (None, "missing_parent", False), 8: (None, "missing_parent", False), 9: (6, "too_late", False)}
    assert {r["booking_id"]: (r["status"], r["attended"]) for r in without_cancelled(t, found).collect()} == {
        1: ("cancelada", False), 2: ("cancelada", None), 3: ("cancelada", False), 4: ("confirmada", False),
        5: ("confirmada", True)}


def test_class_edits(spark):
    later = NOON + dt.timedelta(days=1)
    rows = [(1, 1, later, None, 2, NOON), (2, 1, None, 2, None, NOON), (3, 1, NOON, None, 1, NOON),
            (4, 2, later, 77, None, NOON), (5, 2, None, None, 0, NOON), (6, 3, later, None, None, NOON),
            (7, 2, None, None, 1, NOON)]
    table, rejected = edit_classes(gym(spark), spark.createDataFrame(rows, LOG_SCHEMAS["class_edit"]))
    assert {r["class_id"]: (r["starts_at"], r["trainer_id"], r["capacity"]) for r in table.collect()} == {
        1: (later, 2, 2), 2: (NOON, 1, 1)}
    assert {r["seq"]: r["reasons"] for r in rejected.collect()} == {
        3: ["below_bookings"], 4: ["missing_parent"], 5: ["bad_value"], 6: ["missing_parent"]}


def test_membership_movement(spark):
    t = tables(spark, subscription=[
        sub(1, 1, 1, D(2025, 6, 10), D(2025, 8, 10)),                # June and July
        sub(2, 1, 1, D(2025, 10, 31), D(2025, 11, 30), "vencida"),   # back in October
        sub(3, 2, 1, D(2025, 7, 1), D(2025, 7, 31)),                 # ends on the last day, so never seen
        sub(4, 3, 1, D(2025, 7, 1), D(2025, 9, 1)), sub(5, 3, 1, D(2025, 7, 2), D(2025, 8, 31)),
        sub(6, 4, 1, D(2025, 1, 1), D(2025, 12, 1), "cancelada"), sub(7, 5, 1, D(2025, 11, 1), D(2025, 12, 1))])
    assert [tuple(r) for r in membership_movement(t).orderBy("month").collect()] == [
        (D(2025, 6, 1), 0, 1, 0, 0, 1), (D(2025, 7, 1), 1, 1, 0, 0, 2), (D(2025, 8, 1), 2, 0, 0, 1, 1),
        (D(2025, 9, 1), 1, 0, 0, 1, 0), (D(2025, 10, 1), 0, 0, 1, 0, 1)]
    assert membership_movement(tables(spark)).count() == 0
