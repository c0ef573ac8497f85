"""Properties over the small shipped tables: partitions of a report, idempotence,
independence from how the input is split."""

import pytest

from turnstile.model import Tables
from turnstile.operators import classes, subscriptions, writes
from turnstile.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def t(spark, sf):
    return Tables.read(spark, sf)


def test_upcoming_and_past_split_availability(t):
    every = {r.class_id for r in classes.class_availability(t).collect()}
    up = {r.class_id for r in classes.upcoming_classes(t).collect()}
    past = {r.class_id for r in classes.past_classes(t).collect()}
    assert up | past == every and not (up & past)
    bookable = {r.class_id for r in classes.bookable_classes(t).collect()}
    assert bookable <= up


def test_soft_delete_is_idempotent(spark, t, sf):
    forms = read_table(spark, sf, "member_form")
    once = writes.soft_delete_members(t, forms)
    twice = writes.soft_delete_members(t.replace(gym_member=once), forms)
    assert sorted(once.collect()) == sorted(twice.collect())
    deleted = {r.member_id for r in forms.where("action = 'delete'").collect()}
    assert all(not r.active for r in once.collect() if r.member_id in deleted)


def test_reports_do_not_depend_on_partitioning(spark, t):
    split = t.replace(subscription=t.subscription.repartition(13), booking=t.booking.repartition(11, "member_id"),
                      class_session=t.class_session.repartition(3))
    for report in (subscriptions.active_members, subscriptions.member_status_snapshot, classes.class_availability):
        assert sorted(report(t).collect()) == sorted(report(split).collect())


def test_active_and_inactive_lists_use_latest_rows_only(t):
    latest = {r.subscription_id for r in subscriptions.latest_subscription(t).collect()}
    for report in (subscriptions.active_members, subscriptions.inactive_members):
        assert {r.subscription_id for r in report(t).collect()} <= latest
